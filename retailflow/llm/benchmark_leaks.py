"""Benchmark questions found in documents, also where their parameters were changed.

Words are brought to a template: numbers, units and names become typed
placeholders, all other words are compared in lower case without punctuation.
Every window of ``WINDOW`` words of the documents, as a template and also in plain
lower case, is joined by hash with the windows of the benchmark.  The plain windows
find questions whose case was changed, where capitals no longer tell the names.
Where windows meet, the question is laid over the document at that place and two
things are checked: how many of its words agree, as templates or in lower case,
and whether its placeholders are filled consistently, that is, whether equal
values of the question stand for equal values in the document, and different ones
for different ones.  A re-parameterised
question passes, a text that merely has numbers and names in the same places does
not.  A question may lie in pieces at several places of a document; each of its
words counts once, however often the document repeats it.

Everything is an expression of Spark's own.  Questions of the same words are
matched once.

Questions of fewer than ``WINDOW`` words are one window, which a document has to hold
whole.

Defined cases: a null text has no words, and a question without words matches
nothing.  Template windows with less than ``LITERAL`` plain words tell too
little; a question that has no others, such as one written in capitals, is only
compared in lower case.  Documents or questions with a null key are left out.  Rows that
repeat a key are judged together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import broadcast_if_small, cut_lineage, keyed_text, read_documents
from retailflow.sources.tables import read_table

WINDOW = 8
LITERAL = 4
#: Share of a question's words that a document has to hold.
HELD = 0.5
#: Placeholders, as a share of all in a question, that may be filled inconsistently.
LOOSE = 0.2

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yards", "mile", "miles",
    "mg", "g", "kg", "ounces", "pound", "pounds", "ton", "tons", "ml", "l", "liter", "liters", "litres", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degrees", "kmh", "mph", "watts", "volts",
)
PUNCTUATION = ".,;:!?\"'()"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time for each row.

    Spark puts an expression in the place of each of its uses, also inside a
    function that runs for every element; a function's own argument is safe.
    """
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words as written, without the punctuation around them."""
    trimmed = F.transform(F.split(text, "[ \n\t\r]+"), lambda w: F.trim(w, F.lit(PUNCTUATION)))
    return F.filter(trimmed, lambda w: w != "")


def typed(word: Column) -> Column:
    """A typed placeholder for a number, unit or name, other words in lower case."""
    return F.when(word.rlike("^[^\\p{L}]*[0-9]"), NUMBER).when(word.rlike("^\\p{Lu}"), NAME).when(word.isin(*UNITS), UNIT).otherwise(F.lower(word))


def windows(words: Column, size: Column) -> Column:
    """A hash of every window of ``size`` words, in order, from the words' own hashes.  ``words`` is used more than once."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def both_windows(words: Column, sizes: list[Column]) -> Column:
    """For every place the hashes of its windows of each size, as templates and in lower case.

    The two are equal where a window has no placeholder.  Hashes are null where a
    longer window would pass the end.
    """

    def of_all_sizes(hashes: Column, name: str) -> Column:
        return once(hashes, lambda h: F.arrays_zip(*[windows(h, size).alias(f"{name}{i}") for i, size in enumerate(sizes)]))

    template, lower = F.transform(words, lambda w: F.xxhash64(typed(w))), F.transform(words, lambda w: F.xxhash64(F.lower(w)))
    return F.arrays_zip(of_all_sizes(template, "template").alias("template"), of_all_sizes(lower, "lower").alias("lower"))


def telling(shape: Column, at: Column) -> Column:
    """Whether the window from word ``at`` on has enough plain words."""
    return F.size(F.filter(F.slice(shape, at + 1, WINDOW), lambda w: ~w.isin(NUMBER, UNIT, NAME))) >= LITERAL


def benchmark_questions(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per distinct question: ``question_id``, ``items``, ``asked`` (its words) and ``shape`` (what they are compared as)."""
    asked = keyed_text(benchmark, id_col, text_col).where("doc_id is not null").select("doc_id", words_of(F.col("text")).alias("asked"))
    tells = F.exists(F.sequence(F.lit(0), F.greatest(F.size("asked") - WINDOW, F.lit(0))), lambda at: telling(F.col("shape"), at))
    return (
        asked.where(F.size("asked") > 0)
        .groupBy("asked")
        .agg(F.min("doc_id").alias("question_id"), F.sort_array(F.collect_set("doc_id")).alias("items"))
        .withColumn("shape", F.transform("asked", typed))
        .withColumn("shape", F.when(tells, F.col("shape")).otherwise(F.transform("asked", F.lower)))
    )


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, *, held: float = HELD, loose: float = LOOSE, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Documents that hold a benchmark question: ``doc_id``, ``item_id`` and ``share`` of its words, one row per pair."""
    docs = keyed_text(docs, id_col, text_col).where("doc_id is not null")
    questions = cut_lineage(benchmark_questions(benchmark, item_col, item_text_col))
    placed = questions.select("question_id", "shape", F.posexplode(both_windows(F.col("asked"), [F.least(F.size("asked"), F.lit(WINDOW))])).alias("item_at", "hashes"))
    template, lower = "hashes.template.template0", "hashes.lower.lower0"
    kinds = F.when(telling(F.col("shape"), F.col("item_at")), F.array(template, lower)).otherwise(F.array(lower))
    # Documents get windows of the usual size and of the lengths of shorter questions.
    short = sorted(r.n for r in questions.select(F.size("asked").alias("n")).where(F.col("n") < WINDOW).distinct().collect())
    sizes = [F.lit(n) for n in (WINDOW, *short)]
    hashes = F.array(*[F.col(f"hashes.{kind}.{kind}{i}") for kind in ("template", "lower") for i in range(len(sizes))])
    asked = broadcast_if_small(cut_lineage(placed.select("question_id", "item_at", F.explode(F.array_distinct(kinds)).alias("window"))))
    hits = cut_lineage(
        docs.select("doc_id", F.posexplode(once(words_of(F.col("text")), lambda words: both_windows(words, sizes))).alias("at", "hashes"))
        .select("doc_id", "at", F.explode(F.array_distinct(hashes)).alias("window"))
        .join(asked, "window")
        .select("doc_id", "question_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    laid = (
        docs.join(broadcast_if_small(hits), "doc_id")
        .join(broadcast_if_small(questions), "question_id")
        .select("doc_id", "question_id", "items", F.size("asked").alias("n"), once(overlap(words_of(F.col("text")), F.col("asked"), F.col("shape"), F.col("shift")), agreement).alias("found"))
    )
    return (
        laid.where(F.col("found.loose") <= loose * F.col("found.slots"))
        .select("doc_id", "question_id", "items", "n", F.explode("found.words").alias("word"))
        .distinct()
        .groupBy("doc_id", "question_id", "items", "n")
        .agg((F.count("*") / F.col("n")).alias("share"))
        .where(F.col("share") >= F.when(F.col("n") < WINDOW, 1.0).otherwise(held))
        .select("doc_id", F.explode("items").alias("item_id"), "share")
    )


def overlap(words: Column, asked: Column, shape: Column, shift: Column) -> Column:
    """The words that meet when a question is laid over a document from word ``shift`` on."""
    found = F.slice(words, F.greatest(shift, F.lit(0)) + 1, F.size(asked) + F.least(shift, F.lit(0)))
    places = F.sequence(F.lit(1), F.size(asked))
    places, asked, shape = (F.slice(c, 1 - F.least(shift, F.lit(0)), F.size(c)) for c in (places, asked, shape))
    return F.filter(F.arrays_zip(places.alias("place"), asked.alias("asked"), shape.alias("shape"), found.alias("found")), lambda x: x["found"].isNotNull())


def agreement(met: Column) -> Column:
    """Places in the question of the ``words`` that agree as templates or in lower case, the number of ``slots`` among them, and ``loose``, the slots filled inconsistently."""
    agreed = F.filter(met, lambda x: (x["shape"] == typed(x["found"])) | (F.lower(x["asked"]) == F.lower(x["found"])))

    def count(agreed: Column) -> Column:
        slots = F.filter(agreed, lambda x: x["shape"].isin(NUMBER, UNIT, NAME))
        fillings = F.array_distinct(F.transform(slots, lambda x: F.struct(F.lower(x["asked"]), F.lower(x["found"]))))
        values, others = F.array_distinct(F.transform(slots, lambda x: F.lower(x["asked"]))), F.array_distinct(F.transform(slots, lambda x: F.lower(x["found"])))
        return F.struct(F.transform(agreed, lambda x: x["place"]).alias("words"), F.size(slots).alias("slots"), (F.size(fillings) - F.least(F.size(values), F.size(others))).alias("loose"))

    return once(agreed, count)


def leaked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold questions of the ``benchmark`` table."""
    return benchmark_leaks(read_documents(spark, folder), read_table(spark, folder, "benchmark"))

"""Mix sources to target word counts by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.
Among all rates that meet the word target of each source, those closest to the
prior in relative entropy, counted per word, are exponentially tilted:

    rate = min(MOST, prior * exp(tilt of the source))

The tilts solve the convex dual, whose gradient is the words a source is short
of its target and whose curvature is the words of documents below the cap.
Newton's method finds them.  Each step sums both over the corpus, on rows that
were first added up by source and prior, so a source with a third of all
documents is spread over all tasks and only one row per source is exchanged.

Rates then turn into whole copies.  A document keeps its whole part and draws
one more copy when a number hashed from its key lies under a threshold; the
threshold of each source is set from a histogram of those numbers so that the
words taken come out next to the target, not only on average.  Nothing is
random: runs agree.

Defined cases: a null text has no words; documents without words take no part.
A null source is a source of its own, after all others.  Rows that repeat a key
get the same number of copies.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.tables import broadcast_if_small, cut_lineage, read_documents

#: No document enters the mix more often.
MOST = 2.0
#: Weights of the sources in order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix against words of the corpus.
SHARE = 1.5
#: Newton steps at most, and the gap to a target, as a share of it, that ends them.
STEPS = 50
CLOSE = 1e-9
#: Bins of the histogram that sets each source's threshold, over twice the usual range.
BINS = 8192
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Word target of each source, from ``source`` and ``source_size`` (one row per source).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` of all words.  No target exceeds ``most`` times its source; what
    is over goes to the others by weight.  Sources reach that limit in the order
    of limit against weight, so one running sum finds who is limited.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limited = (
        ranked.withColumn("weight", weight)
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("total", share * F.sum("source_size").over(everything))
    )
    full_at = F.col("limit") / F.col("weight")
    before = Window.orderBy(full_at, "place").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(full_at, "place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = limited.withColumn("level", level)
    first = F.min_by("level", F.when(full_at > F.col("level"), F.struct(full_at, "place"))).over(everything)
    final = F.coalesce(first, F.lit(float("inf")))
    return shared.select("source", "source_size", F.least("limit", F.col("weight") * final).alias("target"))


def tilts(words: DataFrame, targets: DataFrame, most: float = MOST) -> DataFrame:
    """``source`` and the ``tilt`` that makes its documents meet its target.

    ``words`` has ``source``, ``prior`` and ``words`` (a sum over documents).
    A Newton step that leaves the range known to hold the solution is replaced
    by halving that range.
    """
    rate = F.col("prior") * F.exp("tilt")
    state = targets.where("target > 0").select("source", "target", F.lit(0.0).alias("tilt"), F.lit(-50.0).alias("low"), F.lit(50.0).alias("high"))
    for _ in range(STEPS):
        sums = (
            words.withColumnRenamed("source", "of").join(state, F.col("of").eqNullSafe(F.col("source")))
            .groupBy("source", "target", "tilt", "low", "high")
            .agg(F.sum(F.col("words") * F.least(rate, F.lit(most))).alias("taken"), F.sum(F.when(rate < most, F.col("words") * rate).otherwise(0.0)).alias("slope"))
        )
        short = F.col("target") - F.col("taken")
        low, high = F.when(short > 0, F.col("tilt")).otherwise(F.col("low")), F.when(short > 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + short / F.nullif("slope", F.lit(0.0))
        inside = (newton > low) & (newton < high)
        closed = F.abs(short) <= CLOSE * F.col("target")
        state = cut_lineage(
            sums.select(
                "source", "target",
                F.when(closed, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
                low.alias("low"), high.alias("high"), closed.alias("closed"),
            )
        )
        if state.where("not closed").isEmpty():
            break
        state = state.drop("closed")
    return state.select("source", "tilt")


def number_of(doc_id: Column) -> Column:
    """A number from 0 to 1 hashed from a document's key."""
    return F.xxhash64(doc_id, F.lit("mix")).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))


def draws(sized: DataFrame, per_source: DataFrame, most: float) -> DataFrame:
    """Add the columns of ``per_source``, each document's sure copies ``whole`` and the ``bin`` of its draw for one more."""
    rate = F.round(F.coalesce(F.least(F.col("prior") * F.exp("tilt"), F.lit(most)), F.lit(0.0)), 9)
    part = rate - F.floor(rate)
    return (
        sized.join(broadcast_if_small(per_source.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("whole", F.floor(rate))
        .withColumn("bin", F.when(part > 0, F.least(F.floor(number_of(F.col("doc_id")) / part * (BINS / 2)), F.lit(BINS))))
    )


def mixing_plan(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``tilt`` and ``last``, the last bin whose documents get one more copy.

    ``sized`` is materialised and has ``doc_id``, ``source``, ``size`` and ``prior``.
    """
    words = cut_lineage(sized.groupBy("source", "prior").agg(F.sum("size").alias("words")))
    targets = cut_lineage(source_targets(words.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most))
    tilted = tilts(words, targets, most).withColumnRenamed("source", "of")
    plan = cut_lineage(targets.join(tilted, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))
    filled = Window.partitionBy("source").orderBy("bin")
    reached = (
        draws(sized, plan, most)
        .groupBy("source", "target", F.coalesce("bin", F.lit(-1)).alias("bin"))
        .agg(F.sum(F.col("size") * F.col("whole")).alias("sure"), F.sum(F.when(F.col("bin") >= 0, F.col("size")).otherwise(0)).alias("more"))
        .withColumn("reached", F.sum("more").over(filled) + F.sum("sure").over(Window.partitionBy("source")))
    )
    near = F.struct(F.abs(F.col("reached") - F.col("target")), "bin")
    last = reached.where(F.col("bin") < BINS).groupBy(F.col("source").alias("of")).agg(F.min_by("bin", near).alias("last"))
    return cut_lineage(plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))


def described(prior: Column | None, id_col: str, text_col: str, source_col: str) -> list[Column]:
    """``doc_id``, ``source``, ``size`` and ``prior`` of each document."""
    return [
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col).cast("string")).alias("size"),
        (F.lit(1.0) if prior is None else F.exp(F.round(F.log(prior), 2))).alias("prior"),
    ]


def copies() -> Column:
    """Copies of each document, from its draw and its source's last bin; none without words."""
    more = F.when(F.col("bin") <= F.col("last"), 1).otherwise(0)
    return F.when(F.col("size") > 0, F.col("whole") + more).otherwise(0).cast("int")


def mix_documents(
    docs: DataFrame,
    *,
    prior: Column | None = None,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document enters the mix.

    ``prior`` (over columns of ``docs``) favours documents within their source;
    it counts to two digits behind the point of its logarithm.  Returns
    ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    (words that the mix takes, repeats counted), one row per row of ``docs``.
    """
    sized = cut_lineage(docs.select(described(prior, id_col, text_col, source_col)))
    counted = draws(sized, mixing_plan(sized, weights, share, most), most).withColumn("copies", copies())
    return counted.select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def repeat_documents(docs: DataFrame, *, prior: Column | None = None, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Texts are not exchanged.
    """
    columns = described(prior, "doc_id", "text", "source")
    plan = mixing_plan(cut_lineage(docs.select(columns)), weights, share, most)
    counted = draws(docs.select(F.struct("*").alias("document"), *columns), plan, most)
    return counted.select("document", F.explode(F.array_repeat(F.lit(0), copies()))).select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, their sources at the usual weights."""
    return mix_documents(read_documents(spark, folder))

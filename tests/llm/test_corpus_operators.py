"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

import hashlib
import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retailflow.llm import near_copies as near_copies_module
from retailflow.llm import personal_data, repeated_lines, suffix_repeats
from retailflow.llm.benchmark_leaks import benchmark_leaks
from retailflow.llm.components import components
from retailflow.llm.exact_copies import exact_copies, grace
from retailflow.llm.mixing import mix_documents, repeat_documents
from retailflow.llm.near_copies import near_copies
from retailflow.llm.quality import document_quality, fit, line_features, marginals, score_quality, scored
from retailflow.llm.repeated_lines import remove_repeated_lines
from retailflow.llm.tables import broadcast_if_small, keyed_text
from retailflow.llm.token_counts import WORD_MARK, count_tokens, token_counts
from retailflow.llm.token_files import TokenFile, WordEncoder, perfect_hash, read_token_files, slots_of, write_token_files

SCHEMA = "doc_id long, text string, source string, kept string, size string, share string, root string"


def made_up_texts() -> list[str | None]:
    """Invented texts with copies, near copies, shared sentences, blanks and one very long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ba", "no", "té", "ri", "sol", "mu"]) for _ in range(rng.randint(1, 4)))
    sentence = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    texts = [" ".join(sentence(rng.randint(3, 12)) for _ in range(rng.randint(1, 12))) for _ in range(30)]
    long = " ".join(sentence(9) for _ in range(40))
    near = long.split(" ")
    near[50] = "other"
    shared = sentence(15)
    texts += [long, long, long.upper(), " ".join(near), texts[0] + "\n" + shared, texts[1] + " " + shared + " " + texts[2]]
    return [*texts, "", "", None, " \n ", "one", "=" * 300, "=" * 120 + "x", sentence(9) * 2000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "x", "x", "x", "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def with_null_and_repeated_keys(docs):
    return docs.union(docs.where("doc_id < 5")).union(docs.where("doc_id in (30, 31, 36)").withColumn("doc_id", F.lit(None).cast("long")))


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_copies_match_grouping_by_content(docs):
    lowered = {i: t.encode().lower() for i, t in texts_of(docs).items()}
    groups = {}
    for i, t in lowered.items():
        groups.setdefault(t, []).append(i)
    want = {(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t).hexdigest()) for i, t in lowered.items()}
    assert {tuple(r) for r in exact_copies(docs).collect()} == want
    assert {tuple(r) for r in exact_copies(docs, memory_bytes=3000).collect()} == want


def test_grace_spills_and_still_folds_all_copies():
    entries = [(int(hashlib.md5(str(i % 90).encode()).hexdigest()[:16], 16), str(i % 90).encode() * 20, i, 1) for i in range(400)]
    got = {(content, key, n) for _, content, key, n in grace(entries, 2000)}
    assert len(got) == 90 and sum(n for *_, n in got) == 400 and max(key for _, key, _ in got) == 399


def test_repeated_byte_strings_match_brute_force(docs):
    first, want = {}, {}
    for i, text in sorted(texts_of(docs).items()):
        raw = text.encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first.setdefault(raw[p : p + 50], i) < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(raw, gone, strict=True) if not g)
        want[i] = (len(raw), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix_repeats.remove_repeated_bytes(docs).collect()}
    assert got == want and any(n for _, n, *_ in want.values())


@pytest.mark.parametrize("letters", [b"ab", b"abcdefgh", b"\0\1\xff", b"="])
def test_two_stage_order_matches_direct_sorting(letters):
    rng = random.Random(5)
    text = b"".join(bytes([rng.choice(letters)]) * rng.choice([1, 1, 1, 2, 3, 120]) for _ in range(400)) * 2
    raw, length = np.frombuffer(text, np.uint8), suffix_repeats.LENGTH
    for wanted in (np.arange(len(raw) - length + 1), np.arange(7, len(raw) - length, 13)):
        order = suffix_repeats.sorted_suffixes(raw, wanted)
        strings = [(text + bytes(length))[p : p + length] for p in order]
        assert strings == sorted(strings) and set(wanted) <= set(order) and len(set(order)) == len(order)


def test_near_copies_match_all_pairs(docs):
    def runs(text):
        words = [w for w in text.lower().replace("\n", " ").split(" ") if w]
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: runs(t) for i, t in texts_of(docs).items()}
    linked = {i: {j for j, b in sets.items() if j != i and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in sets.items()}
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_copies(docs).collect()}
    assert {i: n for i, (_, n) in got.items()} == {i: len(x) for i, x in linked.items()}
    assert all((got[i][0] == got[j][0]) for i, x in linked.items() for j in x) and got[33][0] == 30


def test_large_clusters_lose_no_pair(docs, monkeypatch):
    whole = {tuple(r) for r in near_copies(docs).collect()}
    for texts, size in ((1, 4 << 20), (4000, 2000)):
        monkeypatch.setattr(near_copies_module, "BLOCK_TEXTS", texts)
        monkeypatch.setattr(near_copies_module, "BLOCK_BYTES", size)
        assert {tuple(r) for r in near_copies(docs).collect()} == whole


def test_a_large_group_of_variants_matches_all_pairs(spark, monkeypatch):
    # Invented notices that differ in one word of 40, or in two.
    rng = random.Random(8)
    base = [f"w{i}" for i in range(40)]
    texts = []
    for i in range(300):
        words = list(base)
        words[rng.choice((0, 1, 20, 38, 39))] = f"x{i % 90}"
        if i % 3 == 0:
            words[rng.randrange(40)] = "y"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(36)} for t in texts]
    want = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for most in (4000, 70):
        monkeypatch.setattr(near_copies_module, "BLOCK_TEXTS", most)
        assert [r.n_links for r in sorted(near_copies(docs).collect())] == want


def test_components_of_a_long_path(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = spark.createDataFrame([*zip(path, path[1:], strict=False), (200, 201)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {*((i, 0) for i in range(100)), (200, 200), (201, 200)}


def test_repeated_sentences_keep_their_first_place(docs):
    before = texts_of(docs)
    for r in remove_repeated_lines(docs).collect():
        at, kept = 0, ""
        for cut in r.removed:
            kept, at = kept + before[r.doc_id][at : cut.start], cut.end
        assert r.text == kept + before[r.doc_id][at:] and r.n_removed == len(r.removed)
    after = texts_of(remove_repeated_lines(docs))
    assert after[30] == before[30] and not after[31] and not after[32]
    assert after[35] != before[35] and before[35].split(". ")[-1]


def test_common_and_rare_lines_are_removed_alike(docs, monkeypatch):
    spread = {tuple(r) for r in remove_repeated_lines(docs).select("doc_id", "text", "n_removed").collect()}
    monkeypatch.setattr(repeated_lines, "COMMON", 1)
    assert {tuple(r) for r in remove_repeated_lines(docs).select("doc_id", "text", "n_removed").collect()} == spread


def test_lines_are_exchanged_once_and_a_common_one_meets_in_no_task(spark):
    texts = [f"This notice stands below every page.\nBut page number {i} is like no other." for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2).cache()
    assert texts_of(remove_repeated_lines(docs)) == {i: text if i == 0 else text.split("\n")[1] for i, text in enumerate(texts)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = remove_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Lines by digest, what is removed by document, and the documents themselves.
    assert plan.count("Exchange hashpartitioning") == 3
    found = repeated_lines.units(keyed_text(docs).withColumn("version", F.xxhash64("text")))
    assert found.count() == 400 and found.groupBy("digest").count().agg(F.max("count")).first()[0] <= 2


def test_many_lines_leave_a_long_text_quickly(spark):
    lines = [f"made-up line number {i} of a very long text\n" for i in range(30_000)]
    docs = spark.createDataFrame([(1, "".join(lines)), (2, "Ünlike.\n" + "".join(lines[::-1]) + "The end")], "doc_id long, text string")
    start = time.monotonic()
    assert texts_of(remove_repeated_lines(docs)) == {1: "".join(lines), 2: "Ünlike.\nThe end"}
    assert time.monotonic() - start < 60


def test_short_lines_and_sentences_repeat_too(spark):
    passage = "The harbour opens at six in summer. Bring coins. Boats leave every hour until the evening. No dogs."
    texts = [
        f"{passage}\nAll rights reserved.\nFirst page",
        passage + "\nAll rights reserved.\nSecond page",
        f"News of today: {passage} Thanks.",
        "all  rights reserved.",
        "Bring coins. That is what the keeper of the museum told us.",
        "Ha ha. Ha ha. Ha ha.",
        f"No. {passage} Yes.",
    ]
    after = texts_of(remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [after[i] for i in range(7)] == [
        texts[0], "Second page", "News of today: The harbour opens at six in summer. Thanks.", "", texts[4], texts[5], "No. Yes.",
    ]


def test_scoring_much_text_takes_bounded_memory():
    lines = pa.array(["Some words, in a line.\nAnd some in the next.\n" * 4, "$$ || ##\n" * 9] * 5)
    own, _, firsts = line_features(lines)
    model = fit(own, firsts, np.array([1, 0] * 5))
    batch = pa.record_batch({"text": ["Some words, in a line.\nAnd $$ in the next.\n" * 100] * 3000})
    tracemalloc.start()
    scores = np.concatenate([s for _, s in scored(model, [batch])])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 3000 and np.ptp(scores) < 1e-9
    assert most < 100 << 20


def test_leaks_are_found_with_changed_parameters_only_when_consistent(spark):
    asked = "A train leaves Ulm at 9 and travels 120 km to Bonn while Ulm sends another train after 30 minutes towards the coast"
    other = asked.replace("Ulm", "Gera").replace("Bonn", "Kiel").replace("120", "75").replace("30", "45")
    mixed = asked.replace("Ulm", "Gera", 1).replace("9", "8")
    rows = [(1, f"so they say {asked} and more"), (2, other), (3, "nothing of the kind stands here, only words and more words"), (4, None), (5, mixed)]
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, asked), (8, "too short"), (None, asked), (9, None)], "item_id long, text string"), loose=0.0)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}


def test_leaks_are_found_in_any_case(spark):
    asked = "Which of the rivers that rise in the Alps carries the most water past the city of Basel in spring"
    loud = "NAME THE METAL THAT IS LIQUID IN A ROOM OF COMMON WARMTH AND SAY WHY"
    other = "NAME THE METAL THAT IS LIQUID IN A FURNACE WHILE COPPER STAYS SOLID, THEN STOP"
    rows = [(1, f"NOTE: {asked.upper()}? YES"), (2, asked.lower()), (3, loud.lower()), (4, loud), (5, other + " NOW")]
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, asked), (8, loud)], "item_id long, text string"), held=0.9)
    assert {(r.doc_id, r.item_id, r.share) for r in found.collect()} == {(1, 7, 1.0), (2, 7, 1.0), (3, 8, 1.0), (4, 8, 1.0)}


def test_different_values_must_stay_different(spark):
    asked = "A train leaves Ulm at 9 and travels 120 km to Bonn while Ulm sends another train after 30 minutes towards the coast"
    same = asked.replace("Ulm", "Gera").replace("Bonn", "Gera").replace("120", "9").replace("30", "9")
    other = asked.replace("Ulm", "Gera").replace("Bonn", "Kiel").replace("120", "75").replace("30", "45")
    found = benchmark_leaks(spark.createDataFrame([(1, same), (2, other)], "doc_id long, text string"), spark.createDataFrame([(7, asked)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [2]


def test_short_questions_are_found_whole(spark):
    rows = [(1, "So, who built the old mill? Nobody knows."), (2, "Who built the old house"), (3, "WHO BUILT THE OLD MILL"), (4, "mill"), (5, "Tell how far it is to Gera")]
    items = [(7, "Who built the old mill?"), (8, "Tell how far it is to Ulm"), (9, ""), (10, "How far is it to Ulm")]
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.share) for r in found.collect()} == {(1, 7, 1.0), (3, 7, 1.0), (5, 8, 1.0)}


def test_only_small_tables_are_broadcast(spark):
    few_but_long = spark.createDataFrame([(i, ["x" * 9000] * 10) for i in range(20)], "a long, b array<string>")
    plan = lambda df: df._jdf.queryExecution().toString()
    assert "broadcast" in plan(broadcast_if_small(few_but_long)) and "broadcast" not in plan(broadcast_if_small(few_but_long, 1 << 20))


def test_a_repeated_phrase_is_no_leak_but_a_question_in_pieces_is(spark):
    words = [f"w{chr(97 + i // 6)}{chr(97 + i % 6)}" for i in range(32)]
    phrase, halves = " ".join(words[:8]), (" ".join(words[:16]), " ".join(words[16:]))
    rows = [(1, f"{phrase} then some {phrase} then more {phrase} and so on"), (2, f"{halves[0]} with something put between {halves[1]}")]
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(words))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.share) for r in found.collect()] == [(2, 7, 1.0)]


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 50), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_documents(docs, prior=F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)).join(docs, "doc_id")
    sums = got.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size"), F.sum("size").alias("check"))
    for r in sums.collect():
        assert abs(r.taken - r.target) <= 0.02 * r.target and r.target <= 2 * r["size"] and r["size"] == r.check
    assert got.agg(F.sum("taken")).first()[0] == pytest.approx(1.5 * got.agg(F.sum("size")).first()[0], rel=0.02)
    assert got.where("taken > 2 * size").isEmpty()
    assert repeat_documents(docs).count() == mix_documents(docs).agg(F.sum("copies")).first()[0]


def test_token_counts_match_every_segmentation():
    scores = {WORD_MARK: -3.0, WORD_MARK + "a": -2.0, "a": -2.5, "ab": -2.2, "b": -3.0, "aba": -4.9, "ba": -2.9}

    def best(word):
        if not word:
            return 0.0, 0
        return max((scores[word[:n]] + s, k + 1) for n in range(1, len(word) + 1) if word[:n] in scores for s, k in [best(word[n:])])

    words = {WORD_MARK + "".join(w) for n in range(1, 6) for w in np.array(np.meshgrid(*[["a", "b"]] * n)).reshape(n, -1).T}
    counts = count_tokens(words, scores)
    assert counts == {w: best(w)[1] for w in words}
    assert count_tokens({"é"}, scores) == {"é": 2}


def test_token_files_round_trip(spark, scratch, docs, with_null_and_repeated_keys):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for name, table in (("plain", docs), ("odd", with_null_and_repeated_keys)):
        folder = os.path.join(scratch, f"ids-{name}")
        files = write_token_files(table, path, folder)
        got = sorted(read_token_files(files, folder).collect(), key=lambda r: r.start)
        ids = {t: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4") for t in texts_of(docs).values()}
        assert sorted(((r.doc_id is not None, r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted(((r.doc_id is not None, r.doc_id), len(x), zlib.crc32(x.tobytes())) for r in table.collect() for x in [ids[r.text or ""]])
        assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
        held = [TokenFile(f"{folder}/{r.file}") for r in files.collect()]
        assert [x for f in held if (x := f.get(7)) is not None][0].tolist() == ids[texts_of(docs)[7]].tolist()
        assert all(f.get(10**9) is None for f in held)


def test_words_of_any_letters_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    texts = ["İstanbul, DİYARBAKIR. Izmir", "ÉTÉ Straße STRAẞE Ÿ ÿ!", "300 \u212a and 5 \u212bngström", "Word WORD, word"]
    ids, sizes = encoder.encode(pa.array(texts))
    alone = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.parts_letters and sizes.tolist() == [len(x) for x in alone] and ids.tolist() == sum(alone, [])


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_perfect_hash_has_no_gaps(n):
    keys = np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n)
    moves, slots = perfect_hash(keys)
    assert sorted(slots) == list(range(n)) and (slots_of(keys, moves, n) == slots).all()


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=6), rng.normal(size=(2, 2))
    got, _ = marginals(scores, moves, np.array([0, 1, 6]))
    weights = {}
    for code in range(32):
        labels = [code >> i & 1 for i in range(5)]
        weights[tuple(labels)] = np.exp(sum(s * y for s, y in zip(scores[1:], labels, strict=True)) + sum(moves[a, b] for a, b in zip(labels, labels[1:], strict=False)))
    total = sum(weights.values())
    assert np.allclose(got, [1 / (1 + np.exp(-scores[0])), *(sum(w for y, w in weights.items() if y[i]) / total for i in range(5))])


def test_quality_holds_on_documents_kept_out(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.95


def test_personal_data_in_usual_and_other_forms(spark, data_dir):
    # Invented addresses and numbers.
    text = "write to a.b@mail.example.org, host 10.0.0.256 or 10.0.0.25, pay 4111 1111 1111 1111 not 4111111111111112, call +1 (555) 010-9999"
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.usual(text)] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    model = personal_data.fit_on_sample(keyed_text(docs))
    found = lambda text: [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.added(text, [], model)]
    assert found("my mail: jane.30[at]mail1[dot]example[dot]org thanks") == [("email", "jane.30[at]mail1[dot]example[dot]org")]
    assert not found("version 3.14 of 2024, lines 12 to 90")


def test_numbers_are_proposed_from_every_group_of_digits(spark, data_dir):
    # Invented addresses and numbers.
    texts = {
        "host 10[.]0[.]0[.]1 is up": [("ip", "10[.]0[.]0[.]1")],
        "resolver 8[.]8[.]8[.]8": [("ip", "8[.]8[.]8[.]8")],
        "In 2024 555-123-4567 was called": [("phone", "555-123-4567")],
        "call 555-123-4567 555-987-6543": [("phone", "555-123-4567"), ("phone", "555-987-6543")],
        "card 4111.1111.1111.1111 ok": [("card", "4111.1111.1111.1111")],
    }
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).select("doc_id", "text")
    model = personal_data.fit_on_sample(keyed_text(docs))
    for text, wanted in texts.items():
        assert set(wanted) <= {(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.proposed(text)}
        assert sorted((personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.added(text, [], model)) == wanted


def test_operators_take_empty_tables_and_odd_keys(spark, empty, docs, with_null_and_repeated_keys):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    operators = [
        exact_copies, near_copies, remove_repeated_lines, suffix_repeats.remove_repeated_bytes, mix_documents, personal_data.find_personal_data,
        lambda d: token_counts(d, {"a": -1.0}), lambda d: score_quality(d, labels),
    ]
    for operator in operators:
        assert operator(empty).count() == 0
        assert operator(with_null_and_repeated_keys).count() == with_null_and_repeated_keys.count()
    assert benchmark_leaks(empty, items).count() == 0 == benchmark_leaks(docs, items).count()

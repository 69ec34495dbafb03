"""Token alignment against a byte-by-byte version, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from retailflow.llm.token_alignment import ByteLevel, SpacedPieces, align_tokens, encode_pieces, score_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def made_up_texts() -> list[str | None]:
    rng = random.Random(9)
    signs = ["the", " ", " ", "  ", "\n", "\t", "é", "ß", "日本", " ", "　", "...", "12", "'ll", "\r\n", "over", "tion", "😀", "​", "à", "<|endoftext|>", "</s>", "<0x41>", "\x00"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 40))) for _ in range(200)]
    return [*texts, None, "", " ", "   ", "a▁b", "plain words only", "plain words only", "x" * 20_000, "many words here " * 20_000]


@pytest.fixture(scope="module")
def aligned(spark, scratch):
    rows = [(i // 2 if i else None, text, "x") for i, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    path = os.path.join(scratch, "aligned")
    align_tokens(docs, (ByteLevel, FIRST), (SpacedPieces, SECOND)).write.parquet(path)
    return spark.read.parquet(path)


def expected() -> list[tuple]:
    """Every document's numbers, from the tokens of its whole text laid over its bytes."""
    byte_level = Tokenizer.from_file(FIRST)
    byte_level.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    bytes_of = ByteLevel(FIRST).bytes_of
    name = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    found, holders = [], Counter()
    for i, text in enumerate(made_up_texts()):
        key, whole = (i // 2 if i else -1), (" " + (text or "")).encode()
        a = [(t, bytes_of[t]) for t in byte_level.encode(whole.decode(), add_special_tokens=False).ids] if text else []
        b = [(t, name(t)) for t in model.encode(text)] if text else []
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append((key, 0, 0, 0, "", Counter()))
            continue
        at_byte = [[i for i, (_, own) in enumerate(side) for _ in own] for side in (a, b)]
        links = Counter((a[x][0], b[y][0]) for x, y in set(zip(*at_byte)))
        groups, start = [], 0
        for end in range(1, len(whole) + 1):
            if end == len(whole) or all(side[end] != side[end - 1] for side in at_byte):
                groups.append("|".join(",".join(str(side[i][0]) for i in dict.fromkeys(own[start:end])) for side, own in zip((a, b), at_byte)))
                start = end
        holders.update(links.keys())
        found.append((key, len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return sorted((*r[:5], r[5].total(), sum(n for l, n in r[5].items() if holders[l] == best[l[0]]), sum(n * holders[l] for l, n in r[5].items())) for r in found)


def test_equals_byte_by_byte_version(spark, aligned):
    got = score_links(aligned).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_links, r.n_best, r.count_sum) for r in got) == expected()


def test_broken_piece_leaves_others_alone():
    """A piece that a tokenizer changes is set aside, and its neighbours keep their ids."""
    pieces = [" one", " ▁", " two", " three"]
    ids, counts = encode_pieces(SpacedPieces(SECOND), pieces)
    assert counts.tolist()[1] == 0 and all(counts[[0, 2, 3]] > 0)
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=SECOND).encode("one two three")


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "aligned-empty")
    align_tokens(spark.createDataFrame([], "doc_id long, text string"), (ByteLevel, FIRST), (SpacedPieces, SECOND)).write.parquet(path)
    assert score_links(spark.read.parquet(path)).count() == 0

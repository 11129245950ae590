"""Removal of repeated passages on texts made up for these tests, against a brute-force version."""

import random

import numpy as np
import pytest

from spindle.llm import passages
from spindle.llm.suffixes import BASE, Suffixes

SCHEMA = "doc_id long, text string, kept string, _doc string, _hash int, spans int"


def cut_by_hand(rows, length):
    """Per row the remaining bytes, and the number of separate parts cut out."""
    texts = [(-(2**63) if key is None else key, (text or "").encode()) for key, text in rows]
    first = {}
    for key, text in texts:
        for i in range(len(text) - length + 1):
            window = text[i:i + length]
            first[window] = min(first.get(window, key), key)
    out = []
    for (key, text), (given, _) in zip(texts, rows):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < key:
                gone[i:i + length] = b"\1" * length
        starts = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((given, len(text), bytes(b for b, g in zip(text, gone) if not g), starts))
    return out


def made_up_rows():
    draw = random.Random(11)
    words = ["lorem", "Épée", "ta", "miraba", "zo", "123", "\n"]
    line = " ".join(draw.choices(words, k=14))
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(40)]
    texts += [line + t[:60] for t in texts[:10]] + [t + line for t in texts[:10]] + [line[:49], line[:55]] + texts[:5] + [texts[0]] * 20
    texts += ["a" * 500, "a" * 49, "ab" * 100, "", None, " ".join(draw.choices(words, k=20_000)) + line]
    rows = list(enumerate(texts))
    return rows + [(3, line), (3, line), (None, texts[1]), (None, None)]


@pytest.mark.parametrize("block_bytes, common_blocks", [(4_000_000, 256), (2_000, 256), (2_000, 2)])
def test_passages_match_brute_force(spark, monkeypatch, block_bytes, common_blocks):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(passages, "BUCKET_BYTES", block_bytes)
    monkeypatch.setattr(passages, "COMMON_BLOCKS", common_blocks)
    rows = made_up_rows()
    docs = spark.createDataFrame([(key, text, "x", "y", 1, 2) for key, text in rows], SCHEMA).repartition(3)
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"]), len(r["spans"])) for r in passages.without_repeated_passages(docs).collect()]
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    assert sorted(got, key=order) == sorted(cut_by_hand(rows, passages.LENGTH), key=order)


def test_no_documents(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    empty = spark.createDataFrame([(1, None, "", "", 0, 0)], SCHEMA)
    assert [tuple(r) for r in passages.without_repeated_passages(empty).collect()] == [(1, 0, bytearray(), [])]


@pytest.mark.parametrize("base", [BASE, 1])
@pytest.mark.parametrize("length", [8, 9, 50])
def test_equal_windows_are_found_even_if_hashes_collide(base, length):
    """With base 1 a hash only adds up bytes, so windows with the same letters collide."""
    draw = random.Random(length)
    texts = [bytes(draw.choices(b"ab", k=draw.randint(0, 90))) for _ in range(50)]
    texts += [texts[3], texts[4] * 3, b"a" * 200, b""]
    rank = np.array([draw.randint(0, 30) for _ in texts])
    windows = [(text[i:i + length], r) for text, r in zip(texts, rank) for i in range(len(text) - length + 1)]
    lowest = {}
    for window, r in windows:
        lowest[window] = min(lowest.get(window, r), r)
    suffixes = Suffixes(texts, length, base)
    got = suffixes.occur_earlier(np.arange(len(windows)), suffixes.anchors(), rank)
    assert got.tolist() == [lowest[window] < r for window, r in windows]

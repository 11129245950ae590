"""Removing passages that repeat an earlier document, found by sorting suffixes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.suffixes import Suffixes, mixed
from spindle.sources.tables import read_table

#: Bytes that a repeated string must have.
LENGTH = 50
#: Bytes of text that one task compares at a time.
BLOCK_BYTES = 4_000_000
#: Bytes of all texts per bucket of anchors.
BUCKET_BYTES = 1_000_000
#: An anchor found in more blocks than this doesn't keep its windows together; each goes its own way.
COMMON_BLOCKS = 256
LOW = np.uint64(2**32 - 1)
HALF = np.uint64(32)
NO_ID = -(2**63)


def bucket_of(anchor: np.ndarray, buckets: int) -> np.ndarray:
    return ((anchor >> HALF) % np.uint64(buckets)).astype(np.int64)


def parts(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``group`` with the places where it stands, in order."""
    order = np.argsort(group, kind="stable")
    ends = np.flatnonzero(np.diff(group[order], append=-1)) + 1
    for begin, end in zip(np.r_[0, ends[:-1]], ends):
        yield int(group[order[begin]]), order[begin:end]


def joined(blobs: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), dtype=kind)


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows starts."""
    change = np.ones(len(columns[0]), dtype=bool)
    change[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(change)


class Block:
    """The documents of one block, always in the same order."""

    def __init__(self, docs: pd.DataFrame, length: int):
        docs = docs.sort_values(["_doc", "_hash"], ignore_index=True)
        self.docs, self.rank = docs, docs["_doc"].to_numpy()
        self.suffixes = Suffixes(list(docs["_text"]), length)
        self.anchor = self.suffixes.anchors()


def anchor_hashes(docs: pd.DataFrame, length: int, buckets: int) -> pd.DataFrame:
    """The distinct anchors of a block, one row per bucket of anchors."""
    block = Block(docs, length)
    anchor = np.unique(block.anchor[runs(block.anchor)]) if len(block.anchor) else block.anchor
    rows = [(bucket, int(docs["_block"].iloc[0]), (anchor[at] & LOW).astype("<u4").tobytes())
            for bucket, at in parts(bucket_of(anchor, buckets))]
    return pd.DataFrame(rows, columns=["_bucket", "_block", "_anchors"])


def shared_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """Tell every block which of its anchors in this bucket other blocks hold too, and which of them very many hold."""
    anchor = joined(rows["_anchors"], "<u4")
    block = np.repeat(rows["_block"].to_numpy(), rows["_anchors"].str.len() // 4)
    _, which, count = np.unique(anchor, return_inverse=True, return_counts=True)
    held = count[which]
    shared = np.flatnonzero(held > 1)
    out = [(b, int(rows["_bucket"].iloc[0]), anchor[shared[at]].tobytes(), (held[shared[at]] > COMMON_BLOCKS).tobytes())
           for b, at in parts(block[shared])]
    return pd.DataFrame(out, columns=["_block", "_bucket", "_anchors", "_common"])


def spans_of(row: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """``row, from, to`` of the bytes that windows starting at ``start`` cover; neighbours are joined. Windows come in order."""
    first = runs(row, start - np.arange(len(start))) if len(row) else np.zeros(0, dtype=np.int64)
    last = np.r_[first[1:], len(row)][:len(first)] - 1
    return np.stack([row[first], start[first], start[last] + length], axis=1).astype("<i8")


PIECES = "_bucket long, _block long, _docs binary, _rows binary, _starts binary, _sizes binary, _text binary, _spans binary"


def open_pieces(docs: pd.DataFrame, shared: pd.DataFrame, length: int, buckets: int) -> pd.DataFrame:
    """Settle what repeats within a block, and cut out the text that other blocks must judge, one row per bucket.

    A window that repeats an earlier document of its block is settled, so of any
    passage a block sends on one copy only. The rest is sent where it shares an
    anchor with another block; neighbouring windows of one anchor stay together.
    """
    empty = pd.DataFrame(columns=[c.split()[0] for c in PIECES.split(", ")])
    if docs.empty:
        return empty
    block = Block(docs, length)
    windows, anchor, number = block.suffixes, block.anchor, int(docs["_block"].iloc[0])
    if not len(anchor):
        return empty
    first = runs(anchor, windows.row)
    size = np.diff(np.r_[first, len(anchor)])
    value, row = anchor[first], windows.row[first]

    order = np.lexsort((row, value))
    alike = (value[order][1:] == value[order][:-1]) & (row[order][1:] != row[order][:-1])
    local = np.isin(value, value[order][1:][alike])
    inside = np.flatnonzero(np.repeat(local, size))
    settled = np.zeros(len(anchor), dtype=bool)
    settled[inside] = windows.occur_earlier(inside, anchor[inside], block.rank)

    known = (np.repeat(shared["_bucket"].to_numpy(dtype=np.uint64), shared["_anchors"].str.len() // 4) << HALF
             | joined(shared["_anchors"], "<u4"))
    by_value = np.argsort(known)
    known, common = known[by_value], joined(shared["_common"], "?")[by_value]
    wanted = bucket_of(value, buckets).astype(np.uint64) << HALF | value & LOW
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    found = known[at] == wanted if len(known) else np.zeros(len(value), dtype=bool)
    single = np.repeat(found & common[at] if len(known) else found, size)

    sent = np.flatnonzero(np.repeat(found, size) & ~settled)
    new = np.zeros(len(sent), dtype=bool)
    if len(sent):
        new[runs(anchor[sent], sent - np.arange(len(sent)), windows.row[sent])] = True
        new |= single[sent]
    begin = np.flatnonzero(new)
    end = np.r_[begin[1:], len(sent)][:len(begin)] - 1
    start, stop = windows.start[sent[begin]], windows.start[sent[end]] + length
    key = np.where(single[sent[begin]], mixed(windows.hashes(start, length)), anchor[sent[begin]])
    row = windows.row[sent[begin]]
    text = windows.text.tobytes()
    out = [(bucket, number, block.rank[row[at]].tobytes(), row[at].tobytes(), (start[at] - windows.begin[row[at]]).tobytes(),
            (stop[at] - start[at]).tobytes(), b"".join([text[a:b] for a, b in zip(start[at], stop[at])]), b"")
           for bucket, at in parts(bucket_of(key, buckets))]
    done = np.flatnonzero(settled)
    spans = spans_of(windows.row[done], windows.start[done] - windows.begin[windows.row[done]], length)
    out.append((number % buckets, number, b"", b"", b"", b"", b"", spans.tobytes()))
    return pd.DataFrame(out, columns=empty.columns)


def judged_pieces(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """``_block, _spans``: the bytes that repeat an earlier document, among the pieces of one bucket and those settled before."""
    out = [(b, s) for b, s in zip(rows["_block"], rows["_spans"]) if s]
    sizes = joined(rows["_sizes"], "<i8")
    ends = np.cumsum(sizes)
    text = b"".join(rows["_text"])
    pieces = Suffixes([text[a:b] for a, b in zip(ends - sizes, ends)], length)
    windows = np.arange(len(pieces.start))
    repeated = np.flatnonzero(pieces.occur_earlier(windows, pieces.anchors(), joined(rows["_docs"], "<i8")))
    piece = pieces.row[repeated]
    block = np.repeat(rows["_block"].to_numpy(), rows["_sizes"].str.len() // 8)[piece]
    row, start = joined(rows["_rows"], "<i8")[piece], joined(rows["_starts"], "<i8")[piece]
    start = start + pieces.start[repeated] - pieces.begin[piece]
    for b, at in parts(block):
        out.append((b, spans_of(row[at], start[at], length).tobytes()))
    return pd.DataFrame(out, columns=["_block", "_spans"])


def kept_texts(docs: pd.DataFrame, spans: pd.DataFrame, length: int) -> pd.DataFrame:
    """Join the spans of every document of a block and cut them out of its text."""
    docs = docs.sort_values(["_doc", "_hash"], ignore_index=True)
    found = joined(spans["_spans"], "<i8").reshape(-1, 3)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    cuts: list[list[list[int]]] = [[] for _ in range(len(docs))]
    for row, start, end in found.tolist():
        if cuts[row] and start <= cuts[row][-1][1]:
            cuts[row][-1][1] = max(end, cuts[row][-1][1])
        else:
            cuts[row].append([start, end])
    kept = [b"".join([text[a:b] for a, b in zip([0, *[end for _, end in c]], [*[start for start, _ in c], len(text)])]) if c else text
            for text, c in zip(docs["_text"], cuts)]
    return pd.DataFrame({"_doc": docs["_doc"], "kept": kept, "n_bytes": docs["_text"].str.len(),
                         "spans": [[{"start": a, "end": b} for a, b in c] for c in cuts]})


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut every byte out of the texts that belongs to a string of ``length`` bytes found in a document with a smaller key.

    Texts are judged as they came in, so it doesn't matter what is cut from the
    earlier document. Documents are dealt to blocks of a few megabytes. Each block
    names its anchors, hashes that equal strings always share. Only text around
    anchors found in several blocks travels further, grouped by anchor, and its
    suffixes are sorted to find equal strings. So most of the text moves once.

    Returns ``key, n_bytes, kept, spans``, one row per input row: ``kept`` holds the
    remaining bytes, which need not be valid UTF-8, and ``spans`` the parts cut out.
    A null text counts as empty, and texts below ``length`` bytes stay whole.
    Rows with equal keys don't repeat one another; a null key is the smallest.
    ``key`` must be an integer, ``length`` at least 8. An empty table gives an
    empty result. Other columns are not read.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, buckets = math.ceil(size / BLOCK_BYTES) + 1, math.ceil(size / BUCKET_BYTES) + 1
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("_doc"), content.alias("_text"))
    rows = rows.withColumn("_hash", F.xxhash64("_doc", "_text"))
    rows = rows.select(F.pmod("_hash", F.lit(blocks)).alias("_block"), "_doc", "_hash", "_text")
    by_block = rows.groupBy("_block")

    anchors = by_block.applyInPandas(lambda d: anchor_hashes(d, length, buckets), "_bucket long, _block long, _anchors binary")
    shared = anchors.groupBy("_bucket").applyInPandas(shared_anchors, "_block long, _bucket long, _anchors binary, _common binary")
    pieces = by_block.cogroup(shared.groupBy("_block")).applyInPandas(lambda d, s: open_pieces(d, s, length, buckets), PIECES)
    spans = pieces.groupBy("_bucket").applyInPandas(lambda p: judged_pieces(p, length), "_block long, _spans binary")
    kept = by_block.cogroup(spans.groupBy("_block")).applyInPandas(
        lambda d, s: kept_texts(d, s, length), "_doc long, kept binary, n_bytes long, spans array<struct<start: long, end: long>>")
    return kept.select(F.when(F.col("_doc") != NO_ID, F.col("_doc")).alias(key), "n_bytes", "kept", "spans")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats earlier documents in each document: bytes and spans cut out, and the SHA-256 of the rest."""
    found = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

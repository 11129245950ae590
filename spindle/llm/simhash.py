"""Near-duplicate texts by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import cut
from spindle.llm.components import connected_components
from spindle.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: The fingerprint's 64 bits fall into 16 segments of 4 bits; a segment's bit count fits into its own 4 bits.
SEGMENTS, SEGMENT_BITS = 16, 4
#: Shingle hashes whose bits are counted at once (64 bytes each).
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and lower-cased in A to Z. A text
    with fewer words than a shingle counts as one shingle; one without words
    gets 0. A bit is set if it is set in more than half of the hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    size = min(shingle_words, len(words))
    spans = zip(starts, ends[size - 1:].tolist())  # ends with the last whole shingle
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[i:j], HASH_SEED) for i, j in spans], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``_id, _print``: each row's fingerprint as a signed 64-bit integer."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["_id", "_print"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(compute, f"_id {kind}, _print bigint")


def segment_counts(value: Column) -> Column:
    """All segments' bit counts, each written into the segment's own bits."""
    counts = [F.shiftleft(F.bit_count(F.shiftrightunsigned(value, SEGMENT_BITS * i).bitwiseAND(F.lit(15))).cast("long"),
                          SEGMENT_BITS * i) for i in range(SEGMENTS)]
    total = counts[0]
    for c in counts[1:]:
        total = total.bitwiseOR(c)
    return total


def meeting_cells(cell: Column) -> Column:
    """The cell itself and the cells one bit away in one segment.

    Bit counts of prints at most 2 bits apart differ by at most 2 in total, so
    two such prints have a cell in common.
    """
    near = [cell]
    for i in range(SEGMENTS):
        count = F.shiftrightunsigned(cell, SEGMENT_BITS * i).bitwiseAND(F.lit(15))
        step = F.lit(1 << SEGMENT_BITS * i)
        near += [F.when(count > 0, cell - step), F.when(count < SEGMENT_BITS, cell + step)]
    return F.array_compact(F.array(*near))


def near_prints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between the ids of different prints at most ``MAX_BITS`` bits apart.

    ``prints`` has distinct ``_print`` values with one ``_node`` each. Prints are
    mapped to their segments' bit counts. The Manhattan distance of those counts
    never exceeds the bit distance, so a join on grid cells finds every
    candidate, and the exact distance decides.
    """
    cells = (prints.select("_node", "_print", segment_counts(F.col("_print")).alias("_own"))
             .select("_node", "_print", F.explode(meeting_cells(F.col("_own"))).alias("_cell")))
    a, b = cells.alias("a"), cells.alias("b")
    apart = F.bit_count(F.col("a._print").bitwiseXOR(F.col("b._print")))
    return a.join(b, (F.col("a._cell") == F.col("b._cell")) & (F.col("a._node") < F.col("b._node")) & (apart <= MAX_BITS)) \
        .select(F.col("a._node").alias("a"), F.col("b._node").alias("b"))


def simhash_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked by steps of at most ``MAX_BITS`` bits.

    Returns ``key, fingerprint, component_id``, one row per input row:
    the print as 16 hexadecimal digits and the smallest ``key`` of the group.
    Equal prints are compared once, so copies never meet in pairs. Null and
    empty texts have print 0 and form a group. An empty table gives an empty
    result. Rows that repeat a key all appear. Other columns are not read.
    """
    rows = cut(fingerprints(docs, key, text, shingle_words))
    prints = cut(rows.groupBy("_print").agg(F.min("_id").alias("_node")))
    groups = connected_components(near_prints(prints))
    found = (prints.join(groups, prints["_node"] == groups["node"], "left")
             .select("_print", F.coalesce("component", "_node").alias("component_id")))
    return rows.join(found, "_print").select(
        F.col("_id").alias(key), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_duplicates(read_table(spark, data_dir, "documents"))

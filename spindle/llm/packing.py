"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import buckets_for, cut, running_total
from spindle.llm.cutting_stock import cut_plan
from spindle.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Lengths are planned in steps of this many tokens; up to one step less is lost for each piece of a sequence.
UNIT = 16
#: Patterns that fill less of a sequence are not used; their documents are cut instead.
FULL_ENOUGH = 0.98
#: Positions of a given order that are packed together.
STRETCH = 10_000
#: How the vocabulary splits a text before it merges bytes. Runs are possessive, which saves the matcher from going back.
SPLIT = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

PIECE = "_id string, _order long, _label string, start long, length long, ids_crc32 long, doc_tokens long"

_encoders: dict[str, Callable[[str], bytes]] = {}


def encoder(ranks_file: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, each as four little-endian bytes.

    Whole texts are encoded at once. Added tokens such as ``<|endoftext|>``, which
    the JSON file beside the ranks lists, are only looked for in texts that hold one.
    """
    if ranks_file in _encoders:
        return _encoders[ranks_file]
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def ids(text: str) -> bytes:
        wanted = {token for token in added if token in text}
        return encoding.encode_to_numpy(text, allowed_special=wanted, disallowed_special=()).astype("<u4", copy=False).tobytes()

    return _encoders.setdefault(ranks_file, ids)


def document_ids(text: str | None, ranks_file: str) -> bytes:
    return encoder(ranks_file)(text or "") + np.array([END_ID], dtype="<u4").tobytes()


def token_pieces(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Cut the ids of every ``_text`` into whole sequences and one remainder: the columns of ``PIECE``.

    ``_marks`` holds the checksum of the remainder's first ``UNIT`` ids, of its
    first two units and so on, for pieces that are cut again later.
    """
    def cut_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, order, label, content in batch.itertuples(index=False):
                ids = document_ids(content, ranks_file)
                for at in range(0, len(ids), 4 * SEQUENCE_TOKENS):
                    piece = ids[at:at + 4 * SEQUENCE_TOKENS]
                    crc, marks = 0, []
                    for unit in range(0, len(piece), 4 * UNIT):
                        marks.append(crc := zlib.crc32(piece[unit:unit + 4 * UNIT], crc))
                    kept = np.array(marks, dtype="<u4").tobytes() if len(marks) < SEQUENCE_TOKENS // UNIT else None
                    rows.append((doc, order, label, at // 4, len(piece) // 4, crc, len(ids) // 4, kept))
            yield pd.DataFrame(rows, columns=["_id", "_order", "_label", "start", "length", "ids_crc32", "doc_tokens", "_marks"])

    return docs.select("_id", "_order", "_label", "_text").mapInPandas(cut_ids, f"{PIECE}, _marks binary")


class Places:
    """Where the piece with a given size and rank goes: a sequence of a pattern, or a stretch of the cut stream."""

    def __init__(self, counts: np.ndarray):
        units = len(counts) - 1
        self.steps: dict[int, list[tuple[int, int, int]]] = {}  # size: (first rank, first sequence, pieces per sequence)
        taken = np.zeros(units + 1, dtype=np.int64)
        sequences = 0
        whole = np.where(np.arange(units + 1) == units, 0, counts)
        for bins, pattern in [(int(counts[units]), {units: 1}), *cut_plan(whole, FULL_ENOUGH)]:
            for size, pieces in pattern.items():
                self.steps.setdefault(size, []).append((int(taken[size]), sequences, pieces))
                taken[size] += bins * pieces
            sequences += bins
        left = (counts - taken) * np.arange(units + 1)
        self.taken, self.stream = taken, np.cumsum(left) - left  # where each size's left pieces start, in units
        self.first_stream, self.units = sequences, units

    def of(self, size: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence ids, and for pieces of the stream the tokens before their sequence ends (else -1)."""
        steps = np.array(self.steps.get(size, [(0, 0, 1)]))
        step = steps[np.searchsorted(steps[:, 0], rank, side="right") - 1]
        sequence = step[:, 1] + (rank - step[:, 0]) // step[:, 2]
        at = self.stream[size] + (rank - self.taken[size]) * size
        loose = rank >= self.taken[size]
        return (np.where(loose, self.first_stream + at // self.units, sequence),
                np.where(loose, (self.units - at % self.units) * UNIT, -1))


def sizes_of(length: pd.Series) -> pd.Series:
    return -(-length // UNIT)


def in_sequences(rows: pd.DataFrame, places: Places) -> pd.DataFrame:
    """Give every piece its ``sequence_id`` and cut those that run past the end of their sequence in two."""
    rows = rows.assign(sequence_id=np.int64(0), _room=np.int64(-1))
    for size, at in rows.groupby(sizes_of(rows["length"])).groups.items():
        rows.loc[at, "sequence_id"], rows.loc[at, "_room"] = places.of(size, rows.loc[at, "_rank"].to_numpy())
    too_long = (rows["_room"] >= 0) & (rows["length"] > rows["_room"])
    left = rows[too_long]
    first = [int(np.frombuffer(m, dtype="<u4")[room // UNIT - 1]) for m, room in zip(left["_marks"], left["_room"])]
    rest = left["length"] - left["_room"]
    return pd.concat([rows[~too_long], left.assign(length=left["_room"], ids_crc32=first),
                      left.assign(start=left["start"] + left["_room"], length=rest, sequence_id=left["sequence_id"] + 1,
                                  ids_crc32=[crc_of_rest(*x) for x in zip(left["ids_crc32"], first, rest)])], ignore_index=True)


def crc_of_rest(whole: int, first: int, tokens: int) -> int:
    """The checksum of the last ``tokens`` ids, from those of all ids and of the ids before them."""
    zeros = bytes(4 * int(tokens))
    return int(whole) ^ zlib.crc32(zeros, first) ^ zlib.crc32(zeros)


def pack(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", order: str | None = None,
         label: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``SEQUENCE_TOKENS`` tokens, an end id after each document.

    The lengths' histogram (at most ``SEQUENCE_TOKENS / UNIT`` counts) goes to a
    linear program that finds the patterns filling sequences best. Documents of
    one length are ranked, and their ranks tell each its pattern and sequence.
    Pieces that no good pattern takes are laid end to end and cut where a
    sequence is full, so at most one sequence is left partly empty by them.

    ``order`` names a column with the documents' positions, whole numbers from 0.
    Then every ``STRETCH`` positions are packed on their own, and the sequences
    are numbered by the first document in them. So the sequences follow the order
    to within one stretch. ``label`` names a column that every piece repeats as text.

    Returns one row per piece: ``key, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and the label. A null text counts as empty and gives the end id
    alone. Rows that repeat a key or have none are packed separately. An empty
    table gives an empty result. Other columns are not read.
    """
    place = F.lit(0) if order is None else F.col(order)
    pieces = token_pieces(docs.select(F.col(key).cast("string").alias("_id"), place.cast("long").alias("_order"),
                                      (F.lit(None) if label is None else F.col(label)).cast("string").alias("_label"), F.col(text).alias("_text")), ranks_file)
    placed = cut(packed_together(cut(pieces)) if order is None else packed_in_order(pieces))
    before = (Window.partitionBy("sequence_id").orderBy("_order", "_id", "start", "length", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(F.col("_id").cast(docs.schema[key].dataType).alias(key), "start", "length", "ids_crc32", "doc_tokens",
                         "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
                         *([] if label is None else [F.col("_label").alias(label)]))


def packed_together(pieces: DataFrame) -> DataFrame:
    """Place all pieces by one plan, in no particular order."""
    pieces = pieces.withColumn("_size", F.ceil(F.col("length") / UNIT).cast("int"))
    counts = np.zeros(SEQUENCE_TOKENS // UNIT + 1, dtype=np.int64)
    for size, n in pieces.groupBy("_size").count().collect():
        counts[size] = n
    places = Places(counts)
    ranked = running_total(pieces, ["_size"], "_id", F.lit(1), "_rank", buckets_for(int(counts.sum())))
    columns = [c.split()[0] for c in PIECE.split(", ")] + ["sequence_id"]
    return ranked.mapInPandas(lambda batches: (in_sequences(b, places)[columns] for b in batches), f"{PIECE}, sequence_id long")


def packed_in_order(pieces: DataFrame) -> DataFrame:
    """Place the pieces of every stretch of the order by a plan of their own."""
    columns = [c.split()[0] for c in PIECE.split(", ")] + ["sequence_id"]

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_order", "start"], ignore_index=True)
        size = sizes_of(rows["length"])
        rows["_rank"] = rows.groupby(size).cumcount()
        rows = in_sequences(rows, Places(np.bincount(size, minlength=SEQUENCE_TOKENS // UNIT + 1)))
        first = rows.sort_values(["_order", "start"])["sequence_id"].drop_duplicates()
        number = pd.Series(range(len(first)), index=first.to_numpy())
        return rows.assign(sequence_id=rows["sequence_id"].map(number), _stretch=rows["_order"] // STRETCH)[[*columns, "_stretch"]]

    placed = cut(pieces.groupBy(F.floor(F.col("_order") / STRETCH).alias("_stretch"))
                 .applyInPandas(place, f"{PIECE}, sequence_id long, _stretch long"))
    ends = placed.groupBy("_stretch").agg((F.max("sequence_id") + 1).alias("_sequences")).withColumn("_all", F.lit(0))
    earlier = Window.partitionBy("_all").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("_stretch", F.coalesce(F.sum("_sequences").over(earlier), F.lit(0)).alias("_first"))
    return placed.join(F.broadcast(starts), "_stretch").withColumn("sequence_id", F.col("sequence_id") + F.col("_first")).select(*columns)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents with the ranks file in the folder that ``TOKENIZER_DIR`` names."""
    return pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))

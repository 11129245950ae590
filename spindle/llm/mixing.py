"""Mixing sources by target weight with fair deadlines."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import buckets_for, running_total
from spindle.sources.tables import read_table

#: Without given weights a source weighs its row count to this power, which lifts small sources.
TEMPERATURE = 0.5
#: Places of the order that are handed on at once.
BATCH = 100_000
#: Allowance for rounding when a release time is compared with a position.
ROUNDING = 1e-6


def fair_order(counts: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int]]:
    """``(source, block)`` for every position of the order.

    Picture all sources flowing at once, each as fast as its weight; when one has
    run dry, the others speed up in proportion. A block may come from the moment
    its source starts to pour it and is due when it is poured out. Taking the
    released block with the earliest deadline at every position meets all
    deadlines, so no source is ever a whole block ahead of its share or behind it.
    """
    by_end = sorted((n / weights[s], n, weights[s]) for s, n in counts.items() if n)
    ends = [end for end, _, _ in by_end]
    poured = [0, *accumulate(n for _, n, _ in by_end)]
    speed = [*accumulate((w for _, _, w in reversed(by_end)), initial=0.0)][::-1]

    def moment(source: str, blocks: int) -> float:
        """The position at which so many blocks of a source are poured out."""
        time = blocks / weights[source]
        dry = bisect_left(ends, time)
        return poured[dry] + time * speed[dry]

    waiting = [(0.0, s) for s, n in counts.items() if n]
    heapify(waiting)
    ready: list[tuple[float, str]] = []
    done = dict.fromkeys(counts, 0)
    for position in range(poured[-1]):
        while waiting and (not ready or waiting[0][0] < position + 1 - ROUNDING):
            source = heappop(waiting)[1]
            heappush(ready, (moment(source, done[source] + 1), source))
        source = heappop(ready)[1]
        yield source, done[source]
        done[source] += 1
        if done[source] < counts[source]:
            heappush(waiting, (moment(source, done[source]), source))


def source_name(source: Column) -> Column:
    """A text that is never null and differs between a null source and every named one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("-"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, key: str = "doc_id",
                source: str = "source", carried: tuple[str, ...] = ()) -> DataFrame:
    """Give every row a place in one training order that follows the sources' target weights.

    Each row is one block. Any prefix of the order holds each source's share to
    within less than one row; when a source has run out, the others share its
    weight in proportion. No row is dropped or repeated. Without ``weights`` the
    target is the row count to the power ``TEMPERATURE``; a source missing from
    ``weights`` or with a weight of 0 comes after all others.

    Returns ``key, source, block, position`` and the ``carried`` columns:
    ``block`` is the row's number within its source and ``position`` that in the
    whole order, both from 0. Null is a source of its own. Rows that repeat a key
    are placed separately. An empty table gives an empty result.
    Only the row count of each source is gathered on the driver. One task steps
    through the order of sources, without the rows and in constant memory.
    """
    rows = docs.select(F.col(key).alias("_id"), F.col(source).alias("_source"), source_name(F.col(source)).alias("_name"),
                       *carried)
    counts = {row["_name"]: row["count"] for row in rows.groupBy("_name").count().collect()}
    if weights is None:
        target = {s: n ** TEMPERATURE for s, n in counts.items()}
    else:
        named = {"-" if s is None else f"={s}": w for s, w in weights.items()}
        target = {s: named.get(s, 0.0) for s in counts}
    first = {s: n for s, n in counts.items() if target[s] > 0}
    last = {s: n for s, n in counts.items() if s not in first}

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            order, position = chain(fair_order(first, target), fair_order(last, dict.fromkeys(last, 1.0))), 0
            while turns := list(islice(order, BATCH)):
                yield pd.DataFrame(turns, columns=["_name", "block"]).assign(position=range(position, position + len(turns)))
                position += len(turns)

    order = docs.sparkSession.range(0, 1, 1, 1).mapInPandas(places, "_name string, block long, position long")
    numbered = running_total(rows, ["_name"], "_id", F.lit(1), "block", buckets_for(sum(counts.values())))
    return numbered.join(order, ["_name", "block"]).select(
        F.col("_id").alias(key), F.col("_source").alias(source), "block", "position", *carried)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training order over all documents with small sources lifted."""
    return mix_sources(read_table(spark, data_dir, "documents"))

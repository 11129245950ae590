"""Triangles of an undirected graph, found within groups of edges.

Nodes fall into classes by a hash. Each group takes the edges between three of the
classes, so that every triangle lies whole in one group. An edge is copied
once per class. Its triangles and open pairs never leave the task that finds them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.session import checkpoint

#: Edges that a group should hold at most.
GROUP_EDGES = 2_000_000
#: Pairs of edges looked at together.
PAIRS_AT_ONCE = 4_000_000


def found_in(edges: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The triangles among the edges ``a, b``, as the places of their three edges; one call yields many at a time.

    The first two edges start at the triangle's node with the fewest neighbours. A triangle
    of two ``spare`` edges also lies in another group and is left to that one.
    """
    ids, ends = np.unique(edges[["a", "b"]].to_numpy().T.ravel(), return_inverse=True)
    rank = np.empty(len(ids), "int64")
    rank[np.argsort(np.bincount(ends), kind="stable")] = np.arange(len(ids))
    pairs = np.sort(rank[ends].reshape(2, -1), axis=0)
    order = np.lexsort(pairs[::-1])
    low, high = pairs[:, order]
    spare, key = edges["spare"].to_numpy()[order], low * len(ids) + high
    later = np.searchsorted(low, low, side="right") - np.arange(len(low)) - 1  # edges after this one from the same node
    total = np.cumsum(later)
    first = 0
    while first < len(low):
        last = max(first + 1, np.searchsorted(total, total[first] - later[first] + PAIRS_AT_ONCE, side="right"))
        count = later[first:last]
        one = np.repeat(np.arange(first, last), count)
        two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
        wanted = high[one] * len(ids) + high[two]
        three = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
        closed = (key[three] == wanted) & ~(spare[one] & spare[two])
        yield order[one[closed]], order[two[closed]], order[three[closed]]
        first = last


def by_group(edges: DataFrame, visit: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``visit`` returns for the edges ``group, a, b, spare`` of every group; ``edges`` holds both directions."""
    once = edges.where("src < dst")
    n = max(1, math.ceil(math.sqrt(6 * once.count() / GROUP_EDGES)))
    kind = lambda c: F.pmod(F.xxhash64(c), F.lit(n))
    rows = once.select(F.col("src").alias("a"), F.col("dst").alias("b"), kind("src").alias("i"), kind("dst").alias("j"),
                       F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
    kinds = F.array_sort(F.array("i", "j", F.col("k").cast("long")))
    return (rows.select((kinds[0] * n * n + kinds[1] * n + kinds[2]).alias("group"), "a", "b", ((F.col("i") == F.col("j")) & (F.col("k") != F.col("i"))).alias("spare"))
            .groupBy("group").applyInPandas(visit, schema))


def triples(edges: DataFrame) -> DataFrame:
    """Every triangle once as (a, b, c), ascending."""
    def visit(rows: pd.DataFrame) -> pd.DataFrame:
        ends = rows[["a", "b"]].to_numpy()
        corners = [np.sort(np.column_stack([ends[one], ends[two]]), axis=1) for one, two, _ in found_in(rows)]
        nodes = np.concatenate(corners)  # the node that both edges share comes twice
        again = np.argmax(nodes[:, 1:] == nodes[:, :-1], axis=1)
        return pd.DataFrame(nodes[np.arange(4) != again[:, None]].reshape(-1, 3), columns=["a", "b", "c"])

    return by_group(edges, visit, "a long, b long, c long")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``id, triangles``: the number of triangles through every node that has one."""
    def visit(rows: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(len(rows), "int64")
        for places in found_in(rows):
            held += sum(np.bincount(p, minlength=len(rows)) for p in places)
        # Each triangle of a node counts at two of its edges.
        ends = pd.DataFrame({"id": rows[["a", "b"]].to_numpy().T.ravel(), "twice": np.tile(held, 2)})
        found = ends.groupby("id", as_index=False)["twice"].sum()
        return found[found["twice"] > 0]

    return by_group(edges, visit, "id long, twice long").groupBy("id").agg((F.sum("twice") / 2).cast("long").alias("triangles"))


def joined(parent: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``parent`` after joining the sets of ``x[i]`` and ``y[i]``; each member points to the smallest of its set."""
    while True:
        while (parent != (up := parent[parent])).any():
            parent = up
        one, other = parent[x], parent[y]
        apart = one != other
        if not apart.any():
            return parent
        parent[np.maximum(one, other)[apart]] = np.minimum(one, other)[apart]


def triangle_cells(edges: DataFrame) -> DataFrame:
    """``a, b, cells``: for every edge in a triangle, its set of edges joined by triangles in each group that holds it.

    Sets of different groups that share an edge belong together.
    """
    def visit(rows: pd.DataFrame) -> pd.DataFrame:
        parent, used = np.arange(len(rows)), np.zeros(len(rows), bool)
        for one, two, three in found_in(rows):
            used[one] = used[two] = used[three] = True
            parent = joined(parent, np.concatenate([one, one]), np.concatenate([two, three]))
        return rows[["a", "b"]].assign(cell=rows["group"].to_numpy() * 2**32 + parent)[used]

    cells = by_group(edges, visit, "a long, b long, cell long")
    return checkpoint(edges.sparkSession, cells.groupBy("a", "b").agg(F.collect_set("cell").alias("cells")))  # one per class at most

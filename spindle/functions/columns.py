"""Column helpers built only from Spark SQL expressions (no Python UDFs), so they
run inside whole-stage code generation on the executors."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_HASH_BITS = 53


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_uniform(seed: int, *keys: str | Column) -> Column:
    """A uniform number in [0, 1) from a seeded hash of row keys.

    The draw depends only on the seed and the key values, never on partitioning
    or row order, so reruns and recomputed partitions give the same answer.
    """
    h = F.xxhash64(F.lit(seed), *[col_or(k) for k in keys])
    return h.bitwiseAND(F.lit((1 << _HASH_BITS) - 1)).cast("double") / float(1 << _HASH_BITS)


def seeded_hash(seed: int, *keys: str | Column) -> Column:
    """A 64-bit seeded hash of row keys, usable as a random but stable sort key."""
    return F.xxhash64(F.lit(seed), *[col_or(k) for k in keys])


def split_literal(c: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces."""
    return F.split(col_or(c), re.escape(sep), -1)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres; NULL when any coordinate is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(known, F.lit(2 * radius) * F.asin(F.sqrt(a)))


def normal_pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds between two times; those without a zone are subtracted as they stand, whatever the session's zone."""
    return (end - start).cast("interval second").cast("decimal(28,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Elapsed minutes from ``start`` to ``end`` as a double (negative kept)."""
    return seconds_between(start, end).cast("double") / 60.0


def hours_of_day(ts: Column) -> Column:
    """Time of day in hours: hour + minute/60 + second/3600."""
    return (F.hour(ts) + F.minute(ts) / 60.0 + F.second(ts) / 3600.0).cast("double")


def safe_divide(a: Column, b: Column) -> Column:
    """a / b as a double, NULL when b is zero or NULL."""
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def parse_datetime(c: str | Column, formats: list[str]) -> Column:
    """Lenient timestamp parsing: the first of ``formats`` that parses wins;
    text no format accepts (or an impossible date) gives NULL, never an error."""
    col = col_or(c)
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(f)) for f in formats])

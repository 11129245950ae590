"""Resolving "not modified" web captures to the page they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.llm.common import cut

FULL, REVISIT = "response", "revisit"
#: Query parameters that don't change the page.
TRACKING = "utm_[^=&]*|ref|fbclid|gclid"
#: Headers that a "not modified" answer may replace in the stored response.
PERMITTED = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Scheme, ``www.``, default port, fragment, tracking parameters and closing
    slash are left out, the host is in lower case and parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i)(https?:)?//", "")
    parts = F.split(bare, "[?]", 2)
    host = F.regexp_replace(F.lower(F.regexp_extract(parts[0], "^[^/]*", 0)), "^www[.]|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(parts[0], "/.*$", 0), "/+$", "")
    query = F.filter(F.split(F.coalesce(F.get(parts, F.lit(1)), F.lit("")), "&"), lambda p: ~p.rlike(f"^(({TRACKING})(=.*)?)?$"))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """The value of a header, whatever the case of its name; null if it is missing."""
    return F.get(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored response's headers with the permitted ones of the later answer in their place; names in lower case."""
    entries = lambda h: F.transform(F.coalesce(F.map_entries(h), F.array().cast("array<struct<key:string,value:string>>")),
                                    lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    allowed = F.filter(entries(fresh), lambda e: e["key"].isin(PERMITTED) & e["value"].isNotNull())
    every = F.concat(allowed, entries(stored))
    names = F.transform(every, lambda e: e["key"])
    return F.map_from_entries(F.filter(every, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def latest_earlier(rows: DataFrame) -> DataFrame:
    """Add ``_found``: the struct ``_full`` of the latest row of the same ``_url`` with an earlier ``_time``.

    Rows are spread by address and time, so a frequent address is shared by many
    tasks; each task also gets the latest response of the tasks before it.
    """
    spread = cut(rows.repartitionByRange("_url", "_time").withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy("_url", "_part").orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    ends = spread.groupBy("_url", "_part").agg(F.max("_full").alias("_last"))
    carried = F.max("_last").over(Window.partitionBy("_url").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    return (spread.withColumn("_near", F.max("_full").over(before))
            .join(ends.select("_url", "_part", carried.alias("_carried")), ["_url", "_part"])
            .withColumn("_found", F.coalesce("_near", "_carried")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit record the content of the response it confirms.

    ``records`` has ``record_id, kind, url, captured_at, headers, payload``;
    ``kind`` is ``response`` or ``revisit``. A revisit belongs to the latest
    response captured earlier under the same canonical address. If both carry an
    ETag, these must agree (weak marks aside); else their Last-Modified must, if
    both have one.

    Returns one row per record: ``record_id, kind, url, captured_at, outcome,
    response_id, headers, payload``. ``outcome`` is ``full`` for a response,
    ``resolved`` for a revisit with content, ``changed`` if the validators
    differ, and ``missing`` if there is no earlier response; the last two keep
    their own headers and payload. Records without an address or time are
    ``missing``. Of responses captured at one moment the largest id counts.
    ``record_id`` must be unique. Other columns are not read.
    """
    micros = F.unix_micros(F.col("captured_at").cast("timestamp"))
    etag = F.regexp_replace(header(F.col("headers"), "etag"), "^W/", "")
    modified = header(F.col("headers"), "last-modified")
    slim = (records.select("record_id", "kind", canonical_url(F.col("url")).alias("_url"), micros.alias("_time"),
                           etag.alias("_etag"), modified.alias("_modified"))
            .where(F.col("_url").isNotNull() & F.col("_time").isNotNull()))
    response = F.when(F.col("kind") == FULL, F.struct("_time", "record_id", "_etag", "_modified"))
    found = latest_earlier(slim.withColumn("_full", response)).where(F.col("kind") == REVISIT)
    same = F.coalesce(F.col("_etag") == F.col("_found._etag"), F.col("_modified") == F.col("_found._modified"), F.lit(True))
    links = found.where(F.col("_found").isNotNull()).select("record_id", F.col("_found.record_id").alias("response_id"), same.alias("_same"))

    columns = ["record_id", "kind", "url", "captured_at", "outcome", "response_id", "headers", "payload"]
    full = records.where(F.col("kind") == FULL)
    revisits = records.where(~F.col("kind").eqNullSafe(FULL)).join(links, "record_id", "left")
    content = full.select(F.col("record_id").alias("response_id"), F.col("headers").alias("_headers"), F.col("payload").alias("_payload"))
    outcome = F.when(F.col("_same"), "resolved").when(~F.col("_same"), "changed").otherwise("missing")
    resolved = (revisits.join(content, "response_id", "left").withColumn("outcome", outcome)
                .withColumn("headers", F.when(F.col("_same"), merged_headers(F.col("_headers"), F.col("headers"))).otherwise(F.col("headers")))
                .withColumn("payload", F.when(F.col("_same"), F.col("_payload")).otherwise(F.col("payload"))))
    return (full.withColumn("outcome", F.lit("full")).withColumn("response_id", F.col("record_id")).select(*columns)
            .union(resolved.select(*columns)))

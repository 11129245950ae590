"""Declared schemas of the raw tables and a Parquet loader that applies them.

Reading with a declared schema skips inference, keeps types stable across
files, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOX_STATS = ["fgm", "fga", "fgm3", "fga3", "ftm", "fta", "oreb", "dreb", "ast", "tov", "stl", "blk", "pf"]

# Tissue codes that prefix the cell-line columns of the expression table.
TISSUES = ["br", "cn", "co", "le", "me", "lc", "ov", "pr", "re"]

SCHEMAS: dict[str, T.StructType] = {
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres", _S)),
    "movie_ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _D),
                             ("rating_id", _L), ("rated_at", _TS)),
    "tweets": _schema(("tweet_id", _L), ("user_id", _S), ("tweet_time", _S), ("text", _S)),
    "tweet_stream": _schema(("seq", _L), ("arrived_at", _TS), ("payload", _S)),
    "scans": _schema(("scanner_id", _L), ("ports_scanned_str", _S), ("numports", _I),
                     ("packets", _L), ("bytes", _L), ("lifetime", _D),
                     ("min_unique_dests", _I), ("mirai", _B), ("country", _S)),
    "game_results": _schema(
        ("season", _I), ("day_num", _I), ("w_team_id", _L), ("w_score", _I),
        ("l_team_id", _L), ("l_score", _I), ("w_loc", _S), ("num_ot", _I),
        *[(f"w_{s}", _I) for s in BOX_STATS], *[(f"l_{s}", _I) for s in BOX_STATS]),
    "team_rankings": _schema(("season", _I), ("ranking_day_num", _I), ("system_name", _S),
                             ("team_id", _L), ("ordinal_rank", _I)),
    "bike_stations": _schema(("station_name", _S), ("lat", _D), ("lon", _D)),
    "bike_trips": _schema(("trip_id", _L), ("sdate", _TS), ("edate", _TS), ("sstation", _S),
                          ("estation", _S), ("bikeno", _S), ("client", _S)),
    "hourly_load": _schema(("zone", _S), ("ts", _TS), ("mw", _D)),
    "follow_lists": _schema(("user_id", _L), ("screen_name", _S), ("crawled_at", _TS),
                            ("friends_id", T.ArrayType(_L, True))),
    "orders": _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
                      ("o_totalprice", _D), ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType(), True)),
                          ("label", _I)),
    "reactor_pages": _schema(("page_id", _L), ("country", _S), ("html", _S)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S),
                         ("n_chars", _L)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_pattern(data_dir: str, name: str) -> str:
    """A pattern for a table's files, be it one file or a folder; Spark streams a single file only by pattern."""
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<data_dir>/<name>.parquet``.

    Tables with a declared schema are read against it; the expression table,
    whose cell-line columns vary, is read with the file's own schema.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))

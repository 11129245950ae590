"""Data-quality profiles over all raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spindle.sources.tables import read_table

PROFILED = ["movies", "movie_ratings", "tweets", "tweet_stream", "scans", "game_results", "team_rankings",
            "bike_stations", "bike_trips", "hourly_load", "follow_lists", "expression"]


def missing_profile(df: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, rows, missing, share) for every column, from one
    aggregation. NULL is missing, and so is NaN in a floating-point column."""
    def missing(field: T.StructField):
        column = F.col(f"`{field.name}`")
        empty = column.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            empty = empty | F.isnan(column)
        return F.count_if(empty).alias(field.name)

    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *map(missing, df.schema))
    cells = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                               F.col(f"`{c}`").alias("missing")) for c in df.columns])
    return counts.select(F.inline(cells)).withColumn("share", F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")))


def missing_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in every column of the raw tables."""
    return reduce(DataFrame.union, [missing_profile(read_table(spark, data_dir, t), t) for t in PROFILED])

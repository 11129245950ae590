"""Relational-database tables read in parallel partitions over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_table_scan(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                   partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                   num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read selected columns of a table. With a numeric ``partition_column``
    and its bounds, Spark issues ``num_partitions`` range queries in parallel;
    the projection is pushed into each query."""
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*columns) if columns else df

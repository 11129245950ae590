"""Exact duplicates, combined in stages that no large group can overload."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindle.llm.common import ascii_lower, cut
from spindle.sources.tables import read_table

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group rows whose texts are identical after lower-casing A to Z; the largest ``key`` of a group stays.

    Copies are combined three times, each time comparing digest and full text:
    inside every task, then among the tasks of one salt, then among the salts'
    winners. A group of any size reaches the last step as at most ``SALTS`` rows.

    Returns ``key, keep_id, group_size, kept, digest``, one row per input row.
    A null text counts as empty. Rows that repeat a key are separate members of
    their group. Two texts that share a digest stay apart. An empty table gives
    an empty result. Other columns are not read, whatever their names.
    """
    rows = docs.select(F.col(key).alias("_id"), ascii_lower(F.coalesce(text, F.lit(""))).alias("_text"))
    rows = rows.select("_id", "_text", digest(F.col("_text")).alias("_digest"))
    salted = (rows.withColumn("_salt", F.pmod(F.xxhash64("_id"), F.lit(SALTS)))
              .groupBy("_digest", "_text", "_salt").agg(F.max("_id").alias("_keep"), F.count("*").alias("_size")))
    groups = (salted.repartition("_digest").groupBy("_digest", "_text")
              .agg(F.max("_keep").alias("_keep"), F.sum("_size").alias("_size")))
    texts = F.count("*").over(Window.partitionBy("_digest"))
    groups = cut(groups.withColumn("_texts", texts)
                 .select("_digest", F.when(F.col("_texts") > 1, F.col("_text")).alias("_clash"), "_keep", "_size"))

    alone = groups.where(F.col("_clash").isNull()).drop("_clash")
    out = rows.select("_id", "_digest").join(alone, "_digest")
    shared = groups.where(F.col("_clash").isNotNull()).withColumnRenamed("_clash", "_text")
    if not shared.isEmpty():  # different texts with one digest: these rows are matched by their text
        out = out.unionByName(rows.join(shared, ["_digest", "_text"]).drop("_text"))
    return out.select(F.col("_id").alias(key), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
                      (F.col("_id") == F.col("_keep")).alias("kept"), F.col("_digest").alias("digest"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy of its text that stays, with the group's size and the text's SHA-256."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")

"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
stores every stage's result in the shared checkpoint folder before the next one
reads it, so a lost executor never costs more than the current stage.

Documents may lack ids or repeat them, and may have any further columns, which
stay until packing. Only the names ``lang_pred``, ``_pipeline_row`` and
``_pipeline_position`` are the pipeline's own. A stage passes an empty table on
as an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import cut, without_ids
from spindle.llm.exact_dedup import exact_duplicates
from spindle.llm.language import learn_languages, with_language
from spindle.llm.mixing import mix_sources
from spindle.llm.packing import RANKS_FILE, pack
from spindle.llm.simhash import simhash_duplicates
from spindle.session import scratch_path
from spindle.sources.tables import read_table


#: A number that no two rows share; ids may repeat or be null.
ROW = "_pipeline_row"
#: A document's place in the mixed order.
POSITION = "_pipeline_position"
LANGUAGE = "lang_pred"


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """Number the rows, unless an earlier stage has; the numbered rows are stored, as another run could number them differently."""
    return docs if ROW in docs.columns else cut(docs.withColumn(ROW, F.monotonically_increasing_id()))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose number is not in the ``_key`` column of ``dropped``."""
    return without_ids(docs, dropped.select(F.col(f"_key.{ROW}").alias(ROW)), ROW)


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str, languages: set[str] | None = None) -> DataFrame:
    """Add every document's language and drop documents without a text or letters, or outside ``languages`` if given.

    The languages are learned from the labels that ``docs`` brings; without any
    label every language is called ``und``.
    """
    told = with_language(docs, learn_languages(docs), out=LANGUAGE, languages=languages)
    return told.withColumn(ROW, F.monotonically_increasing_id())


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, one with the largest id."""
    docs = with_row_numbers(docs)
    found = exact_duplicates(docs.select(F.struct("doc_id", ROW).alias("_key"), "text"), "_key")
    return without_rows(docs, found.where(~F.col("kept")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group, one with the smallest id; a missing id counts as the smallest."""
    docs = with_row_numbers(docs)
    found = simhash_duplicates(docs.select(F.struct("doc_id", ROW).alias("_key"), "text"), "_key")
    return without_rows(docs, found.where(F.col("_key") != F.col("component_id")))


def in_mixed_order(spark: SparkSession, docs: DataFrame, data_dir: str,
                   weights: dict[str | None, float] | None = None) -> DataFrame:
    """Give the documents their place in the training order that follows the sources' target weights."""
    docs = with_row_numbers(docs).drop(POSITION)
    places = mix_sources(docs, weights, carried=(ROW,)).select(ROW, F.col("position").alias(POSITION))
    return docs.join(places, ROW).drop(ROW).repartitionByRange(POSITION).sortWithinPartitions(POSITION)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences that follow the mixed order; each piece names its document's language, if known."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), order=POSITION,
                label=LANGUAGE if LANGUAGE in docs.columns else None)


STAGES = [
    ("language", with_known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", in_mixed_order),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

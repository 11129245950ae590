"""Drawing documents whose words are distributed like those of a target corpus."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import cut
from spindle.operators.ranking import row_index
from spindle.sources.tables import read_table

BUCKETS = 10_000
#: Longest run of words that counts as a feature.
LONGEST_RUN = 1
#: Share of the documents that is drawn, in percent.
PERCENT = 10
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
SEED = 2024


def word_bytes() -> bytes:
    """The byte table for ``bytes.translate``: A-Z become a-z, and ASCII characters other than letters and digits become spaces.

    Bytes from 128 on belong to longer UTF-8 characters and stay.
    """
    return bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


WORD_BYTES = word_bytes()


def feature_hashes(text: bytes | None, longest: int) -> tuple[int, list[int]]:
    """The number of words, and the crc32 of every run of 1 to ``longest`` words joined by single spaces.

    A run's checksum is the seed of the run that is one word longer.
    """
    words = (text or b"").translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    found = list(runs)
    following = [b" " + word for word in words] if longest > 1 else []
    for n in range(1, longest):
        runs = list(map(crc32, following[n:], runs))
        found += runs
    return len(words), found


def bucket_counts(texts: DataFrame, text: str, longest: int) -> np.ndarray:
    """How often the features of all texts fall into each of the ``BUCKETS`` buckets."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = Counter()
        for batch in batches:
            for content in batch["_text"]:
                totals.update([h % BUCKETS for h in feature_hashes(content, longest)[1]])
        yield pd.DataFrame({"bucket": list(totals.keys()), "features": list(totals.values())}, dtype="int64")

    found = (texts.select(F.col(text).cast("binary").alias("_text")).mapInPandas(count, "bucket long, features long")
             .groupBy("bucket").agg(F.sum("features").alias("features")))
    counts = np.zeros(BUCKETS)
    for bucket, features in found.collect():
        counts[bucket] = features
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's share in the target and in the source, one added to every count."""
    ratio = (target + 1) * (source.sum() + BUCKETS) / ((source + 1) * (target.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def gumbel_noise(seed: int, key: str | None) -> int:
    """Thousandths of a draw from the Gumbel distribution that depends on ``seed`` and ``key`` alone."""
    h = int(hashlib.sha256(f"{seed}:{key or ''}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def importance_sample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                      longest: int = LONGEST_RUN, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents, without replacement, so that their words resemble the ``text`` column of ``target``.

    Every document weighs as much as its words are likelier in the target than
    among all documents. The highest sums of weight and random noise are drawn.
    Only the counts of ``BUCKETS`` buckets pass through the driver.

    Returns ``key, n_features, weight, score, rank`` for every row; ``rank`` is
    null unless the document is drawn. A null text has no words and weighs 0.
    Ties go to the smaller key, and a null key is the smallest. Rows that repeat a
    key are drawn one by one. Without target texts all words weigh nearly the
    same. An empty table gives an empty result. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest), bucket_counts(target, text, longest))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, content in batch.itertuples(index=False):
                words, features = feature_hashes(content, longest)
                weight = int(gains[np.array(features, dtype=np.int64) % BUCKETS].sum())
                rows.append((name, words, len(features), weight, weight + gumbel_noise(seed, name)))
            yield pd.DataFrame(rows, columns=["_name", "_words", "n_features", "weight", "score"])

    scored = cut(docs.select(F.col(key).cast("string").alias("_name"), F.col(text).cast("binary").alias("_text"))
                 .mapInPandas(weigh, "_name string, _words long, n_features long, weight long, score long")
                 .select(F.col("_name").cast(docs.schema[key].dataType).alias("_key"), (F.col("_words") >= min_words).alias("_fit"),
                         "n_features", "weight", "score"))
    drawn = scored.where("_fit").count() * percent // 100
    placed = row_index(scored, F.desc("_fit"), F.desc("score"), F.asc("_key"), out="rank")
    return placed.select(F.col("_key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the documents whose words resemble those of the benchmark texts."""
    return importance_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

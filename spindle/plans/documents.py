"""Labelled-document jobs: a bag-of-words text classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.functions.text import normalize_text
from spindle.models.evaluation import accuracy, reported
from spindle.session import cached
from spindle.sources.tables import read_table

def text_classifier_pipeline(vocab: int = 2000, min_df: float = 5, max_df: float = 0.7) -> Pipeline:
    """Tokens of normalised text, the counts of the most frequent terms in at least
    ``min_df`` texts and at most a share ``max_df`` of them, and an L2-penalised logistic
    regression; the vocabulary is fitted with the model, so it only ever sees training rows."""
    return Pipeline(stages=[
        Tokenizer(inputCol="clean", outputCol="tokens"),
        CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=vocab, minDF=min_df, maxDF=max_df),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def sentiment_text_classifier(spark: SparkSession, data_dir: str, target: str = "toxic") -> DataFrame:
    """Predict which documents are negative, that is toxic.

    Ids divisible by 5 are held out and returned with their label and prediction; the
    accuracy on them is logged."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col(target).cast("int").alias("label"))
    d = (docs.join(labels, "doc_id").where(F.col("label").isNotNull() & F.col("text").isNotNull())
         .select("doc_id", "label", normalize_text(F.col("text")).alias("clean")))
    d = cached(spark, d)
    held_out = F.col("doc_id") % 5 == 0
    predicted = text_classifier_pipeline().fit(d.where(~held_out)).transform(d.where(held_out))
    return reported("sentiment_text_classifier", predicted.select("doc_id", "label", F.col("prediction").cast("int").alias("prediction")),
                    lambda p: accuracy(p, []))

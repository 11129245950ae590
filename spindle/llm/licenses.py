"""Licence notices in texts, found by a trained paragraph classifier and confirmed against templates."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.common import cut
from spindle.sources.tables import read_table

#: Notices by licence family, as authors write them into files and pages, and sentences that mark the licences' own texts.
NOTICES: dict[str, list[str]] = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
                   "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0."],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                 "Licensed under CC BY-NC 4.0."],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                 "Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
                "the GNU General Public License is intended to guarantee your freedom to share and change free software",
                "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-or-later"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
                "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License.",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
             "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
             "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
             "SPDX-License-Identifier: LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
}
#: Sentences that use the words of notices but grant nothing.
OTHER_SENTENCES = [
    "The license of the driver was renewed under the new law.", "This work is released in the spring.",
    "The general public is permitted to use the library free of charge.", "Version 2.0 of the report is under review.",
    "A new version of the software was released under pressure.", "The source of the work is unknown to the public.",
]
#: What all paragraphs without a licence weigh together when the classifier learns; a template weighs 50.
PLAIN_WEIGHT = 200.0
#: Share of the plain paragraphs that a family's threshold keeps out.
PLAIN_BELOW = 0.99
#: Share of a template's word pairs that a paragraph must hold.
MIN_LIKENESS = 0.8
#: A paragraph ends at a blank line or at a line that ends a sentence; other line breaks only wrap it.
PARAGRAPH_END = r"(?<=[.!?])[^\S\n]*\n|\n\s*\n"
NOT_WORD = r"[^\p{L}\p{N}]+"


def with_word_pairs(rows: DataFrame) -> DataFrame:
    """Replace ``_paragraph`` by ``_terms``, its neighbouring word pairs in lower case."""
    words = RegexTokenizer(inputCol="_paragraph", outputCol="_words", pattern=NOT_WORD).transform(rows)
    return NGram(n=2, inputCol="_words", outputCol="_terms").transform(words).drop("_words", "_paragraph")


def with_value(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column as a generated row, which keeps Spark from working it out once for each later use."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def notices(spark: SparkSession) -> DataFrame:
    """``_family, _terms`` of every template."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return with_word_pairs(spark.createDataFrame(rows, "_family string, _paragraph string")).withColumn("_terms", F.array_distinct("_terms"))


def with_templates(rows: DataFrame) -> DataFrame:
    """Add ``_alike``: family, likeness and shared word pairs of the templates that a paragraph holds.

    Licences quote each other's wording. A template counts only if no template of another
    family accounts for the same word pairs and more.
    """
    templates = notices(rows.sparkSession).agg(F.collect_list(F.struct("_family", "_terms")).alias("_templates"))
    shared = F.transform("_templates", lambda t: F.struct(
        t["_family"].alias("family"), F.size(t["_terms"]).alias("all"), F.array_intersect(t["_terms"], F.col("_terms")).alias("held")))
    held = with_value(rows.crossJoin(F.broadcast(templates)), "_held",  # one row: the fixed templates
                      F.filter(shared, lambda t: F.size(t["held"]) >= MIN_LIKENESS * t["all"])).drop("_templates")
    outdone = lambda t: F.exists("_held", lambda o: (o["family"] != t["family"]) & (F.size(o["held"]) > F.size(t["held"]))
                                 & (F.size(F.array_except(t["held"], o["held"])) == 0))
    return with_value(held, "_alike", F.filter("_held", lambda t: ~outdone(t))).drop("_held")


class LicenseClassifier:
    """Sparse logistic regression over the templates' word pairs, with a threshold for each family."""

    def __init__(self, vectorizer: CountVectorizerModel, model: LogisticRegressionModel, families: list[str]):
        self.vectorizer, self.model, self.families = vectorizer, model, families
        self.thresholds = dict.fromkeys(families, 0.0)

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add ``_named``: the families that reach their threshold, with their probabilities.

        A family's probability is weighed against the unknown class alone, so that one
        paragraph can hold notices of several. No family means unknown.
        """
        scored = with_value(self.model.transform(self.vectorizer.transform(rows)), "_all", vector_to_array("_chances"))
        chances = [F.struct(F.lit(f).alias("family"), (F.col("_all")[i] / (F.col("_all")[i] + F.col("_all")[0])).alias("probability"),
                            F.lit(self.thresholds[f]).alias("least")) for i, f in enumerate(self.families, 1)]
        return with_value(scored, "_named", F.filter(F.array(*chances), lambda c: c["probability"] >= c["least"])).select(*rows.columns, "_named")

    def calibrate(self, plain: DataFrame, templates: DataFrame) -> None:
        """Set each threshold above nearly all plain paragraphs, but never above the family's own templates."""
        def chances(rows: DataFrame) -> DataFrame:
            return self.classify(rows).withColumn("_named", F.explode("_named")).withColumn("_chance", F.col("_named.probability"))

        highest = dict(chances(plain).groupBy("_named.family").agg(F.percentile("_chance", F.lit(PLAIN_BELOW), F.col("_count"))).collect())
        own = dict(chances(templates).where(F.col("_named.family") == F.col("_family")).groupBy("_family").agg(F.min("_chance")).collect())
        self.thresholds = {f: min(max(highest.get(f, 0.0), 0.5), own[f]) for f in self.families}


def train_classifier(paragraphs: DataFrame) -> LicenseClassifier:
    """Fit on the templates against other sentences and all ``paragraphs`` that hold no template.

    The classifier only sees which of the templates' word pairs a paragraph holds. Paragraphs that
    hold the same ones are counted together, so every paragraph takes part at the cost of the
    different kinds. Notices often stand amid other text, so each template is also learned as part
    of the most frequent kinds. All paragraphs calibrate the thresholds.
    """
    spark, families = paragraphs.sparkSession, sorted(NOTICES)
    templates = cut(notices(spark))
    vocabulary = sorted(r[0] for r in templates.select(F.explode("_terms")).distinct().collect())
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "_terms", "_features").setBinary(True)
    known = F.array_sort(F.array_intersect("_terms", F.array(*map(F.lit, vocabulary))))
    kinds = with_word_pairs(paragraphs.select("_paragraph")).groupBy(known.alias("_terms")).agg(F.count("*").alias("_count"))
    plain = cut(with_templates(kinds).where(F.size("_alike") == 0).select("_terms", "_count"))
    total = plain.agg(F.sum("_count")).first()[0] or 1
    around = F.broadcast(plain.where(F.size("_terms") > 0).orderBy(F.desc("_count"), "_terms").limit(5).select(F.col("_terms").alias("_around")))
    others = with_word_pairs(spark.createDataFrame([(s,) for s in OTHER_SENTENCES], "_paragraph string"))
    number = F.array_position(F.array(*map(F.lit, families)), F.col("_family")).cast("double")
    learned = (templates.select("_terms", number.alias("_label"), F.lit(50.0).alias("_weight"))
               .union(templates.crossJoin(around).select(F.concat("_terms", "_around"), number, F.lit(10.0)))
               .union(others.select("_terms", F.lit(0.0), F.lit(50.0)))
               .union(plain.select("_terms", F.lit(0.0), F.col("_count") * (PLAIN_WEIGHT / total))))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", probabilityCol="_chances",
                               rawPredictionCol="_raw", predictionCol="_best", family="multinomial", elasticNetParam=0.5,
                               regParam=1e-4, maxIter=60).fit(vectorizer.transform(cut(learned)))
    model.setRawPredictionCol("").setPredictionCol("")
    classifier = LicenseClassifier(vectorizer, model, families)
    classifier.calibrate(plain, templates)
    return classifier


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of all texts, paragraph by paragraph.

    A paragraph ends at a blank line or at a line that ends a sentence, so notices may be
    wrapped. A logistic regression over word pairs names the families that a paragraph
    may hold a notice of, or none. A named family is confirmed if the paragraph holds at
    least ``MIN_LIKENESS`` of the word pairs of one of its templates.

    Returns one row per paragraph and confirmed family: ``key, paragraph`` (counted from
    0), ``family, probability, likeness``. Null and empty texts have none. Rows
    that repeat a key each report theirs. An empty table gives an empty result.
    Other columns are not read.
    """
    paragraphs = (docs.select(F.col(key).alias("_id"), F.posexplode(F.split(text, PARAGRAPH_END)).alias("_number", "_paragraph"))
                  .where(F.trim("_paragraph") != ""))
    classifier = train_classifier(paragraphs)
    named = classifier.classify(with_word_pairs(paragraphs)).where(F.size("_named") > 0)
    likeness = lambda family: F.array_max(F.transform(F.filter("_alike", lambda t: t["family"] == family),
                                                      lambda t: F.size(t["held"]) / t["all"]))
    return (with_templates(named).withColumn("_family", F.explode("_named")).withColumn("_likeness", likeness(F.col("_family.family")))
            .where(F.col("_likeness").isNotNull())
            .select(F.col("_id").alias(key), F.col("_number").alias("paragraph"), F.col("_family.family").alias("family"),
                    F.col("_family.probability").alias("probability"), F.col("_likeness").alias("likeness")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))

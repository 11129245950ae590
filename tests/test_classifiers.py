"""Trees that answer for shallower ones."""

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector

from spindle.plans.scanners import saved_nodes, shallower_predictions


def _rows(spark, n):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n, 2))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    return spark.createDataFrame([(i, [float(a), float(b)], float(c)) for i, ((a, b), c) in enumerate(zip(x, y))],
                                 "id long, features array<double>, label double")


def test_a_deep_tree_answers_for_shallower_ones(spark):
    rows = _rows(spark, 600).withColumn("features", array_to_vector("features")).coalesce(1).cache()
    fit = lambda depth: DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=2, seed=42).fit(rows)
    deep = fit(6).setLeafCol("leaf")
    answers = shallower_predictions(saved_nodes(spark, deep), [1, 2, 4, 6])
    leaves = [int(r["leaf"]) for r in deep.transform(rows).orderBy("id").collect()]
    for place, depth in enumerate([1, 2, 4, 6]):
        own = [r["prediction"] for r in fit(depth).transform(rows).orderBy("id").collect()]
        assert [answers[leaf][place] for leaf in leaves] == own

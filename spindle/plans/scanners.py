"""Network-scanner jobs: port baskets and frequent port sets, top-port flags,
k-means profiles, descriptive statistics, samples and splits, and classifiers
of the botnet signature (``mirai``).

A *scanner* is one distinct ``scanner_id`` (repeated rows are copies). Its
*basket* is the set of distinct integer ports in ``ports_scanned_str``.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from spindle.models.evaluation import accuracy, classification_report, weighted_f1
from spindle.operators.dedup import drop_copies, first_by_key_sql
from spindle.operators.itemsets import frequent_itemsets
from spindle.operators.quantiles import quantile_columns
from spindle.operators.sampling import (random_split, sample_per_class, stratified_folds,
                                        stratified_split)
from spindle.session import cached, checkpoint, scratch_path
from spindle.sources.files import csv_sink, json_sink
from spindle.sources.tables import read_table

SEED = 42
NUMERIC = ["packets", "bytes", "lifetime", "numports", "min_unique_dests"]
SCAN_COLS = ["ports_scanned_str", "numports", "packets", "bytes", "lifetime", "min_unique_dests",
             "mirai", "country"]
PACKET_BORDERS = [-1, 5, 10, 25, 50, 100, 1000, 10000, 100000, 1000000, 100000000]


def _scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_copies(read_table(spark, data_dir, "scans"), ["scanner_id"])


def port_basket(c: str = "ports_scanned_str"):
    """Distinct integer ports of a dash-separated list (empty pieces ignored)."""
    ports = F.transform(F.filter(F.split(F.col(c), "-", -1), lambda p: p != ""),
                        lambda p: p.try_cast("int"))
    return F.array_distinct(F.filter(ports, lambda p: p.isNotNull()))


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scanners(spark, data_dir).withColumn("basket", port_basket())


SCANNERS_CTE = f"""
sc AS {first_by_key_sql('scans', ['scanner_id'], SCAN_COLS)},
bk AS (SELECT DISTINCT scanner_id, TRY_CAST(p AS INTEGER) AS port
       FROM (SELECT scanner_id, unnest(string_split(ports_scanned_str, '-')) AS p FROM sc)
       WHERE p <> '' AND TRY_CAST(p AS INTEGER) IS NOT NULL)
"""


# ---------------------------------------------------------------- itemsets and flags


def frequent_port_itemsets(spark: SparkSession, data_dir: str, min_single: int = 999,
                           min_set: int = 4999) -> DataFrame:
    """Ports in more than ``min_single`` baskets, and port pairs and triples in
    more than ``min_set`` baskets."""
    b = _baskets(spark, data_dir)
    return frequent_itemsets(b, "basket", min_single, min_set, 3).select(
        "items", F.col("size").cast("int"), F.col("count").cast("bigint"))


def write_frequent_port_itemsets(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    df = frequent_port_itemsets(spark, data_dir)
    json_sink(df, out_dir)
    return df


FREQUENT_PORT_ITEMSETS_SQL = f"""
WITH {SCANNERS_CTE},
s1 AS (SELECT port, count(*) AS c FROM bk GROUP BY port HAVING count(*) > 999),
bf AS (SELECT bk.* FROM bk JOIN s1 USING (port)),
s2 AS (SELECT x.port AS p1, y.port AS p2, count(*) AS c FROM bf x JOIN bf y
       ON x.scanner_id = y.scanner_id AND x.port < y.port GROUP BY 1, 2 HAVING count(*) > 4999),
f2 AS (SELECT DISTINCT unnest([p1, p2]) AS port FROM s2),
b3 AS (SELECT bf.* FROM bf JOIN f2 USING (port)),
s3 AS (SELECT x.port AS p1, y.port AS p2, z.port AS p3, count(*) AS c FROM b3 x
       JOIN b3 y ON x.scanner_id = y.scanner_id AND x.port < y.port
       JOIN b3 z ON z.scanner_id = x.scanner_id AND y.port < z.port GROUP BY 1, 2, 3 HAVING count(*) > 4999)
SELECT [port] AS items, 1 AS size, c AS count FROM s1
UNION ALL SELECT [p1, p2], 2, c FROM s2
UNION ALL SELECT [p1, p2, p3], 3, c FROM s3
"""


def top_ports(baskets: DataFrame, k: int = 50) -> DataFrame:
    """One row: the k ports in the most baskets (ties by port), in rank order."""
    counts = baskets.select(F.explode("basket").alias("port")).groupBy("port").agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(F.col("n").desc(), F.col("port").asc()).limit(k)
    return best.agg(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "port"))),
                                lambda s: s["port"]).alias("top_ports"))


def with_port_flags(baskets: DataFrame, k: int = 50) -> DataFrame:
    """Adds ``flags`` (basket contains the i-th top port) and ``top_ports``; the
    top-port list is one broadcast row of at most k ports."""
    tops = top_ports(baskets, k)
    return (baskets.crossJoin(F.broadcast(tops))
            .withColumn("flags", F.transform("top_ports", lambda p: F.array_contains("basket", p))))


def top_port_flags(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return with_port_flags(_baskets(spark, data_dir), k).select("scanner_id", "flags", "top_ports")


TOP_PORT_FLAGS_SQL = f"""
WITH {SCANNERS_CTE},
c AS (SELECT port, count(*) AS n FROM bk GROUP BY port),
t AS (SELECT list(port ORDER BY n DESC, port) AS top_ports FROM (SELECT * FROM c ORDER BY n DESC, port LIMIT 50)),
pb AS (SELECT scanner_id, list(port) AS ports FROM bk GROUP BY scanner_id),
s AS (SELECT sc.scanner_id, coalesce(pb.ports, []) AS ports FROM sc LEFT JOIN pb USING (scanner_id))
SELECT s.scanner_id, list_transform(t.top_ports, lambda p: list_contains(s.ports, p)) AS flags, t.top_ports
FROM s, t
"""


# ---------------------------------------------------------------- clustering


def _kmeans(points: DataFrame, k: int, seed: int = SEED):
    km = KMeans(k=k, seed=seed, maxIter=200, tol=1e-9, featuresCol="features", predictionCol="cluster",
                initMode="k-means||")
    model = km.fit(points)
    return model, model.transform(points)


def scanner_port_clusters(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """k-means of scanners on their top-50 port flags, with the mean silhouette
    (squared Euclidean) repeated on every row."""
    f = top_port_flags(spark, data_dir)
    pts = f.select("scanner_id", array_to_vector(F.transform("flags", lambda x: x.cast("double"))).alias("features"))
    pts = pts.persist()
    _, assigned = _kmeans(pts, k)
    sil = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                              distanceMeasure="squaredEuclidean").evaluate(assigned)
    return assigned.select("scanner_id", F.col("cluster").cast("int"), F.lit(float(sil)).alias("silhouette"))


def packet_bucket(c: str = "packets"):
    """Bucket index 0..9 over the packet borders; the last bucket includes its top."""
    expr = None
    last = len(PACKET_BORDERS) - 2
    for i in range(len(PACKET_BORDERS) - 1):
        lo, hi = PACKET_BORDERS[i], PACKET_BORDERS[i + 1]
        cond = (F.col(c) >= lo) & ((F.col(c) <= hi) if i == last else (F.col(c) < hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def cluster_profile(assigned: DataFrame, min_ratio: float = 0.2) -> DataFrame:
    """Clusters whose share of mirai scanners exceeds ``min_ratio``, broken down
    by country (NULL kept as a value)."""
    per = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                         F.avg(F.col("mirai").cast("double")).alias("mirai_ratio"))
    keep = per.where(F.col("mirai_ratio") > min_ratio)
    by_country = assigned.groupBy("cluster", "country").agg(F.count(F.lit(1)).alias("country_count"))
    return (keep.join(by_country, "cluster")
            .select(F.col("cluster").cast("int"), "size", "mirai_ratio", "country", "country_count"))


def _profile_points(spark: SparkSession, data_dir: str, with_packets: bool) -> DataFrame:
    f = with_port_flags(_baskets(spark, data_dir))
    flags = F.transform("flags", lambda x: x.cast("double"))
    vec = F.concat(F.array(packet_bucket().cast("double")), flags) if with_packets else flags
    return f.select("scanner_id", "mirai", "country", array_to_vector(vec).alias("features"))


def mirai_cluster_profile(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """k-means on packet bucket plus top-50 port flags; profile clusters with
    more than 20% mirai scanners by country."""
    pts = _profile_points(spark, data_dir, True).persist()
    _, assigned = _kmeans(pts, k)
    return cluster_profile(assigned)


def write_mirai_cluster_profiles(spark: SparkSession, data_dir: str, out_dir: str, k: int = 100) -> None:
    """One CSV of qualifying clusters for each feature set (flags only, and
    packet bucket plus flags)."""
    for name, with_packets in [("flags", False), ("packets_flags", True)]:
        pts = _profile_points(spark, data_dir, with_packets).persist()
        _, assigned = _kmeans(pts, k)
        csv_sink(cluster_profile(assigned), f"{out_dir.rstrip('/')}/{name}")
        pts.unpersist()


# ---------------------------------------------------------------- descriptive statistics


def _long_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scanners(spark, data_dir)
    return s.select(*[F.col(c).cast("double").alias(c) for c in NUMERIC]).unpivot(
        [], NUMERIC, "column_name", "value")


def scan_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact median, max and sum per numeric column."""
    long = _long_numeric(spark, data_dir)
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.sum("value").alias("sum"))
    med = quantile_columns(long, ["column_name"], "value", {"median": 0.5})
    return agg.join(med, "column_name", "left").select(
        "column_name", "n", "mean", "stddev", "min", "median", "max", "sum")


SCAN_FEATURE_SUMMARY_SQL = f"WITH {SCANNERS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.5) AS median, max({c})::DOUBLE AS max, "
    f"sum({c})::DOUBLE AS sum FROM sc" for c in NUMERIC)


def scan_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, in one aggregation."""
    s = _scanners(spark, data_dir)
    pairs = [(a, b) for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:]]
    wide = s.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{a}__{b}").alias("r"))
        for a, b in pairs])).alias("x")).select("x.*")


SCAN_FEATURE_CORRELATIONS_SQL = f"WITH {SCANNERS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr({a}::DOUBLE, {b}::DOUBLE) AS r FROM sc"
    for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:])


def packet_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanners per packet bucket; all ten buckets present."""
    s = _scanners(spark, data_dir)
    counts = s.select(packet_bucket().alias("bucket")).where(F.col("bucket").isNotNull()) \
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("scanners"))
    bins = spark.createDataFrame([(i, float(PACKET_BORDERS[i]), float(PACKET_BORDERS[i + 1]))
                                  for i in range(len(PACKET_BORDERS) - 1)], "bucket int, low double, high double")
    return (F.broadcast(bins).join(counts, "bucket", "left")
            .select("bucket", "low", "high", F.coalesce("scanners", F.lit(0)).cast("bigint").alias("scanners")))


PACKET_BUCKET_COUNTS_SQL = f"""
WITH {SCANNERS_CTE},
b(bucket, low, high) AS (VALUES {", ".join(f"({i}, {float(PACKET_BORDERS[i])}, {float(PACKET_BORDERS[i + 1])})"
                                         for i in range(len(PACKET_BORDERS) - 1))})
SELECT b.bucket, b.low, b.high,
       (SELECT count(*) FROM sc WHERE sc.packets >= b.low
          AND (sc.packets < b.high OR (b.bucket = 9 AND sc.packets = b.high)))::BIGINT AS scanners
FROM b
"""


def country_port_share(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Ports scanned by more than ``min_share`` of a country's scanners."""
    b = _baskets(spark, data_dir).where(F.col("country").isNotNull() & (F.col("country") != "--"))
    totals = b.groupBy("country").agg(F.count(F.lit(1)).alias("total"))
    per = b.select("country", F.explode("basket").alias("port")).groupBy("country", "port") \
        .agg(F.count(F.lit(1)).alias("n"))
    return (per.join(totals, "country").where(F.col("n") > F.lit(min_share) * F.col("total"))
            .select("country", "port", "n", "total", (F.col("n") / F.col("total")).alias("share")))


COUNTRY_PORT_SHARE_SQL = f"""
WITH {SCANNERS_CTE},
c AS (SELECT country, count(*) AS total FROM sc WHERE country IS NOT NULL AND country <> '--' GROUP BY country),
p AS (SELECT sc.country, bk.port, count(*) AS n FROM bk JOIN sc USING (scanner_id)
      WHERE sc.country IS NOT NULL AND sc.country <> '--' GROUP BY 1, 2)
SELECT p.country, p.port, p.n, c.total, p.n / c.total AS share FROM p JOIN c USING (country)
WHERE p.n / c.total > 0.05
"""


# ---------------------------------------------------------------- samples and splits


def balanced_mirai_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly min(n, class size) scanners of each mirai class."""
    s = _scanners(spark, data_dir).select("scanner_id", "mirai")
    return sample_per_class(s, "mirai", "scanner_id", n, seed)


def stratified_scan_split(spark: SparkSession, data_dir: str, test_size: float = 0.3,
                          seed: int = SEED) -> DataFrame:
    """70:30 split keeping each mirai class's proportion."""
    s = _scanners(spark, data_dir).select("scanner_id", "mirai")
    return stratified_split(s, "mirai", "scanner_id", test_size, seed)


# ---------------------------------------------------------------- classifiers


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanners with the raw numeric features, a log-scaled variant for
    margin-based models, the 0/1 label and the stratified 70:30 part."""
    s = _scanners(spark, data_dir).where(F.col("mirai").isNotNull())
    s = stratified_split(s, "mirai", "scanner_id", 0.3, SEED)
    raw = F.array(*[F.col(c).cast("double") for c in NUMERIC])
    logged = F.array(F.log1p(F.col("packets").cast("double")), F.log1p(F.col("bytes").cast("double")),
                     F.log1p(F.col("lifetime")), F.col("numports").cast("double"),
                     F.col("min_unique_dests").cast("double"))
    return s.select("scanner_id", "mirai", "part", F.col("mirai").cast("double").alias("label"),
                    array_to_vector(raw).alias("raw"), array_to_vector(logged).alias("logged"))


def _scaled(df: DataFrame) -> DataFrame:
    """Standardise the log features with statistics of the training part only."""
    scaler = StandardScaler(inputCol="logged", outputCol="features", withMean=True, withStd=True)
    model = scaler.fit(df.where(F.col("part") == "train"))
    return model.transform(df)


def _p_true(c: str = "probability"):
    return vector_to_array(F.col(c))[1]


def _prob_output(pred: DataFrame) -> DataFrame:
    p = _p_true()
    return pred.select("scanner_id", "mirai", p.alias("probability"), (p >= 0.5).alias("prediction"))


def _fit_predict(est, spark: SparkSession, data_dir: str, scaled: bool = True) -> DataFrame:
    d = _labelled(spark, data_dir)
    d = _scaled(d) if scaled else d.withColumn("features", F.col("raw"))
    d = d.persist()
    model = est.fit(d.where(F.col("part") == "train"))
    d.unpersist()
    return model.transform(d.where(F.col("part") == "test"))


def mirai_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalised logistic regression; probability of mirai on test scanners."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                            maxIter=100)
    return _prob_output(_fit_predict(lr, spark, data_dir))


def mirai_random_forest(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, seed=SEED)
    return _prob_output(_fit_predict(rf, spark, data_dir, scaled=False))


#: Share of the largest variance that naive Bayes adds to every variance, so that none is 0.
SMOOTHING = 1e-9


def gaussian_bayes(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """The rows whose ``part`` is 'test', with the ``probability`` that the boolean ``label`` is true.

    Learned from the 'train' rows: the classes' shares, and each feature's mean
    and population variance within each class.
    """
    train = rows.where(F.col("part") == "train")
    moments = [f(c).alias(f"{name}_{c}") for c in features for name, f in (("m", F.avg), ("v", F.var_pop))]
    classes = train.groupBy(label).agg(F.count("*").alias("n"), *moments).collect()  # two rows
    widest = train.select(F.greatest(*[F.var_pop(c) for c in features], F.lit(0.0))).first()[0]
    extra = max(SMOOTHING * widest, 1e-300)

    def log_density(c: Row) -> Column:
        terms = [(F.col(f) - c[f"m_{f}"]) ** 2 / (c[f"v_{f}"] + extra) + math.log(c[f"v_{f}"] + extra) for f in features]
        return F.lit(math.log(c["n"])) - reduce(Column.__add__, terms) / 2

    found = {c[label]: log_density(c) for c in classes}
    if len(found) == 2:
        probability = 1 / (1 + F.exp(found[False] - found[True]))
    else:
        probability = F.lit(1.0 if True in found else 0.0)
    return rows.where(F.col("part") == "test").withColumn("probability", probability)


def mirai_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on the logarithms of all numeric columns."""
    s = _scanners(spark, data_dir).where(F.col("mirai").isNotNull())
    s = stratified_split(s, "mirai", "scanner_id", 0.3, SEED)
    logged = s.select("scanner_id", "mirai", "part", *[F.log1p(F.col(c).cast("double")).alias(c) for c in NUMERIC])
    found = gaussian_bayes(logged, NUMERIC, "mirai")
    return found.select("scanner_id", "mirai", "probability", (F.col("probability") >= 0.5).alias("prediction"))


MLP_ITERATIONS = [5, 10, 20, 40]


def mirai_mlp_classifier(spark: SparkSession, data_dir: str, hidden: int = 512,
                         iterations: list[int] = MLP_ITERATIONS) -> DataFrame:
    """Multilayer perceptron with three hidden layers of 512 units. L-BFGS has
    no penalty, so the iteration budget is chosen by early stopping: each
    budget is fitted on four fifths of the training rows and the one with the
    best accuracy on the remaining fifth (ties to fewer iterations) is kept."""
    d = _scaled(_labelled(spark, data_dir))
    d = d.withColumn("_hold", (F.col("part") == "train")
                     & (F.pmod(F.xxhash64(F.lit(SEED), "scanner_id"), F.lit(5)) == 0)).persist()
    fit_rows = d.where((F.col("part") == "train") & ~F.col("_hold"))
    hold = d.where(F.col("_hold"))
    ests = [MultilayerPerceptronClassifier(featuresCol="features", labelCol="label",
                                           layers=[len(NUMERIC), hidden, hidden, hidden, 2],
                                           maxIter=it, seed=SEED, blockSize=256) for it in iterations]
    models = fit_in_parallel(ests, fit_rows, threads=4)
    scores = [m.transform(hold).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
              for m in models]
    d.unpersist()
    best = max(range(len(models)), key=lambda i: (scores[i], -iterations[i]))
    return _prob_output(models[best].transform(d.where(F.col("part") == "test")))


def _margin_output(pred: DataFrame) -> DataFrame:
    m = vector_to_array(F.col("rawPrediction"))[1]
    return pred.select("scanner_id", "mirai", m.alias("decision"), (m > 0).alias("prediction"))


def mirai_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear maximum-margin classifier; decision is the signed margin."""
    svm = LinearSVC(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return _margin_output(_fit_predict(svm, spark, data_dir))


def random_fourier_features(df: DataFrame, dim_in: int, n_features: int, gamma: float, seed: int,
                            inp: str = "features", out: str = "rff"):
    """z(x) = sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi) (Rahimi and
    Recht, 2007). W and b are a small parameter matrix drawn once; the map is
    one matrix product per Arrow batch."""
    import pandas as pd

    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(n_features, dim_in))
    b = rng.uniform(0, 2 * math.pi, size=n_features)
    scale = math.sqrt(2.0 / n_features)

    @F.pandas_udf("array<double>")
    def rff(x: pd.Series) -> pd.Series:
        m = np.stack(x.to_numpy()) if len(x) else np.zeros((0, dim_in))
        z = scale * np.cos(m @ w.T + b)
        return pd.Series(list(z))

    return df.withColumn(out, array_to_vector(rff(vector_to_array(F.col(inp)))))


def mirai_rbf_svm(spark: SparkSession, data_dir: str, n_features: int = 200) -> DataFrame:
    """Kernel classifier re-aimed to random Fourier features of the standardised
    inputs (gamma = 1 / inputs) and a class-weighted linear margin."""
    d = _scaled(_labelled(spark, data_dir))
    d = random_fourier_features(d, len(NUMERIC), n_features, 1.0 / len(NUMERIC), SEED)
    train = d.where(F.col("part") == "train")
    shares = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = shares.agg(F.sum("n").alias("t"))
    weights = shares.crossJoin(total).select("label", (F.col("t") / (2.0 * F.col("n"))).alias("w"))
    d = d.join(F.broadcast(weights), "label", "left").persist()
    svm = LinearSVC(featuresCol="rff", labelCol="label", weightCol="w", regParam=0.01, maxIter=50)
    model = svm.fit(d.where(F.col("part") == "train"))
    d.unpersist()
    return _margin_output(model.transform(d.where(F.col("part") == "test")))


def mirai_vote_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard majority vote of logistic regression, Gaussian naive Bayes and a
    depth-5 tree fitted on the same training rows."""
    d = cached(spark, _scaled(_labelled(spark, data_dir)))
    train, test = d.where(F.col("part") == "train"), d.where(F.col("part") == "test")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100,
                            predictionCol="p_lr", probabilityCol="pr_lr", rawPredictionCol="r_lr").fit(train)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian", predictionCol="p_nb",
                    probabilityCol="pr_nb", rawPredictionCol="r_nb").fit(train)
    dt = DecisionTreeClassifier(featuresCol="raw", labelCol="label", maxDepth=5, minInstancesPerNode=2,
                                predictionCol="p_dt", probabilityCol="pr_dt", rawPredictionCol="r_dt",
                                seed=SEED).fit(train)
    p = dt.transform(nb.transform(lr.transform(test)))
    votes = [(F.col(c) == 1.0) for c in ["p_lr", "p_nb", "p_dt"]]
    n_true = sum(v.cast("int") for v in votes)
    return p.select("scanner_id", "mirai", votes[0].alias("vote_logistic"), votes[1].alias("vote_bayes"),
                    votes[2].alias("vote_tree"), (n_true >= 2).alias("prediction"))


def mirai_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class, macro and weighted precision, recall and F1, accuracy and
    confusion counts of the logistic classifier's test predictions."""
    p = mirai_logistic_classifier(spark, data_dir)
    return classification_report(p, "mirai", "prediction")


def scan_batch_perceptron(spark: SparkSession, data_dir: str, epochs: int = 10) -> DataFrame:
    """Batch perceptron from zero weights: each epoch adds y * x of every
    scanner misclassified by the current weights (one aggregation per epoch;
    only the five weights return to the driver)."""
    s = _scanners(spark, data_dir)
    xs = [F.lit(1.0), F.log1p(F.col("packets").cast("double")), F.log1p(F.col("bytes").cast("double")),
          F.col("lifetime") / 3600.0, F.col("numports") / 10.0]
    pts = s.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)],
                   F.when(F.col("mirai"), 1.0).otherwise(-1.0).alias("y")).persist()
    w = [0.0] * 5
    rows = []
    for epoch in range(1, epochs + 1):
        margin = F.col("y") * sum((F.col(f"x{i}") * w[i] for i in range(5)), F.lit(0.0))
        bad = margin <= 0
        r = pts.agg(F.count_if(bad).alias("m"),
                    *[F.sum(F.when(bad, F.col("y") * F.col(f"x{i}")).otherwise(0.0)).alias(f"u{i}")
                      for i in range(5)]).first()
        w = [w[i] + (r[f"u{i}"] or 0.0) for i in range(5)]
        rows.append((epoch, int(r["m"]), *w))
    pts.unpersist()
    return spark.createDataFrame(rows, "epoch int, misclassified bigint, w0 double, w1 double, w2 double, "
                                       "w3 double, w4 double")


# ---------------------------------------------------------------- tree grid and rules

TREE_DEPTHS = list(range(2, 12))
TREE_MIN_INSTANCES = list(range(2, 7))


ROWS_PER_PARTITION = 250_000


def partitions_for(rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for a cached training set that many model fits will scan:
    enough to keep each near ``rows_per_partition`` rows, so small sets do not
    pay per-task overhead on every tree level and large ones stay parallel."""
    return max(1, math.ceil(rows / rows_per_partition))


def fit_in_parallel(estimators: list, train: DataFrame, threads: int = 8) -> list:
    """Fit several estimators on the same cached data with concurrent Spark jobs."""
    with ThreadPoolExecutor(threads) as pool:
        return list(pool.map(lambda e: e.fit(train), estimators))


def predictions_long(models: list, df: DataFrame, keep: list[str]) -> DataFrame:
    """Apply many fitted models in one pass over ``df`` (each writes its own
    prediction column), then unpivot to (keep..., setting, prediction)."""
    out = df
    for i, m in enumerate(models):
        m = m.copy()
        m.setPredictionCol(f"_p{i}")
        for setter in ("setRawPredictionCol", "setProbabilityCol", "setLeafCol"):
            if hasattr(m, setter):
                getattr(m, setter)("")
        out = m.transform(out)
    cols = [f"_p{i}" for i in range(len(models))]
    long = out.select(*keep, *cols).unpivot(keep, cols, "_setting", "prediction")
    return long.withColumn("setting", F.substring("_setting", 3, 10).cast("int")).drop("_setting")


def _tree_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    s = _scanners(spark, data_dir).where(F.col("mirai").isNotNull())
    s = random_split(s, "scanner_id", [("train", 3.0), ("valid", 1.0)], SEED)
    s = s.select("scanner_id", "part", F.col("mirai").cast("string").alias("mirai_label"),
                 *[F.col(c).cast("double").alias(c) for c in NUMERIC])
    indexer = StringIndexer(inputCol="mirai_label", outputCol="label", stringOrderType="frequencyDesc")
    idx = indexer.fit(s.where(F.col("part") == "train"))
    out = idx.transform(s).withColumn("features", array_to_vector(F.array(*NUMERIC)))
    return out, idx.labels


def _tree_grid(spark: SparkSession, data_dir: str):
    data, labels = _tree_data(spark, data_dir)
    data = checkpoint(spark, data)
    parts = partitions_for(data.count())
    train = data.where(F.col("part") == "train").repartition(parts).persist()
    valid = data.where(F.col("part") == "valid").repartition(parts).persist()
    settings = [(d, m) for d in TREE_DEPTHS for m in TREE_MIN_INSTANCES]
    ests = [DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=d,
                                   minInstancesPerNode=m, seed=SEED) for d, m in settings]
    models = fit_in_parallel(ests, train)
    preds = predictions_long(models, train.withColumn("split", F.lit("train"))
                             .unionByName(valid.withColumn("split", F.lit("valid"))), ["split", "label"])
    f1 = weighted_f1(preds, ["setting", "split"]).collect()
    scores = {(r["setting"], r["split"]): float(r["f1"]) for r in f1}
    rows = [(d, m, scores[(i, "train")], scores[(i, "valid")]) for i, (d, m) in enumerate(settings)]
    best = min(range(len(rows)), key=lambda i: (-rows[i][3], rows[i][0], rows[i][1]))
    train.unpersist()
    valid.unpersist()
    return rows, best, models[best], train, labels


def saved_nodes(spark: SparkSession, model) -> dict[int, Row]:
    """A tree's nodes by id, from the saved model; the root is 0 and a left child comes before its sibling."""
    path = scratch_path(spark, "tree")
    model.write().overwrite().save(path)
    return {r["id"]: r for r in spark.read.parquet(f"{path}/data").collect()}


def shallower_predictions(nodes: dict[int, Row], depths: list[int]) -> list[list[float]]:
    """For each leaf from left to right, what the tree would predict there had it been grown to each of ``depths`` only.

    Trees grow level by level, so a shallower tree is the top of a deeper one.
    """
    found: list[list[float]] = []

    def walk(node: Row, above: list[float]) -> None:
        path = [*above, node["prediction"]]
        if node["leftChild"] < 0:
            found.append([path[min(d, len(path) - 1)] for d in depths])
        else:
            walk(nodes[node["leftChild"]], path)
            walk(nodes[node["rightChild"]], path)

    walk(nodes[0], [])
    return found


def mirai_tree_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision trees over max_depth 2..11 x min_instances_per_node 2..6 on a
    75:25 split (label indexed by falling frequency), with class-weighted F1
    on both parts; the best setting on validation rows is flagged."""
    rows, best, _, _, _ = _tree_grid(spark, data_dir)
    out = [(d, m, tr, va, i == best) for i, (d, m, tr, va) in enumerate(rows)]
    return spark.createDataFrame(out, "max_depth int, min_instances_per_node int, train_f1 double, "
                                      "valid_f1 double, best boolean")


def write_tree_grid(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    df = mirai_tree_grid(spark, data_dir)
    csv_sink(df, out_dir)
    return df


def tree_leaves(spark: SparkSession, model, feature_names: list[str]) -> list[tuple[int, str, list, float]]:
    """(leaf id, rule text, conditions, prediction index) for every leaf, read
    from the saved model's node table (a bounded set of model parameters)."""
    nodes = saved_nodes(spark, model)
    out = []

    def walk(node_id, conds):
        n = nodes[node_id]
        if n["leftChild"] < 0:
            text = " AND ".join(f"{feature_names[f]} {op} {thr!r}" for f, op, thr in conds)
            out.append((node_id, text, conds, float(n["prediction"])))
            return
        f = n["split"]["featureIndex"]
        thr = float(n["split"]["leftCategoriesOrThreshold"][0])
        walk(n["leftChild"], conds + [(f, "<=", thr)])
        walk(n["rightChild"], conds + [(f, ">", thr)])

    root = [i for i in nodes if all(nodes[j]["leftChild"] != i and nodes[j]["rightChild"] != i for j in nodes)][0]
    walk(root, [])
    return out


def mirai_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best grid tree as one rule per leaf, with the training rows reaching
    each leaf and their accuracy."""
    _, _, model, train, labels = _tree_grid(spark, data_dir)
    leaves = tree_leaves(spark, model, NUMERIC)
    leaf_expr = None
    for leaf_id, _, conds, _ in leaves:
        cond = F.lit(True)
        for f, op, thr in conds:
            c = F.col(NUMERIC[f])
            cond = cond & ((c <= thr) if op == "<=" else (c > thr))
        leaf_expr = F.when(cond, F.lit(leaf_id)) if leaf_expr is None else leaf_expr.when(cond, F.lit(leaf_id))
    meta = spark.createDataFrame([(lid, text, labels[int(p)] == "true", p) for lid, text, _, p in leaves],
                                 "leaf_id int, rule string, prediction boolean, pred_index double")
    counts = (train.select(leaf_expr.alias("leaf_id"), "label").join(F.broadcast(meta), "leaf_id")
              .groupBy("leaf_id").agg(F.count(F.lit(1)).alias("rows"),
                                      F.avg((F.col("label") == F.col("pred_index")).cast("double")).alias("accuracy")))
    return (meta.join(counts, "leaf_id", "left")
            .select("leaf_id", "rule", "prediction", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "accuracy"))


def mirai_cross_validate(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Ten stratified folds; for each max_depth 2..11 (min 2 rows per node) the
    mean, min and max of training and test accuracy. The label indexer is
    refitted inside every fold, and its deepest tree also answers for the
    shallower ones (see ``shallower_predictions``)."""
    s = _scanners(spark, data_dir).where(F.col("mirai").isNotNull())
    s = stratified_folds(s, "mirai", "scanner_id", folds, SEED)
    s = s.select("scanner_id", "fold", F.col("mirai").cast("string").alias("mirai_label"),
                 array_to_vector(F.array(*[F.col(c).cast("double") for c in NUMERIC])).alias("features"))
    s = checkpoint(spark, s)
    s = s.repartition(partitions_for(s.count())).persist()
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="mirai_label", outputCol="label", stringOrderType="frequencyDesc"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max(TREE_DEPTHS),
                               minInstancesPerNode=2, seed=SEED)])
    with ThreadPoolExecutor(8) as pool:
        models = list(pool.map(lambda k: pipe.fit(s.where(F.col("fold") != k)), range(folds)))
    placed, answers = s, []
    for k, model in enumerate(models):
        labels, tree = model.stages[0].labels, model.stages[1].copy()
        for setter in (tree.setPredictionCol, tree.setRawPredictionCol, tree.setProbabilityCol):
            setter("")
        placed = tree.setLeafCol(f"_leaf{k}").transform(placed)
        answers += [(k, float(leaf), d, labels[int(p)]) for leaf, found in enumerate(shallower_predictions(saved_nodes(spark, tree), TREE_DEPTHS))
                    for d, p in zip(TREE_DEPTHS, found)]
    leaves = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_leaf{k}").alias("leaf")) for k in range(folds)]))
    counts = (placed.select("fold", "mirai_label", leaves.alias("_at")).select("_at.*", "mirai_label", (F.col("fold") == F.col("_at.k")).alias("held_out"))
              .groupBy("k", "leaf", "mirai_label", "held_out").agg(F.count("*").alias("n")))
    named = spark.createDataFrame(answers, "k int, leaf double, max_depth int, prediction string")  # at most 2048 leaves a fold
    right = F.sum(F.when(F.col("mirai_label") == F.col("prediction"), F.col("n")).otherwise(0))
    acc = counts.join(named, ["k", "leaf"]).groupBy("max_depth", "k", "held_out").agg((right / F.sum("n")).alias("accuracy"))
    return acc.groupBy("max_depth").agg(
        *[f(F.when(F.col("held_out") == held, F.col("accuracy"))).alias(f"{sp}_{name}")
          for sp, held in [("train", False), ("test", True)] for name, f in [("mean", F.avg), ("min", F.min), ("max", F.max)]])

"""Operator tests on small hand-made tables, including NULLs, ties and
repeated keys, checked against brute force in numpy/pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spindle.functions.distributions import f_upper_p, normal_quantile, t_two_sided_p, tukey_p
from spindle.operators.dedup import first_by_key
from spindle.operators.quantiles import quantile_columns
from spindle.operators.ranking import page, rank_average, top_k_per_group_salted
from spindle.operators.resampling import bootstrap_lines, permutation_mean_difference
from spindle.operators.timeseries import expanding_prior_means, join_asof
from spindle.operators.upsert import latest_per_key, upsert


def test_rank_average_ties(spark):
    df = spark.createDataFrame([("a", 10), ("a", 7), ("a", 7), ("a", 3), ("b", 5), ("b", 5)], "g string, n int")
    got = {(r.g, r.n): r.rank for r in rank_average(df, ["g"], "n").collect()}
    assert got == {("a", 10): 1.0, ("a", 7): 2.5, ("a", 3): 4.0, ("b", 5): 1.5}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=800), 2)
    groups = rng.choice(["x", "y", None], size=800)
    pdf = pd.DataFrame({"g": groups, "v": vals})
    pdf.loc[::13, "v"] = None
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, v double")
    got = quantile_columns(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q9": 0.9}, buckets=4).collect()
    for r in got:
        sub = pdf[pdf.g.isna()] if r.g is None else pdf[pdf.g == r.g]
        want = np.nanquantile(sub.v.astype(float), [0.25, 0.5, 0.9])
        assert np.allclose([r.q1, r.med, r.q9], want)


def test_first_by_key_is_order_independent(spark):
    rows = [(1, "b", 2.0), (1, "a", None), (2, "c", 1.0), (2, "c", 1.0)]
    a = first_by_key(spark.createDataFrame(rows, "k int, s string, x double"), ["k"]).collect()
    b = first_by_key(spark.createDataFrame(rows[::-1], "k int, s string, x double").repartition(3), ["k"]).collect()
    assert sorted(a) == sorted(b)
    assert len(a) == 2


def test_upsert_replay_and_order(spark):
    schema = "u int, m int, t int, id int, r double"
    b1 = spark.createDataFrame([(1, 1, 5, 10, 3.0), (1, 2, 1, 11, 4.0)], schema)
    b2 = spark.createDataFrame([(1, 1, 7, 12, 1.0), (1, 1, 7, 9, 2.0), (2, 1, 2, 13, 5.0)], schema)
    one = upsert(upsert(None, b1, ["u", "m"], ["t", "id"]), b2, ["u", "m"], ["t", "id"])
    other = upsert(upsert(None, b2, ["u", "m"], ["t", "id"]), b1, ["u", "m"], ["t", "id"])
    again = upsert(one, b2, ["u", "m"], ["t", "id"])
    rows = sorted(one.collect())
    assert rows == sorted(other.collect()) == sorted(again.collect())
    assert [r for r in rows if (r.u, r.m) == (1, 1)][0].id == 12


def test_join_asof_uses_delay_and_keys(spark):
    left = spark.createDataFrame([(1, 5), (1, 6), (2, 1), (1, 0)], "k int, day int")
    right = spark.createDataFrame([(1, 4, 40), (1, 5, 50), (2, 1, 99)], "k int, rday int, v int")
    got = {(r.k, r.day): r.v for r in join_asof(left, right, ["k"], "day", "rday", "v", "v", delay=1).collect()}
    assert got == {(1, 5): 40, (1, 6): 50, (2, 1): None, (1, 0): None}


def test_expanding_prior_means(spark):
    rows = spark.createDataFrame([(1, 0, 10.0), (1, 0, None), (1, 2, 20.0)], "t int, d int, x double")
    got = {r.d: (r.n_prior, r.mean_x) for r in expanding_prior_means(rows, ["t"], "d", ["x"], [0, 1, 2, 3]).collect()}
    assert got == {0: (0, None), 1: (2, 10.0), 2: (2, 10.0), 3: (3, 15.0)}


def test_join_asof_takes_the_latest_of_each_column(spark):
    left = spark.createDataFrame([(1, 6), (None, 6), (2, 6)], "k int, day int")
    right = spark.createDataFrame([(1, 4, 40, 7), (1, 5, None, 8), (1, 7, 70, 9), (None, 1, 1, None)], "k int, rday int, v int, w int")
    found = join_asof(left, right, ["k"], "day", "rday", ["v", "w"], ["v", "w"])
    assert {r.k: (r.v, r.w) for r in found.collect()} == {1: (40, 8), None: (1, None), 2: (None, None)}


def test_prior_means_fill_days_without_a_join(spark):
    rows = spark.createDataFrame([(1, -1, 5.0), (1, 1, 10.0), (1, 9, 7.0), (1, None, 7.0), (2, 9, 7.0), (None, 0, 3.0)], "t int, d int, x double")
    found = expanding_prior_means(rows, ["t"], "d", ["x"], [0, 1, 2])
    got = {(r.t, r.d): (r.n_now, r.n_prior, r.mean_x) for r in found.collect()}
    assert got == {(t, d): (0, 0, None) for t in (1, 2, None) for d in (0, 1, 2)} | {(1, 1): (1, 0, None), (1, 2): (0, 1, 10.0)}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_salted_top_k_matches_window(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rng.choice([1, 2], 500), "v": rng.integers(0, 50, 500), "id": np.arange(500)})
    df = spark.createDataFrame(pdf)
    got = top_k_per_group_salted(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 7, "id", salts=8)
    got = sorted((r.g, r.rank, r.id) for r in got.collect())
    want = []
    for g, sub in pdf.groupby("g"):
        sub = sub.sort_values(["v", "id"], ascending=[False, True]).head(7)
        want += [(g, i + 1, int(x)) for i, x in enumerate(sub.id)]
    assert got == sorted(want)


def test_page_positions(spark):
    df = spark.createDataFrame([(i, f"t{i:02d}") for i in range(30)], "id int, t string")
    got = [(r.position, r.id) for r in page(df, [F.col("t")], 20, 5).orderBy("position").collect()]
    assert got == [(21, 20), (22, 21), (23, 22), (24, 23), (25, 24)]


def test_permutation_and_bootstrap(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 10, 400)
    y = 2 + 0.5 * x + rng.normal(0, 1, 400)
    g = np.where(np.arange(400) < 150, "a", "b")
    df = spark.createDataFrame(pd.DataFrame({"k": np.arange(400), "g": g, "x": x, "y": y}))
    r = permutation_mean_difference(df, "k", "g", "y", 200, 42).first()
    assert math.isclose(r.observed, y[150:].mean() - y[:150].mean())
    shuffled = [rng.permutation(y) for _ in range(2000)]
    assert abs(r.p_value - np.mean([s[150:].mean() - s[:150].mean() <= r.observed for s in shuffled])) < 0.1
    b = {row.coefficient: row for row in bootstrap_lines(df, "k", "x", "y", 300, 42).collect()}
    slope, intercept = np.polyfit(x, y, 1)
    assert math.isclose(b["slope"].estimate, slope, rel_tol=1e-9)
    boots = []
    for _ in range(300):
        i = rng.integers(0, 400, 400)
        boots.append(np.polyfit(x[i], y[i], 1)[0])
    assert abs(b["slope"].sd - np.std(boots)) < 0.25 * np.std(boots)


def test_relabelling_keeps_group_sizes_over_many_buckets(spark, monkeypatch):
    from spindle.operators import resampling

    monkeypatch.setattr(resampling, "BUCKET_ROWS", 7)
    df = spark.range(100).select("id", F.lit(1.0).alias("one"), F.col("id").cast("double").alias("x"))
    for replacement in (False, True):
        sums = resampling.replicate_sums(df, "id", ["one", "x"], 100, 30, 400, 42, replacement).toPandas()
        assert len(sums) == 400 and set(sums["one"]) == {30.0}
        assert abs(sums["x"].mean() - 30 * 49.5) < 40
        want = np.sqrt(30 * 833.25 * (1 if replacement else 70 / 99))
        assert abs(sums["x"].std() - want) < 0.15 * want
    # A known case: all relabellings of equal values have the same difference.
    same = spark.range(40).select("id", (F.col("id") % 2).alias("g"), F.lit(5.0).alias("y"))
    assert permutation_mean_difference(same, "id", "g", "y", 50, 42).first()[:] == (0.0, 50, 1.0)
    assert permutation_mean_difference(same.where("g = 0"), "id", "g", "y", 50, 42).first()[:] == (None, 50, None)


def test_distribution_tails():
    assert math.isclose(t_two_sided_p(2.0, 10), 0.07338803, rel_tol=1e-5)
    # Reference value from numerical integration of the F(4, 20) density.
    assert math.isclose(f_upper_p(3.0, 4, 20), 0.043203, rel_tol=1e-4)
    assert math.isclose(t_two_sided_p(1.96, 1e7), 0.0499958, rel_tol=1e-4)
    assert math.isclose(normal_quantile(0.975), 1.959964, rel_tol=1e-6)
    # Studentized range: 3 means, 20 df, q = 3.578 is the 5% point.
    assert abs(tukey_p(3.578, 3, 20) - 0.05) < 0.003


def test_relational_verbs(spark):
    from spindle.operators.relational import (canonicalize, histogram, join_natural, search_table,
                                              share_of_parent, value_share)
    df = spark.createDataFrame([(1, "Maple St", "A"), (2, "maple street", "B"), (3, None, "A"), (4, "Oak Rd", "A")],
                               "id int, name string, kind string")
    got = search_table(df, {"kind": "A"}, "MAPLE", ["name", "id"], [F.col("id")]).collect()
    assert [r.id for r in got] == [1]
    assert search_table(df, search="4", search_cols=["id"], mode="count").first()["count"] == 1
    lk = spark.createDataFrame([("A", "alpha"), ("A", "alpha"), ("B", "beta")], "raw string, clean string")
    assert sorted(r.kind for r in canonicalize(df, "kind", lk, "raw", "clean").collect()) == ["alpha", "alpha", "alpha", "beta"]
    other = spark.createDataFrame([("A", 10), (None, 20)], "kind string, w int")
    assert join_natural(df.select("kind"), other).count() == 3
    h = {r.bin: r["count"] for r in histogram(df, "id", [1, 2, 4]).collect()}
    assert h == {0: 1, 1: 3}
    vs = {r.kind: r.pct for r in value_share(df, "kind").collect()}
    assert vs == {"A": 75.0, "B": 25.0}
    s = share_of_parent(df, "kind", "id", min_share=0.3).collect()
    assert sorted((r.kind, r.id) for r in s) == [("A", 1), ("A", 3), ("A", 4), ("B", 2)]


def test_times_without_zone_ignore_the_session_zone(spark):
    from spindle.functions.columns import minutes_between

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks go forward between the two times
    try:
        row = spark.sql("SELECT timestamp_ntz'2023-03-12 01:30:00' a, timestamp_ntz'2023-03-12 03:30:00' b")
        assert row.select(minutes_between(row.a, row.b), minutes_between(row.b, row.a)).first()[:] == (120.0, -120.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_tied_neighbours_come_in_id_order(spark):
    from spindle.operators.neighbors import knn_join

    stored = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(60, 0, -1)], "vec_id long, v array<double>").coalesce(1)
    queries = spark.createDataFrame([(0, [0.0, 0.0])], "vec_id long, v array<double>")
    assert [r["neighbor_id"] for r in knn_join(queries, stored, 5, stored_block=9).orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_blocks_find_the_nearest_neighbours(spark):
    from spindle.operators.neighbors import knn_join

    points = np.random.default_rng(3).normal(size=(300, 4))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, v array<double>")
    got = knn_join(df.where("vec_id < 50"), df.where("vec_id >= 50"), 3, query_block=20, stored_block=40).collect()
    want = {(q, rank + 1): 50 + i for q in range(50)
            for rank, i in enumerate(np.argsort(np.linalg.norm(points[50:] - points[q], axis=1))[:3])}
    assert {(r["query_id"], r["rank"]): r["neighbor_id"] for r in got} == want


def test_communities_join_their_best_neighbour(spark):
    from spindle.plans.follows import merge_step

    links = spark.createDataFrame([(1, 2, 0.2), (2, 1, 0.2), (2, 3, 0.1), (3, 2, 0.1), (3, 4, 0.2), (4, 3, 0.2)], "cs long, cd long, w double")
    shares = spark.createDataFrame([(1, 0.2), (2, 0.3), (3, 0.3), (4, 0.2)], "c long, a double")
    moves = {(r["cs"], r["to"]) for turn in range(8) for r in merge_step(links, shares, turn)[1].collect()}
    assert moves <= {(1, 2), (2, 1), (3, 4), (4, 3)} and moves


def test_missing_profile_counts_nulls_and_nan(spark):
    from spindle.plans.quality import missing_profile

    rows = [(1.0, "", None), (float("nan"), None, [None]), (None, "x", [])]
    found = missing_profile(spark.createDataFrame(rows, "a double, b string, c array<int>"), "t").collect()
    assert [tuple(r)[:4] for r in found] == [("t", "a", 3, 2), ("t", "b", 3, 1), ("t", "c", 3, 1)]
    empty = missing_profile(spark.createDataFrame([], "a double"), "t").collect()
    assert [tuple(r) for r in empty] == [("t", "a", 0, 0, None)]


def test_row_index_keeps_missing_and_very_large_values_apart(spark):
    from spindle.operators.ranking import row_index
    big = 2**62
    rows = spark.createDataFrame([(big + 1, "b"), (None, "a"), (big, None), (big + 2, "c"), (-big, "a")], "x long, s string")
    assert {r["x"]: r["row_index"] for r in row_index(rows, "x").collect()} == {None: 1, -big: 2, big: 3, big + 1: 4, big + 2: 5}
    by_text = row_index(rows, F.desc("s"), "x", out="n").orderBy("n").collect()
    assert [r["s"] for r in by_text] == ["c", "b", "a", "a", None] and by_text[2]["x"] is None
    assert row_index(rows.where("false"), "x").count() == 0


def test_zip_columns_pairs_rows_by_position(spark):
    from spindle.operators.relational import zip_columns
    left = spark.range(0, 1000).selectExpr("id * 3 as a").repartition(7)
    right = spark.range(0, 1200).selectExpr("cast(id + 100000 as string) as b").repartition(5)
    got = {r["a"]: r["b"] for r in zip_columns(left, right, "a", "b").collect()}
    assert got == {3 * i: str(100000 + i) for i in range(1000)}


def test_bootstrap_regression_matches_numpy(spark):
    from spindle.operators.resampling import bootstrap_regression
    draw = np.random.default_rng(8)
    x = np.c_[np.ones(300), draw.normal(size=(300, 2))]
    y = x @ [5.0, -2.0, 0.5] + draw.normal(size=300)
    rows = spark.createDataFrame([(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))], "id long, a double, b double, c double, y double")
    got = {r["term"]: r for r in bootstrap_regression(rows, ["a", "b", "c"], "y", "id", 1000, 1).collect()}
    samples = [draw.integers(0, 300, 300) for _ in range(2000)]
    errors = np.std([np.linalg.lstsq(x[s], y[s], rcond=None)[0] for s in samples], axis=0)
    for term, effect, error in zip("abc", np.linalg.lstsq(x, y, rcond=None)[0], errors):
        assert got[term]["effect"] == pytest.approx(effect, rel=1e-9) and got[term]["error"] == pytest.approx(error, rel=0.15)
    assert [r["effect"] for r in bootstrap_regression(rows.where("false"), ["a"], "y", "id", 9, 1).collect()] == [None]


def test_canonicalize_repeats_no_row(spark):
    from spindle.operators.relational import canonicalize
    names = spark.createDataFrame([("x", "X2"), ("x", "X1"), ("y", "Y")], "raw string, clean string")
    rows = spark.createDataFrame([("x",), ("x",), ("z",), (None,)], "name string")
    assert [r["name"] for r in canonicalize(rows, "name", names, "raw", "clean").collect()] == ["X1", "X1"]

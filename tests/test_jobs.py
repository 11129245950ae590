"""Job-level checks on the given tables: laws of the model jobs, known
answers and brute-force cross-checks."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spindle.plans import follows, load, posts, scanners
from spindle.sources.html import table_rows
from spindle.sources.tables import SCHEMAS, read_table
from spindle.streaming import messages
from tests.support import sf_dir

MID = "sf0.01"


def _majority_accuracy(df, label="mirai"):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("job", [scanners.mirai_logistic_classifier, scanners.mirai_naive_bayes,
                                 scanners.mirai_random_forest, scanners.mirai_mlp_classifier])
def test_probability_classifiers_beat_majority(spark, job):
    p = job(spark, sf_dir(MID)).toPandas()
    assert ((p.probability >= 0) & (p.probability <= 1)).all()
    assert (p.prediction == (p.probability >= 0.5)).all()
    assert (p.prediction == p.mirai).mean() >= max(p.mirai.mean(), 1 - p.mirai.mean())


def test_margin_classifier_and_vote(spark):
    p = scanners.mirai_linear_svm(spark, sf_dir(MID)).toPandas()
    assert (p.prediction == (p.decision > 0)).all()
    assert (p.prediction == p.mirai).mean() >= max(p.mirai.mean(), 1 - p.mirai.mean())
    v = scanners.mirai_vote_ensemble(spark, sf_dir(MID)).toPandas()
    votes = v.vote_logistic.astype(int) + v.vote_bayes.astype(int) + v.vote_tree.astype(int)
    assert (v.prediction == (votes >= 2)).all()


def test_tree_grid_and_rules(spark):
    grid = scanners.mirai_tree_grid(spark, sf_dir(MID)).toPandas()
    assert len(grid) == 50 and grid.best.sum() == 1
    assert grid.train_f1.between(0, 1).all() and grid.valid_f1.between(0, 1).all()
    best = grid[grid.best].iloc[0]
    assert best.valid_f1 == grid.valid_f1.max()
    rules = scanners.mirai_tree_rules(spark, sf_dir(MID)).toPandas()
    _, _, _, train, _ = scanners._tree_grid(spark, sf_dir(MID))
    assert rules.rows.sum() == train.count()
    assert rules.accuracy.dropna().between(0, 1).all()
    assert rules.rule.str.count(" AND ").max() + 1 <= best.max_depth


def test_perceptron_matches_numpy(spark):
    got = scanners.scan_batch_perceptron(spark, sf_dir("sf0.001")).orderBy("epoch").toPandas()
    s = scanners._scanners(spark, sf_dir("sf0.001")).toPandas()
    x = np.column_stack([np.ones(len(s)), np.log1p(s.packets.astype(float)), np.log1p(s.bytes.astype(float)),
                         s.lifetime / 3600.0, s.numports / 10.0])
    y = np.where(s.mirai, 1.0, -1.0)
    w = np.zeros(5)
    for e in range(10):
        bad = y * (x @ w) <= 0
        assert got.misclassified[e] == bad.sum()
        w = w + (y[bad, None] * x[bad]).sum(axis=0)
        assert np.allclose(got.loc[e, ["w0", "w1", "w2", "w3", "w4"]].to_numpy(dtype=float), w)


def test_gradient_descent_matches_numpy(spark):
    got = load.load_gradient_descent(spark, sf_dir("sf0.001")).orderBy("step").toPandas()
    s = load._series(spark, sf_dir("sf0.001")).toPandas()
    s = s[s.zone == s.zone.min()]
    x = pd.to_datetime(s.ts).dt.hour.to_numpy() / 23.0
    y = s.mw.to_numpy() / 1000.0
    w = b = 0.0
    for t in range(20):
        r = w * x + b - y
        assert got.loss[t] == pytest.approx(np.mean(r * r), rel=1e-9)
        w, b = w - 1e-4 * np.mean(2 * r * x), b - 1e-4 * np.mean(2 * r)
        assert got.w[t] == pytest.approx(w, rel=1e-9) and got.b[t] == pytest.approx(b, rel=1e-9)


def test_sequence_windows_known_answer(spark):
    ts = pd.date_range("2020-01-01", periods=500, freq="h")
    df = spark.createDataFrame(pd.DataFrame({"zone": "z", "ts": ts, "mw": np.arange(500.0)}))
    w = load.sequence_windows(df.withColumn("ts", F.col("ts").cast("timestamp_ntz")))
    assert w.count() == 300
    first = w.orderBy("window_start").first()
    assert first.inputs == list(np.arange(200.0)) and first.target == 200.0


def test_min_max_restores(spark):
    s = load.load_min_max_scaled(spark, sf_dir("sf0.001")).toPandas()
    assert np.allclose(s.restored, s.mw)


def test_forecast_beats_baselines(spark):
    p = load.load_forecast_next_hour(spark, sf_dir("sf0.001")).toPandas().sort_values(["zone", "ts"])
    rmse = np.sqrt(np.mean((p.predicted - p.actual) ** 2))
    naive = np.sqrt(np.mean((p.actual.shift(1) - p.actual).dropna() ** 2))
    assert rmse < 1.5 * naive
    train = load.time_split(load._series(spark, sf_dir("sf0.001"))).where("part = 'train'").agg(F.avg("mw")).first()[0]
    assert rmse < np.sqrt(np.mean((p.actual - train) ** 2))


def test_tfidf_unit_norm(spark):
    t = posts.tweet_tfidf(spark, sf_dir("sf0.001")).toPandas()
    norms = t.groupby("tweet_id").weight.apply(lambda w: float((w * w).sum()))
    assert np.allclose(norms, 1.0)


def test_follow_merge_order_and_replay(spark):
    docs = read_table(spark, sf_dir("odd"), "follow_lists")
    whole = sorted(follows.current_documents(docs).collect())
    a, b = docs.randomSplit([0.5, 0.5], seed=3)
    merged = follows.current_documents(b.unionByName(a).unionByName(a))
    assert sorted(merged.collect()) == whole


def test_html_table_cells():
    # A made-up page: header row, a sub-header row, a short row and a long row.
    page = """<html><body><p>x</p><table>
      <tr><th>Name</th><th>Type</th><th>MW</th></tr>
      <tr><th colspan=3>Unit group</th></tr>
      <tr><td>Alpha &amp; Co</td><td> PWR </td><td>900</td></tr>
      <tr><td>Beta</td><td>BWR</td></tr>
      <tr><td>G</td><td>H</td><td>1</td><td>extra</td></tr>
    </table><table><tr><td>second</td></tr></table></body></html>"""
    rows = table_rows(page)
    assert rows[0] == ["Name", "Type", "MW"]
    assert rows[1] == ["Alpha & Co", "PWR", "900"]
    assert rows[2] == ["Beta", "BWR", None]
    assert rows[3] == ["G", "H", "1"] and len(rows) == 4
    assert table_rows("<p>no table</p>") == []


def test_stream_restart_adds_nothing(spark, tmp_path):
    out = str(tmp_path / "capture")
    ck = str(tmp_path / "ck")
    data = sf_dir("sf0.1")
    messages.capture_stream(spark, data, out, 300, ck, file_glob="tweet_stream.parquet")
    first = messages.read_capture(spark, out).toPandas()
    messages.capture_stream(spark, data, out, 300, ck, file_glob="tweet_stream.parquet")
    second = messages.read_capture(spark, out).toPandas()
    assert len(first) == 300 and first.id.is_unique
    assert sorted(first.id) == sorted(second.id)
    batch = messages.stream_sanitize_all(spark, data).toPandas().set_index("id")
    assert set(first.id) <= set(batch.index)
    columns = ["created_at", "user_name", "location", "text"]
    assert first.set_index("id")[columns].equals(batch.loc[first.id, columns])


def test_every_account_has_a_spectral_cluster(spark):
    found = follows.spectral_clusters(spark, sf_dir("sf0.001")).toPandas()
    nodes = follows._graph(spark, sf_dir("sf0.001"))[0]
    assert found.user_id.is_unique and len(found) == nodes.count()


def test_stream_capture_keeps_odd_values_and_stops_when_full(spark, tmp_path):
    # Made-up messages with empty, padded, missing and broken-up places.
    places = ["", "  padded ", None, 'a "b"', "two\nlines", "\\N"]
    for i in range(12):
        user = {"id": i, "name": "n", "screen_name": "s", "location": places[i % 6]}
        payload = json.dumps({"id": i, "created_at": "", "text": "riverrun", "lang": "en", "user": user})
        rows = spark.createDataFrame([(i, None, payload)], SCHEMAS["tweet_stream"])
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    out = str(tmp_path / "out")
    messages.capture_stream(spark, str(tmp_path / "in"), out, 7)
    kept = messages.read_capture(spark, out).collect()
    assert len({r.id for r in kept}) == 7
    assert all(r.location == places[r.id % 6] and r.created_at == "" for r in kept)


def test_stream_capture_reads_a_table_of_several_files(spark, tmp_path):
    payloads = [json.dumps({"id": i, "text": "riverrun", "lang": "en"}) for i in range(9)]  # made-up messages
    rows = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)], SCHEMAS["tweet_stream"])
    rows.repartition(3).write.parquet(str(tmp_path / "tweet_stream.parquet"))
    kept = messages.stream_keyword_capture(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
    assert sorted(r.id for r in kept) == list(range(9))


def test_shortest_path_is_a_path_of_g(spark):
    d = sf_dir(MID)
    path = follows.shortest_path(spark, d).orderBy("step").toPandas()
    g = {(r.src, r.dst) for r in follows.follower_graph_induce(spark, d).collect()}
    nodes = [r.user_id for r in follows.latest_follow_lists(spark, d).select("user_id").collect()]
    source = min(u for u in nodes if not (7000000001 <= u <= 7000000025))
    if len(path):
        assert path.from_id.iloc[0] == source and path.to_id.iloc[-1] == 7000000025
        assert list(path.step) == list(range(1, len(path) + 1))
        assert (path.distance == len(path)).all()
        for a, b, c in zip(path.from_id, path.to_id, path.from_id.iloc[1:].tolist() + [None]):
            assert (a, b) in g
            assert c is None or c == b


def test_modularity_value_matches_communities(spark):
    d = sf_dir("sf0.001")
    comm = {r.user_id: (r.community, r.modularity) for r in follows.modularity_communities(spark, d).collect()}
    edges = [(r.src, r.dst) for r in follows.follower_graph_induce(spark, d).collect()]
    m2 = len(edges)
    if m2 == 0:
        return
    deg = {}
    for a, _ in edges:
        deg[a] = deg.get(a, 0) + 1
    inside = sum(1 for a, b in edges if comm[a][0] == comm[b][0])
    tot = {}
    for v, (c, _) in comm.items():
        tot[c] = tot.get(c, 0) + deg.get(v, 0)
    q = inside / m2 - sum((t / m2) ** 2 for t in tot.values())
    assert next(iter(comm.values()))[1] == pytest.approx(q, abs=1e-9)
    assert q > 0


def test_windows_do_not_depend_on_chunks(spark):
    rows = [("a", hour, float(hour)) for hour in range(0, 2400, 3)] + [(None, hour, -float(hour)) for hour in range(60)]
    series = (spark.createDataFrame(rows, "zone string, hour int, mw double")
              .selectExpr("zone", "timestamp_seconds(1577836800 + hour * 3600) AS ts", "mw"))
    got = {(r["zone"], r["target"]): r["inputs"] for r in load.lag_windows(series, length=25, chunk=10).collect()}
    want = {}
    for zone in ("a", None):
        values = [mw for z, _, mw in rows if z == zone]
        want |= {(zone, values[i]): values[i - 25:i] for i in range(25, len(values))}
    assert got == want


def test_windows_carry_columns_of_their_target(spark):
    series = spark.range(40).selectExpr("'a' AS zone", "timestamp_seconds(id * 3600) AS ts", "double(id) AS mw", "string(id) AS name")
    got = load.lag_windows(series, length=5, chunk=10, keep=("name",)).select("target", "name").collect()
    assert sorted((r["target"], float(r["name"])) for r in got) == [(float(i), float(i)) for i in range(5, 40)]

"""Files that must bring every value back, on texts made up to break them."""

from collections import Counter

from spindle.plans import bikes, follows, posts
from spindle.sources.files import csv_scan_inferred, csv_sink, read_lines, write_lines
from spindle.sources.tables import SCHEMAS

TEXTS = [None, "", " ", " a  b ", "a,b;c", 'say "hi"', '"', "\\", "a\\", '\\"', "line\nbreak", "\r\n", "\r", "\t\ttab", "%", "%0A", "%-", "%25", "é 日本 🎈",
         "null", "NULL", "\\N", "\\\\N", "\\N\n", "#x", "'", "a\u2028b", "-", "x" * 5000]


def test_posts_survive_every_format(spark, tmp_path):
    rows = [(2**62 + i, text or "", other, text) for i, text in enumerate(TEXTS) for other in (None, text)] * 2
    posts.export_posts(spark.createDataFrame(rows, SCHEMAS["tweets"]).repartition(3), str(tmp_path))
    got = {}
    for format_, *row in posts.load_posts(spark, str(tmp_path)).collect():
        got.setdefault(format_, Counter())[tuple(row)] += 1
    assert len(got) == 5
    for found in got.values():
        assert found == Counter(rows)


def test_lines_keep_types(spark, tmp_path):
    df = spark.sql("select 1L as a, cast('2024-02-29' as date) as b, true as c, cast(null as double) as d")
    write_lines(df, str(tmp_path / "x"))
    assert read_lines(spark, str(tmp_path / "x"), df.schema).collect() == df.collect()


def test_inferred_csv(spark, tmp_path):
    csv_sink(spark.sql("select 7 as n, 1.5D as x, 'word' as s"), str(tmp_path / "x"))
    found = csv_scan_inferred(spark, str(tmp_path / "x"))
    assert dict(found.dtypes) == {"n": "int", "x": "double", "s": "string"} and tuple(found.first()) == (7, 1.5, "word")


def test_edges_do_not_depend_on_direction(spark, tmp_path):
    trips = [("A & B", " A"), (" A", "A & B"), ("tab\there", "tab\there"), ("Z", "A & B")]
    for name, rows in (("there", trips), ("back", [(b, a) for a, b in trips])):
        write_lines(spark.createDataFrame(rows, bikes.EDGE_SCHEMA), str(tmp_path / name))
    there, back = (sorted(bikes.read_edge_list(spark, str(tmp_path / name)).collect()) for name in ("there", "back"))
    assert there == back == [(" A", "A & B", 2), ("A & B", "Z", 1), ("tab\there", "tab\there", 1)]
    assert tuple(bikes.network_size(bikes.read_edge_list(spark, str(tmp_path / "there"))).first()) == (4, 3)


def test_widest_reach(spark, tmp_path):
    lists = {1: [10, 11, 1], 2: [10], 3: [11, 12], 4: [11], 5: [13], 6: None, 7: [], 8: [10, None, 10], 13: [13]}
    rows = [(user, f"u{user}", None, friends) for user, friends in lists.items()]
    spark.createDataFrame(rows, "user_id long, screen_name string, crawled_at timestamp_ntz, friends_id array<long>").write.parquet(
        str(tmp_path / "follow_lists.parquet"))
    got = [tuple(r) for r in follows.widest_reach_accounts(spark, str(tmp_path)).orderBy("rank").collect()]
    assert got == [(1, 10, 3, 3, 3), (2, 11, 3, 2, 5), (3, 13, 1, 1, 6)]

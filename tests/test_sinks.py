"""Write steps of the jobs: each output folder reads back to the job's rows."""

import os

from pyspark.sql import functions as F

from spindle.plans import follows, games, movies, posts, scanners
from spindle.sources.tables import read_table
from tests.support import sf_dir


def test_text_csv_json_and_partitioned_sinks(spark, tmp_path):
    d = sf_dir("sf0.01")
    top = movies.write_top_rated_movies(spark, d, str(tmp_path / "top"), genre="Comedy", min_reviews=30)
    lines = spark.read.text(str(tmp_path / "top")).collect()
    assert len(lines) == top.count() and len(lines) > 0
    counts = posts.write_hashtag_mention_counts(spark, d, str(tmp_path / "tags"))
    # Tokens may hold line breaks; the writer quotes them, so read multi-line records.
    back = spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / "tags"))
    assert back.count() == counts.count()
    users = posts.write_top_hashtag_users(spark, d, str(tmp_path / "users"), min_count=10)
    folders = [p for p in os.listdir(tmp_path / "users" / "users_by_hashtag") if p.startswith("hashtag=")]
    assert len(folders) == users.select("hashtag").distinct().count()
    docs = follows.write_current_documents(spark, d, str(tmp_path / "docs"))
    assert spark.read.json(str(tmp_path / "docs")).count() == docs.count()
    sets = scanners.write_frequent_port_itemsets(spark, d, str(tmp_path / "sets"))
    assert spark.read.json(str(tmp_path / "sets")).count() == sets.count()
    pairs = games.write_training_pairs(spark, sf_dir("sf0.001"), str(tmp_path / "pairs"))
    assert spark.read.option("header", True).csv(str(tmp_path / "pairs")).count() == pairs.count()


def test_rating_upsert_folder_replay(spark, tmp_path):
    raw = read_table(spark, sf_dir("sf0.001"), "movie_ratings")
    first, second = raw.where(F.col("rating_id") % 2 == 0), raw.where(F.col("rating_id") % 2 == 1)
    table = str(tmp_path / "current")
    movies.merge_rating_batch(spark, table, first, 1)
    movies.merge_rating_batch(spark, table, second, 2)
    out = movies.merge_rating_batch(spark, table, second, 3)
    got = sorted(spark.read.parquet(out).collect())
    want = sorted(movies.latest_user_ratings(spark, sf_dir("sf0.001")).collect())
    assert got == want

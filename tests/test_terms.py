"""Terms of texts are counted within a text's row."""

from spindle.plans.posts import term_frequencies


def test_terms_are_counted_without_gathering_them(spark):
    texts = spark.createDataFrame([(1, "Red red blue a RED blue"), (2, "a !"), (3, ""), (4, "one")], "tweet_id long, text string")
    found = term_frequencies(texts)
    assert sorted(map(tuple, found.collect())) == [(1, "blue", 2), (1, "red", 3), (4, "one", 1)]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_each_text_is_searched_once(spark):
    texts = spark.createDataFrame([(1, "two two one"), (2, None), (3, "?"), (None, "one")], "tweet_id long, text string").repartition(2)
    found = term_frequencies(texts)
    assert {tuple(r) for r in found.collect()} == {(1, "one", 1), (1, "two", 2), (None, "one", 1)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1

"""The corpus pipeline's stages on small rows made up for these tests, with repeated and missing ids."""

import random

import pytest

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(900)]
    texts = [" ".join(draw.choices(words, k=draw.randint(50, 3000))) for _ in range(60)]
    rows = [(None if i % 5 == 0 else i // 3, t, "en", f"s{i % 2}") for i, t in enumerate(texts)]
    rows += [(7, texts[0], "en", "s0")] * 3 + [(None, texts[1], "en", "s1")] * 3 + [(1, "123", "en", "s0"), (None, None, "en", "s0")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_only_rows_without_a_language_go(spark, docs):
    assert kept(pipeline.with_known_language(spark, docs, "")) == [x for x in kept(docs) if x[1] not in (None, "123")]


@pytest.mark.parametrize("stage", [pipeline.without_copies, pipeline.without_near_copies])
def test_one_row_of_each_text_stays(spark, docs, stage):
    docs = docs.where("length(text) > 3")
    left = [text for _, text in kept(stage(spark, docs, ""))]
    assert len(left) == 60 and set(left) == {text for _, text in kept(docs)}


def test_mixing_keeps_every_row(spark, docs):
    mixed = pipeline.in_mixed_order(spark, docs, "")
    assert kept(mixed) == kept(docs)
    assert sorted(r[pipeline.POSITION] for r in mixed.collect()) == list(range(docs.count()))


def test_sequences_follow_the_weights(spark, monkeypatch):
    monkeypatch.setattr("spindle.llm.packing.STRETCH", 20)
    docs = spark.createDataFrame([(i, "word " * (200 + i), f"s{i % 2}") for i in range(200)], "doc_id long, text string, source string")
    for weights, least, most in (({"s0": 9.0, "s1": 1.0}, 0.8, 1), ({"s0": 1.0, "s1": 9.0}, 0, 0.2)):
        rows = pipeline.packed(spark, pipeline.in_mixed_order(spark, docs, "", weights), "").collect()
        assert sorted(r["doc_id"] for r in rows if r["start"] == 0) == list(range(200))
        early = [r["doc_id"] % 2 == 0 for r in rows if r["sequence_id"] < 8]
        assert least <= sum(early) / len(early) <= most


def test_packing_keeps_rows_with_repeated_and_missing_ids(spark, docs):
    mixed = pipeline.in_mixed_order(spark, docs, "")
    rows = pipeline.packed(spark, mixed, "").collect()
    assert sorted(str(r["doc_id"]) for r in rows if r["start"] == 0) == sorted(str(r["doc_id"]) for r in docs.collect())
    assert sum(r["doc_tokens"] for r in rows if r["start"] == 0) == sum(r["length"] for r in rows)


def test_documents_without_labels_survive(spark, docs, tmp_path):
    """Columns may carry names that the stages use themselves."""
    plain = docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "1 as position", "2 as row_number", "3 as block")
    plain.write.parquet(str(tmp_path / "documents.parquet"))
    told = pipeline.with_known_language(spark, plain, "")
    assert kept(told) == [x for x in kept(docs) if x[1] not in (None, "123")]
    assert {r["lang_pred"] for r in told.collect()} == {"und"}
    for _, stage in pipeline.STAGES[1:-1]:
        told = stage(spark, told, "")
        assert {(r["position"], r["row_number"], r["block"]) for r in told.collect()} == {(1, 2, 3)}
    assert told.count() == 60
    assert {r["lang_pred"] for r in pipeline.run(spark, str(tmp_path)).collect()} == {"und"}


def test_languages_can_be_chosen(spark):
    rows = [(i, "the house and the tree" if i % 2 else "das haus und der baum", "en" if i % 2 else "de", "s") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    found = pipeline.with_known_language(spark, docs.withColumn("source", docs.lang_pred), "", {"de"}).collect()
    assert {r["doc_id"] for r in found} == set(range(0, 40, 2)) and {r["lang_pred"] for r in found} == {"de"}


def test_no_documents(spark, docs):
    left = docs.where("false")
    for _, stage in pipeline.STAGES:
        left = stage(spark, left, "")
        assert left.count() == 0

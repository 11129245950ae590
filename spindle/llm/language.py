"""Language identification: known words first, shorter and shorter letter groups for the rest."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spindle.llm.common import cut
from spindle.sources.tables import read_table

UNKNOWN = "und"
#: Labelled texts that the model learns from, about this many per language, chosen by a hash of their key.
TEXTS_PER_LANGUAGE = 1500
#: Most frequent words of each language that the model keeps.
WORDS_PER_LANGUAGE = 30_000
LONGEST_GROUP = 4
#: Unseen words whose scores a worker remembers.
REMEMBERED = 300_000
LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    return LETTERS.findall((text or "").lower())


def letter_groups(word: str, size: int) -> list[str]:
    padded = f"<{word}>"
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def log_frequencies(counts: dict[str, Counter[str]], languages: list[str]) -> dict[str, np.ndarray]:
    """For each entry its log frequency in every language, with half a count added to each."""
    entries = sorted(set().union(*counts.values()))
    table = np.array([[counts[lang][e] for lang in languages] for e in entries], dtype=np.float64).reshape(-1, len(languages))
    return dict(zip(entries, np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(entries)))))


class LanguageModel:
    """Log frequencies of words and of letter groups per language; its size is bounded by ``WORDS_PER_LANGUAGE``."""

    def __init__(self, words: dict[str, Counter[str]]):
        self.languages = sorted(words)
        self.words = log_frequencies(words, self.languages) if words else {}
        self.groups: list[dict[str, int]] = []  # longest first: the groups' rows in group_scores
        scores = [np.zeros((1, len(self.languages)))]
        for size in range(LONGEST_GROUP, 0, -1) if words else ():
            counts: dict[str, Counter[str]] = {lang: Counter() for lang in self.languages}
            for lang in self.languages:
                for word, n in words[lang].items():
                    for g in letter_groups(word, size):
                        counts[lang][g] += n
            found = log_frequencies(counts, self.languages)
            first = sum(map(len, scores))
            self.groups.append({g: first + i for i, g in enumerate(found)})
            scores.append(np.array(list(found.values())).reshape(-1, len(self.languages)))
        self.group_scores = np.concatenate(scores)

    def known_groups(self, word: str) -> list[int]:
        """Rows of the word's letter groups, of the greatest length of which one is known; row 0 holds zeros."""
        for i, rows in enumerate(self.groups):
            if known := [rows[g] for g in letter_groups(word, LONGEST_GROUP - i) if g in rows]:
                return known
        return [0]

    def unseen_scores(self, words: list[str]) -> np.ndarray:
        """Each unseen word's mean over its known letter groups."""
        known = [self.known_groups(w) for w in words]
        sizes = np.array([len(k) for k in known])
        flat = self.group_scores[[i for k in known for i in k]]
        return np.add.reduceat(flat, np.cumsum(sizes) - sizes) / sizes[:, None]

    @cached_property
    def scorer(self) -> Scorer:
        """One for each worker, so that words met in one task are known in the next."""
        return Scorer(self)


class Scorer:
    """Predicts texts with a model and remembers the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.scores = np.zeros((len(model.words) + REMEMBERED, len(model.languages)))
        self.scores[:len(model.words)] = np.array(list(model.words.values())).reshape(len(model.words), len(model.languages))
        self.forget()

    def forget(self) -> None:
        self.row = {w: i for i, w in enumerate(self.model.words)}

    def rows(self, words: list[str]) -> list[int]:
        found = list(map(self.row.get, words))
        if None in found:
            new = list({w for w, i in zip(words, found) if i is None})
            if len(self.row) + len(new) > len(self.scores):
                self.forget()
                new = list({w for w in words if w not in self.row})
            first = len(self.row)
            self.scores[first:first + len(new)] = self.model.unseen_scores(new)
            self.row.update(zip(new, range(first, first + len(new))))
            found = list(map(self.row.get, words))
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        words = words_of(text)
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.model.languages))
        for at in range(0, len(words), REMEMBERED):
            total += self.scores[self.rows(words[at:at + REMEMBERED])].sum(axis=0)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from about ``TEXTS_PER_LANGUAGE`` labelled rows of each language; rows without a text or label are not used."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("_id"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    counts = {row["_lang"]: row["count"] for row in rows.groupBy("_lang").count().collect()}
    if not counts:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, TEXTS_PER_LANGUAGE / n))])
    chosen = rows.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share[F.col("_lang")] * 1_000_000)

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter((lang, w) for lang, text in zip(batch["_lang"], batch["_text"]) for w in words_of(text))
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "word", "n"])

    words = cut(chosen.select("_lang", "_text").mapInPandas(count_words, "lang string, word string, n long")
                .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    model: dict[str, Counter[str]] = {}
    for language in counts:
        top = words.where(F.col("lang") == language).orderBy(F.desc("n"), "word").limit(WORDS_PER_LANGUAGE)
        model[language] = Counter({row["word"]: row["n"] for row in top.collect()})
    return LanguageModel(model)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key, lang_pred, score`` for every row, judged by its whole text.

    ``score`` is the language's share of the likelihood. A null text, a text
    without letters, and every text under a model that learned nothing give
    ``und`` with score 0. Letters that the model has never seen count equally for
    every language. Rows that repeat a key all appear; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = shared.value.scorer
        for batch in batches:
            found = [scorer.predict(t) for t in batch["_text"]]
            yield pd.DataFrame({key: batch["_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).mapInPandas(
        predict, f"`{key}` {docs.schema[key].dataType.simpleString()}, lang_pred string, score double")


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "lang_pred",
                  languages: set[str] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text has letters, with all their columns and the predicted language as ``out``.

    A column of that name is replaced. A model that learned nothing calls every
    language ``und``. With ``languages`` only rows in one of them stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(out)
    at = docs.columns.index(text)

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer
        for batch in batches:
            texts = batch.column(at).to_pylist()
            found = [scorer.predict(t)[0] for t in texts]
            stays = [f in languages if languages is not None else f != UNKNOWN or any(map(str.isalpha, t or ""))
                     for f, t in zip(found, texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, out]).filter(
                pa.array(stays, pa.bool_()))

    return docs.mapInArrow(told, StructType([*docs.schema.fields, StructField(out, StringType())]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of them, by a checksum of the id, is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

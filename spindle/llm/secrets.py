"""Secrets in texts: fixed patterns, and formats learned from what the patterns find."""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.automata import Automaton
from spindle.llm.common import cut
from spindle.sources.tables import read_table

#: Kind: (pattern, group whose length counts, least length).
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
#: Same matches as the pattern above, without stopping at every short run.
LONG_HEX = re.compile(r"[0-9a-f]{16,}")
LEARNED = "learned"
#: What a learned format is tried on: whole runs of the characters that credentials use.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])")
#: Distinct credentials of each kind that a format is learned from, chosen by hash; another fifth as many set its threshold.
EXAMPLES = 400

Span = tuple[str, int, int]


def pattern_spans(text: str) -> dict[str, list[re.Match[str]]]:
    """Matches of every kind that are long enough, leftmost first and without overlap within a kind."""
    found = {}
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "assign" and ":" not in text and "=" not in text:
            matches = ()
        else:
            matches = (LONG_HEX if kind == "hex" else pattern).finditer(text)
        found[kind] = [m for m in matches if m.end(group) - m.start(group) >= least]
    return found


class Formats:
    """One automaton per kind of credential, with the likelihood that its own held-back examples reach."""

    def __init__(self, examples: dict[str, list[str]]):
        self.models: list[tuple[Automaton, float]] = []
        for kind in sorted(examples):
            values = examples[kind]
            held_back = values[::6]
            learned = [v for i, v in enumerate(values) if i % 6] or values
            model = Automaton(learned)
            scores = sorted(s for v in held_back if (s := model.likelihood(v)) > float("-inf"))
            if scores:
                self.models.append((model, scores[len(scores) // 20]))

    def accept(self, candidate: str) -> bool:
        return any(model.likelihood(candidate) >= least for model, least in self.models)


def learn_formats(docs: DataFrame, text: str) -> Formats:
    """Learn from at most ``1.2 * EXAMPLES`` distinct credentials of each kind that the patterns find in all texts."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(kind, m.group(PATTERNS[kind][1])) for t in batch["_text"] if t
                                for kind, matches in pattern_spans(t).items() for m in matches], columns=["kind", "value"])

    found = cut(docs.select(F.col(text).alias("_text")).mapInPandas(find, "kind string, value string").distinct())
    return Formats({kind: [row["value"] for row in found.where(F.col("kind") == kind)
                           .orderBy(F.xxhash64("value"), "value").limit(EXAMPLES * 6 // 5).collect()] for kind in PATTERNS})


def overlap_test(spans: list[Span]) -> Callable[[int, int], bool]:
    """A function that tells whether a stretch of text overlaps any of the spans, by binary search."""
    ordered = sorted((a, b) for _, a, b in spans)
    starts, reach = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect.bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return overlaps


def joined(spans: list[Span]) -> str:
    order = [*PATTERNS, LEARNED]
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order.index(s[0]), s[2])))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find credentials in whole texts, by pattern and by learned format.

    From the credentials that the patterns find, a probabilistic automaton is
    inferred for each kind: states of their prefix tree merge where their counts
    agree. Every other run of credential characters is scored by all automata
    and reported as ``learned`` if it is as likely as known credentials.

    Returns ``key, n_assign, n_access, n_hex, base_sha256, spans``, one row per
    input row. Spans are ``kind:start:end`` in code points, the end exclusive,
    ordered by start; ``base_sha256`` hashes those of the patterns. A null text
    counts as empty. Rows that repeat a key all appear. Other columns are not read.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(docs, text))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, content in batch.itertuples(index=False):
                content = content or ""
                matches = pattern_spans(content)
                base = [(kind, m.start(), m.end()) for kind, found in matches.items() for m in found]
                known = overlap_test(base)
                more = [(LEARNED, m.start(), m.end()) for m in CANDIDATE.finditer(content)
                        if not known(m.start(), m.end()) and formats.value.accept(m.group())]
                rows.append((doc, *[len(matches[k]) for k in PATTERNS],
                             hashlib.sha256(joined(base).encode()).hexdigest(), joined(base + more)))
            yield pd.DataFrame(rows, columns=[key, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).mapInPandas(
        scan, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_assign long, n_access long, n_hex long, "
              "base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))

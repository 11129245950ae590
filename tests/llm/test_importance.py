"""Drawing documents that resemble a target, on texts made up for these tests, against a plain version."""

import hashlib
import math
import random
import re
import zlib

from spindle.llm.importance import BUCKETS, importance_sample

SCHEMA = "doc_id long, text string, rank int, _words string, weight string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % BUCKETS
                        for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def drawn_by_hand(docs, target, percent, longest, min_words, seed):
    found = [features(text, longest) for _, text in docs]
    source, wanted = [0] * BUCKETS, [0] * BUCKETS
    for counts, texts in ((source, [f for _, f in found]), (wanted, [features(t, longest)[1] for t in target])):
        for bucket in (b for text in texts for b in text):
            counts[bucket] += 1
    s, t = sum(source), sum(wanted)
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + BUCKETS) / ((source[b] + 1) * (t + BUCKETS)))) for b in range(BUCKETS)]
    rows = []
    for (key, _), (words, buckets) in zip(docs, found):
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows.append([key, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    fit = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for place, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = place
    return {tuple(r[:5]) for r in rows}


def made_up_texts():
    draw = random.Random(3)
    words = ["Alpha", "beta-9", "Ünder", "ß", "x", "42", "z_z", "naïve text", "日本"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 50))) for _ in range(150)]
    return texts + [texts[0], None, "", "...", "\x00a\x00", " ".join(draw.choices(words, k=50_000))]


def test_importance_sample(spark):
    texts = made_up_texts()
    docs = [*enumerate(texts), (None, texts[5])]
    target = ["Alpha alpha beta", None, "日本 42", "unseen words"]
    frame = spark.createDataFrame([(key, text, 1, "", "") for key, text in docs], SCHEMA).repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for options in (dict(percent=10, longest=1, min_words=20, seed=2024), dict(percent=100, longest=3, min_words=0, seed=1)):
        got = {tuple(r) for r in importance_sample(frame, wanted, **options).collect()}
        assert got == drawn_by_hand(docs, target, **options)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance_sample(none, none).count() == 0
    one = spark.createDataFrame([(7, "only words " * 20, 0, "", "")], SCHEMA)
    row = importance_sample(one, none, percent=100).first()
    assert (row["doc_id"], row["n_features"], row["rank"]) == (7, 40, 1)

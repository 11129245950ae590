"""Corpus operators on small rows made up for these tests, against brute-force versions."""

import hashlib
import os
import random
import zlib
from itertools import islice

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spindle.llm import (exact_dedup, language, licenses, mixing, packing, revisits, secrets, sharding, simhash,
                         vector_dedup)
from spindle.llm.common import ascii_lower
from spindle.llm.components import connected_components

# Extra columns carry names that the operators might use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, _id string, _text int, _group int, shard int, component long"


def random_texts() -> list:
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "é") for b in ("ra", "tu", "SE", "n")]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    texts += texts[:12] + [t.upper() for t in texts[:3]] + [texts[0]] * 40
    return texts + [None, None, "", " ", "\n\t", "ein", "ein wort", "İ ẞ K", " ".join(draw.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def texts():
    return random_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4 * (i % 3)}", None, "x", 1, 2, 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text):
    return (text or "").encode().lower()


def smallest_reachable(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def check_exact(docs, texts, **options):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(folded(t), []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs, **options).collect()}
    assert got == want


def test_exact_duplicates(docs, texts, no_docs):
    check_exact(docs, texts)
    hashes = {r["doc_id"]: r["digest"] for r in exact_dedup.exact_duplicates(docs).collect()}
    assert hashes == {i: hashlib.sha256(folded(t)).hexdigest() for i, t in enumerate(texts)}
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_texts_with_one_digest_stay_apart(docs, texts):
    check_exact(docs, texts, digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))


def test_only_ascii_letters_are_lowered(spark):
    assert spark.range(1).select(ascii_lower(F.lit("ÀBZİß"))).first()[0] == "Àbzİß"


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (7, 6)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def slow_print(text):
    words = folded(text).split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, texts, no_docs):
    prints = [slow_print(t) for t in texts]
    want = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in range(len(texts))}
    assert simhash.simhash_duplicates(no_docs).count() == 0


def test_prints_up_to_two_bits_apart_are_linked(spark):
    draw = random.Random(1)
    base = [draw.getrandbits(64) for _ in range(20)] + [0, 2 ** 64 - 1]
    prints = sorted({p ^ sum(1 << b for b in draw.sample(range(64), k)) for p in base for k in (0, 1, 2, 2, 3)})
    signed = [(i, p - 2 ** 64 if p >> 63 else p) for i, p in enumerate(prints)]
    got = {(r["a"], r["b"]) for r in simhash.near_prints(spark.createDataFrame(signed, "_node long, _print long")).collect()}
    assert got == {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints)) if (prints[a] ^ prints[b]).bit_count() <= 2}


def test_vector_groups_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    spread = np.repeat([0.02, 0.12, 0.25], [20, 12, 8])  # tight, loose and barely linked groups
    vectors = np.concatenate([c + s * draw.standard_normal((n, 16)) for c, s, n in zip(centres, spread, [70, *[4] * 39])])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16),
                                                               (903, [None] * 16), (904, []), (905, vectors[0].tolist()[:8])]
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.9
    want = smallest_reachable(range(len(vectors)), lambda a, b: linked[a, b])
    got = {r["vec_id"]: r for r in vector_dedup.vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    found = sum(got[i]["n_links"] for i in range(len(vectors)))
    assert 0.95 * (linked.sum() - len(vectors)) <= found <= linked.sum() - len(vectors)
    assert np.mean([got[i]["component_id"] == want[i] for i in range(len(vectors))]) > 0.95
    assert all((got[i]["n_links"], got[i]["kept"]) == (0, True) for i in range(900, 906))
    assert vector_dedup.vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_languages_of_held_out_texts(spark, docs, no_docs):
    draw = random.Random(2)
    parts = {"aa": ["sol", "mar", "ío"], "bb": ["kra", "zuk", "ych"]}
    rows = [(i, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(20)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(table.where("doc_id < 60"))
    found = language.identify_languages(table.where("doc_id >= 60"), model).join(table, "doc_id")
    assert found.where("lang_pred = lang").count() == 140
    odd = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    texts = random_texts()
    assert all((odd[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in t or "")) for i, t in enumerate(texts))
    assert language.identify_languages(no_docs, language.learn_languages(no_docs)).count() == 0


def test_mixed_order_keeps_shares(docs, no_docs):
    rows = mixing.mix_sources(docs, {"s0": 2.0, "s1": 1.0, None: 1.0}).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(docs.count()))
    assert len({r["doc_id"] for r in rows}) == len(rows)
    assert mixing.mix_sources(no_docs).count() == 0


@pytest.mark.parametrize("weights", [{"a": 0.5, "b": 0.3, "c": 0.1999, "d": 0.0001},
                                     {"a": 0.5} | {f"s{i}": 0.5 / 9 for i in range(9)},
                                     {"a": 0.5} | {f"s{i}": 0.5 / 4999 for i in range(4999)}])
def test_no_source_is_a_block_off_its_share(weights):
    length = 100_000
    order = [s for s, _ in islice(mixing.fair_order(dict.fromkeys(weights, length), weights), length)]
    for source in list(weights)[:12]:
        done = np.cumsum([s == source for s in order])
        assert np.abs(done - np.arange(1, length + 1) * weights[source]).max() < 1


def test_every_block_has_one_place():
    counts = {"a": 1, "b": 700, "c": 40, "d": 0}
    order = list(mixing.fair_order(counts, {"a": 5.0, "b": 1.0, "c": 1.0, "d": 1.0}))
    assert sorted(order) == [(s, i) for s, n in counts.items() for i in range(n)]


def test_packing_round_trip(docs, texts, no_docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = os.path.join(folder, packing.RANKS_FILE)
    pieces, sequences = {}, {}
    for r in packing.pack(docs, ranks).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= packing.SEQUENCE_TOKENS
    tokens = sum(r["length"] for rows in sequences.values() for r in rows)
    assert len(sequences) <= tokens / packing.SEQUENCE_TOKENS * 1.05 + 2
    assert packing.pack(no_docs, ranks).count() == 0


@pytest.mark.parametrize("text", ["a  b", "a   b", " a", "a ", "a \n b\n  c", "it's <|endoftext|> 12 ab", "a<|endoftext|><|endoftext|>  b", "<|endoftext|", "  x   y", "", " "])
def test_remembered_parts_give_the_same_ids(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = packing.encoder(os.path.join(folder, packing.RANKS_FILE))(text)
    assert np.frombuffer(ids, dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_shards_are_even_and_keep_copies_together(docs, texts, no_docs):
    rows = sharding.balanced_shards(docs, shards=5).collect()
    slots = {}
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        slots.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert sum(shard[i] != shard[60 + i] for i in range(1, 12)) <= 2  # rows 60 to 71 repeat rows 0 to 11
    assert sharding.balanced_shards(no_docs).count() == 0


def test_full_shards_bring_pairs_together(spark):
    pairs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.floor(F.col("id") / 2)).alias("text"))
    shards, sizes = {}, [0] * 8
    for r in sharding.balanced_shards(pairs, shards=8).collect():
        shards.setdefault(r["doc_id"] // 2, set()).add(r["shard"])
        sizes[r["shard"]] += 1
    assert sizes == [50] * 8
    assert sum(len(s) > 1 for s in shards.values()) < 8


def test_secrets(spark, no_docs):
    # Credentials made up for this test.
    draw = random.Random(4)
    keys = ["AKIA" + "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)) for _ in range(60)]
    texts = [f"é key {k} end" for k in keys] + [
        "PassWord = 'abcdefghijkl' and secret=token:ABCDEFGHIJKLMN", "0123456789abcdef0 0123456789abcde", "paſſword=abcdefghijklm",
        None, "", "mail server under /usr/local/share/documents/x"]
    got = {r["doc_id"]: r for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0]["spans"] == "access:6:26" and got[0]["n_access"] == 1
    assert got[60]["spans"].startswith("assign:0:24") and got[60]["n_assign"] == 1
    assert got[61]["spans"] == "hex:0:17"
    assert [got[i]["spans"] for i in (62, 63, 64, 65)] == [""] * 4
    assert got[0]["base_sha256"] == hashlib.sha256(b"access:6:26").hexdigest()
    assert secrets.find_secrets(no_docs).count() == 0


def test_a_learned_format_accepts_its_like():
    draw = random.Random(6)
    keys = ["zx-" + "".join(draw.choices("0123456789", k=20)) for _ in range(300)]
    formats = secrets.Formats({"key": keys[:250]})
    assert sum(map(formats.accept, keys[250:])) >= 40
    assert not any(map(formats.accept, ["zx-ordinary-words-here", "20240101-report-final"]))


def test_licenses(spark, no_docs):
    plain = ["The weather is fine today and the road is dry.", "A license to drive is under review.", None, "", "Released in May."]
    texts = ["Intro\nReleased under the MIT License.\nend", "LICENSED under the Apache License, version 2.0", *plain,
             "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Intro.\nReleased under the MIT License.\nend"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {
        (0, 0, "MIT"), (1, 0, "Apache-2.0"), (7, 0, "CC-BY-NC"), (8, 0, "CC-BY"), (9, 1, "MIT")}
    assert licenses.find_licenses(no_docs).count() == 0


def test_revisits(spark):
    # Captures made up for this test: (id, kind, url, second, headers, payload).
    rows = [(1, "response", "http://www.A.org/x/?b=2&a=1&utm_source=f#top", 10, {"ETag": '"1"', "Content-Type": "t", "Date": "old"}, "one"),
            (2, "revisit", "https://a.org/x?a=1&b=2", 20, {"etag": 'W/"1"', "date": "new", "content-type": "no"}, None),
            (3, "response", "https://a.org/x?a=1&b=2", 30, {"ETag": '"2"'}, "two"),
            (4, "revisit", "https://a.org/x?a=1&b=2", 30, {"ETag": '"1"'}, None),
            (5, "revisit", "https://a.org/x?a=1&b=2", 40, {"ETag": '"1"'}, None),
            (6, "revisit", "https://a.org/x?a=1&b=2", 41, None, None),
            (7, "revisit", "https://a.org/y", 50, {}, None), (8, "revisit", None, 50, {}, None)]
    table = spark.createDataFrame(rows, "record_id long, kind string, url string, s long, headers map<string,string>, payload string")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(table.withColumn("captured_at", F.timestamp_seconds("s"))).collect()}
    assert {i: (r["outcome"], r["response_id"], r["payload"]) for i, r in got.items()} == {
        1: ("full", 1, "one"), 2: ("resolved", 1, "one"), 3: ("full", 3, "two"), 4: ("resolved", 1, "one"),
        5: ("changed", 3, None), 6: ("resolved", 3, "two"), 7: ("missing", None, None), 8: ("missing", None, None)}
    assert got[2]["headers"] == {"etag": 'W/"1"', "date": "new", "content-type": "t"}

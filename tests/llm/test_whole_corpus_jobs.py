"""Repeated passages, dataset manifests and vector codes against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.llm import repeated_passages as passages
from civitas.llm.common import join_by_share
from civitas.llm.manifest import grow, place, root_of, row_hash, write_manifest
from civitas.llm.vector_codes import compress_vectors, nearest_entries


def brute_repeats(texts: list[bytes]) -> list[bytes]:
    """Per text, a flag for every byte that a repeated string of 400 bytes covers."""
    count = Counter(t[a : a + 400] for t in texts for a in range(len(t) - 399))
    out = []
    for t in texts:
        covered = bytearray(len(t))
        for a in range(len(t) - 399):
            if count[t[a : a + 400]] > 1:
                covered[a : a + 400] = b"\1" * 400
        out.append(bytes(covered))
    return out


def passage_texts() -> list[str | None]:
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["tree", "é", "house", "ran", "x", "blue", "seven", "Überall"]) + str(rng.randrange(90)) for _ in range(n))
    shared = prose(90)
    texts = [prose(40) + shared[: 380 + 9 * i] + prose(30) for i in range(12)]  # some share too little, some enough
    texts += [shared + prose(5) + shared, "ab" * 700, "a" * 401, "a" * 400, "b" * 400, "", None, texts[0], texts[0], "short"]
    return texts + [prose(9000) + shared + prose(9000)]


@pytest.mark.parametrize("group", [2000, 2])  # the second one cuts nearly every piece again
def test_repeated_passages_match_brute_force(spark, group):
    texts = passage_texts()
    docs = spark.createDataFrame([(t, 1, "k") for t in texts], "text string, n int, key string")
    got = {bytes(r.key): r for r in passages.without_repeats(docs, group).collect()}
    plain = [(t or "").encode() for t in texts]
    for text, covered in zip(plain, brute_repeats(plain), strict=True):
        row = got[hashlib.md5(text).digest()]
        assert row.n == plain.count(text) and row.n_bytes == len(text)
        assert sum(s.end - s.start for s in row.spans) == sum(covered)
        assert all(covered[s.start : s.end] == b"\1" * (s.end - s.start) for s in row.spans)
        assert bytes(row.kept) == bytes(b for b, c in zip(text, covered, strict=True) if not c)
    assert len(got) == len(set(plain))


def test_no_texts_no_passages(spark):
    assert passages.without_repeats(spark.createDataFrame([], "text string")).count() == 0


def test_named_places_depend_on_the_window_alone():
    rng = np.random.default_rng(2)
    inner = rng.integers(97, 100, 900, np.uint8)
    names = []
    for before in (0, 137):
        data = np.concatenate([rng.integers(97, 100, before, np.uint8), inner])
        named = {}
        for _, start, windows, left, gram in passages.named_runs(data, np.array([0, len(data)])):
            for s, w, to, g in zip(start, windows, left, gram, strict=True):
                named |= {int(s + i - before): (int(to - i), int(g)) for i in range(w)}
        names.append({k: v for k, v in named.items() if k >= 0})
    assert names[0] == names[1] and len(names[0]) == 501


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i : i + 2])) for i in range(0, len(last), 2)])
    return levels


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13, 37])
def test_places_in_the_log_follow_from_sizes(n):
    levels = levels_of([sha(str(i)) for i in range(n)])
    log = grow(levels[0], len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        assert [log[i] for i in place(level, np.arange(len(nodes)), n, len(levels) - 1)] == nodes


@pytest.mark.parametrize("bits", [1, 3, 12])
def test_manifest_proves_rows_and_exposes_changes(spark, bits):
    rows = [(i, "ab"[i % 7 > 4] if i % 11 else None, f"t{i % 30}") for i in range(60)] + [(None, "b", None), (3, "a", "t3"), (3, "a", "t3")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "id int, lang string, text string, tree int")
    docs = docs.withColumn("leaf", row_hash(F.col("id"), F.col("text")))
    proved = write_manifest(docs, "lang", "id", bits).withColumn("again", root_of(F.col("leaf"), F.col("path")))
    got = proved.withColumn("changed", root_of(F.sha2("leaf", 256), F.col("path"))).collect()
    field = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
    trees = {}
    for i, lang, text in rows:
        trees.setdefault(lang, []).append((-1 if i is None else i, sha(field(i) + field(text))))
    subroots = {lang: levels_of([leaf for _, leaf in sorted(trees[lang])])[-1][0] for lang in (None, "a", "b")}
    root = levels_of(list(subroots.values()))[-1][0]
    assert len(got) == len(rows) and {r.tree for r in got} == {7}
    for r in got:
        assert r.subroot == subroots[r.lang] and r.root == root == r.again != r.changed
    assert write_manifest(docs.limit(0), "lang", "id", bits).count() == 0


def test_nearest_entries_match_all_distances():
    rng = np.random.default_rng(4)
    parts = np.unique(rng.integers(-3, 4, (9000, 5)), axis=0)
    entries = rng.integers(-3, 4, (20, 5))
    entries[7] = entries[2]  # a tie, which goes to the first
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    number, distance = nearest_entries(parts, entries)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_vector_codes_match_plain_clustering(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 32)).astype(np.float32)
    vectors[200:] = vectors[:100]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [1.0, None] * 16, 1, "x"), (902, [float("nan")] * 32, 1, "x"), (903, [float("inf")] * 32, 1, "x")]
    schema = "vec_id long, embedding array<float>, label int, code string"
    codes, codebooks = compress_vectors(spark.createDataFrame(rows + odd, schema))
    cut = np.floor(256 * vectors.astype(float)).astype(int).reshape(300, 16, 2)
    expected = cut[:64].transpose(1, 0, 2).copy()
    for turn in range(3):
        distances = ((cut[:, :, None] - expected) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for part, entry in np.ndindex(16, 64) if turn < 2 else ():
            if (nearest[:, part] == entry).any():
                expected[part, entry] = cut[nearest[:, part] == entry, part].sum(axis=0) // (nearest[:, part] == entry).sum()
    assert (codebooks == expected).all()
    got = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    errors = distances.min(axis=2).sum(axis=1)
    assert got == {i: (bytes(nearest[i].astype(np.uint8)).hex(), errors[i]) for i in range(300)}


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert compress_vectors(spark.createDataFrame([], schema))[0].count() == 0
    # Vectors of unequal length, an empty one and one far out of range.
    rows = [(1, [0.5] * 16, 1), (2, [], 1), (3, [1.0] * 20, None), (3, [1.0] * 20, None), (4, [3e38] * 3, 1)]
    codes, codebooks = compress_vectors(spark.createDataFrame(rows, schema))
    assert codebooks.shape == (16, 5, 2)
    assert codes.count() == 5 and codes.where("error < 0").count() == 0


def test_frequent_keys_join_like_all_others(spark):
    rows = spark.createDataFrame([("a", i) for i in range(2000)] + [(f"k{i}", i) for i in range(1500)] + [(None, 0)], "k string, v int")
    about = rows.groupBy("k").agg(F.count("*").alias("n"), F.sum("v").alias("s"))
    got = join_by_share(rows, about, "k")
    assert got.columns == ["k", "v", "s"] and got.count() == 3500
    assert got.where("k = 'a' and s <> 1999000 or k <> 'a' and s <> v").count() == 0

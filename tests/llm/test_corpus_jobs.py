"""Jobs that compare documents or vectors with each other, against brute force on small made rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa

import corpus_pipeline
from civitas.llm import near_texts, near_vectors
from civitas.llm.components import connected_components
from civitas.llm.mixing import plan_mix, source_targets, take_mix


def groups(nodes, links):
    """Smallest node reachable from each node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)] + [(200, 200)]
    links += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: c for n, c in groups(linked, [x for x in links if x[0] != x[1]]).items()}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def check_near(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.doc_id: r for r in near_texts.near_text_groups(docs).collect()}
    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2) if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    assert {i: r.component_id for i, r in got.items()} == groups(range(len(texts)), links)
    assert all(got[i].n_shingles == len(s) for i, s in enumerate(sets))


def test_near_texts_match_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghijklmnop") * rng.randrange(1, 3)
    texts = [None, "", " \n ", "one", "ONE", "one two", "One\ttwo", "É a", "é a", "a b c d e", "a b c d e f"]
    for size in (6, 9, 14, 30, 80, 300):
        for _ in range(6):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for _ in range(5):
                copy = list(base)
                for _ in range(rng.randrange(1 + size // 25)):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy[rng.randrange(2) : size - rng.randrange(2)]))
    check_near(spark, texts)


def test_large_group_of_near_copies_on_both_paths(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for k in range(150):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(120)] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(copy))
    texts += texts[:5] + [" ".join(base[:60] + [f"y{k}-{i}" for i in range(80)]) for k in range(20)]
    monkeypatch.setattr(near_texts, "BLOCK", 40)
    check_near(spark, texts)
    monkeypatch.setattr(near_texts, "LONG_LIST", 1000)
    check_near(spark, texts)


def test_runs_of_a_single_text_are_no_keys(spark):
    texts = [" ".join(f"{k}-{i}" for i in range(300)) for k in range(12)]
    texts += [texts[0] + " end", None, "", texts[1]]  # texts 0 and 1 are the ones with company
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    repeated = near_texts.marks_of(near_texts.count_runs(docs).where("n > 1"), "run")
    several = {near_texts._set_id(tokens) for i, tokens in near_texts.text_sets(pa.array(texts)) if i in (0, 1, 12)}
    for boundary in (5, 1000):  # runs, then pairs of runs
        keys = near_texts.join_keys(docs, np.zeros(0, np.uint64), boundary, repeated)
        assert {r.set_id for r in keys.select("set_id").distinct().collect()} == several


def test_sets_move_once_to_where_they_are_compared(spark):
    docs = spark.createDataFrame([("a b c d e f",)], "text string")
    members = spark.createDataFrame([(1, 2, 1), (2, 2, 1)], "set_id long, n long, group long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = near_texts.compare_groups(docs, members)._jdf.queryExecution()
        plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(query, "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\btokens#", plan)) == 1


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    near = np.repeat(base, 8, axis=0) + rng.normal(size=(480, 16)) * rng.choice([0.02, 0.1, 0.2], 480)[:, None]
    vectors = [v.tolist() for v in [*near, *base, *base[:20], *(3 * base[:5])]]
    labels = [int(i % 2) for i in rng.integers(0, 2, len(vectors))]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [], vectors[0], vectors[0][:8]]
    labels += [0, 0, 0, 0, 0, None, labels[0]]
    rows = [(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    got = {r.vec_id: r for r in near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in rows[:-7]]
    links = [(i, j) for (i, v, a), (j, w, b) in itertools.combinations(usable, 2) if a == b and v @ w >= 0.98]
    found = sum(r.n_links for r in got.values())
    assert 0.99 * 2 * len(links) <= found <= 2 * len(links)
    low = groups(range(len(rows)), links)
    assert np.mean([got[i].component_id == low[i] for i in low]) > 0.98
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows) - 7, len(rows)))


def test_vectors_that_cannot_be_compared(spark):
    rows = [(1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, 0.0], None)]
    got = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]


def test_targets_stop_at_twice_the_source(spark):
    sizes = [("a", 10), ("b", 1000), (None, 500), ("c", 0), ("d", 300)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(sizes, "source string, size long")).collect()}
    weight, size = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, dict(sizes)
    full: set = set()
    while True:
        left = 1.5 * 1810 - sum(2 * size[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in size if o not in full) for s in size if s not in full}
        over = {s for s, t in share.items() if t > 2 * size[s]}
        if not over:
            break
        full |= over
    for s in size:
        assert abs(got[s] - (2 * size[s] if s in full else share[s])) < 1e-6


def test_mix_meets_targets_within_one_document(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice(["a", "a", "a", "b", None])) for i in range(3000)]
    rows += [(4000, None, "a"), (4001, "", "b"), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("size", "copies")
    plan = plan_mix(docs).collect()
    assert sum(r["rows"] for r in plan) == len(rows) and all(r.copies in (0, 1, 2) for r in plan)
    for source in ("a", "b", None):
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.copies * r["size"] * r["rows"] for r in own) - own[0].target) <= 80
    assert sorted(map(str, plan_mix(docs.repartition(5)).collect())) == sorted(map(str, plan))
    taken = take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies * r["rows"] for r in plan)
    assert plan_mix(docs.limit(0)).count() == 0


def test_stages_tell_rows_apart_without_ids(spark, tmp_path):
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    a, b, c, d, e, question = (text(60) for _ in range(6))
    rows = [(1, a), (1, a), (1, b), (None, c), (None, c), (None, d), (3, d), (1, e + " " + question), (None, e + " x " + question)]
    rows += [(None, None), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    order = lambda found: sorted(map(tuple, found), key=repr)
    kept = corpus_pipeline.one_of_near_copies(spark, docs, str(tmp_path))
    clean = [(1, a), (1, b), (None, c), (3, d), (None, None), (None, None), (7, "")]
    assert order(kept.collect()) == order([*clean, rows[7]])
    assert order(corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()) == order(rows[:7] + rows[9:])


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    parts = {"aa": ["ba", "lo", "mi", "ta", "ru"], "bb": ["sch", "ung", "er", "ein", "ko"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randrange(2, 5))) for _ in range(n))
    question = text("aa", 20)
    rows = [(i, text("aa" if i % 2 else "bb", 80), "aa" if i % 2 else "bb", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, rows[0][1], "bb", "s0", 1), (101, rows[1][1] + " " + question, "aa", "s1", 1), (102, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in final.collect()} <= set(range(60)) and final.count() > 30

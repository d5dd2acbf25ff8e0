"""Texts that share at least 80% of their runs of five words, found without comparing all pairs.

The join is exact.  Runs of words are ordered once for the whole corpus, rare ones first.  Two sets as similar as wanted
then share some of the first runs of each, so only these lead to candidates:

* a small set lists every pair of its first runs, and meets the sets that list the same pair;
* a large set has too many pairs, so it scans the inverted lists of its first runs, and candidates are the sets
  met in at least three lists.

The boundary between small and large is the size at which both cost the same.  Candidates form groups, and sets of one
group are compared in blocks, so that a group of thousands of near copies makes no row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import in_small_batches, read_corpus, saved, thrifty
from civitas.llm.components import connected_components
from civitas.llm.word_hashes import batch_words, mix, shingle_hashes

RUN = 5
#: Sets are linked from this share, in percent, of their union on.
SIMILARITY = 80
#: Lists that two large sets must meet in.
SHARED = 3
#: Sets of a longer list all become one group, whose members are then compared in blocks.
LONG_LIST = 64
#: Runs in more sets than this are ordered last by their frequency; at most so many, the most frequent ones.
FREQUENT, MAX_FREQUENT = 16, 500_000
#: Runs are ordered by hash, so only the lowest share of hashes comes early enough for their frequency to matter.
COUNTED = 0.3
COUNTED_BELOW = np.uint64(int(COUNTED * 2**64))
BLOCK = 512
#: Size bands of a large group for each factor of e: the sizes in one differ by an eighth at most.
BANDS = 8
#: Bits that tell the workers which runs or sets are worth sending on.
MARKS = 1 << 26

# Words are separated by white space and compared without case; only A to Z have one here.
_LOWER = np.array([0 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_LOWER[0] = 1  # a null character is part of a word


def text_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct run hashes of every text in a column."""
    for words in batch_words(column, _LOWER):
        hashes, first = shingle_hashes(words, RUN)
        bounds = first.tolist()
        for i in range(len(bounds) - 1):
            yield words.first_row + i, np.unique(hashes[bounds[i] : bounds[i + 1]])


def _set_id(tokens: np.ndarray) -> int:
    """One number for a whole set."""
    if not len(tokens):
        return 0
    return int(mix(mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and ``set_id`` of every text's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(tokens), _set_id(tokens)) for _, tokens in text_sets(batch.column("text"))]
            n, ids = np.array(sets, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(ids)], ["doc_id", "n", "set_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(thrifty(describe), f"doc_id {kind}, n long, set_id long")


def count_runs(docs: DataFrame) -> DataFrame:
    """``run`` and ``n``: in how many texts each run with a low hash occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, size = [], 0
        for batch in batches:
            for _, tokens in text_sets(batch.column("text")):
                low.append(tokens[: np.searchsorted(tokens, COUNTED_BELOW)])
                size += len(low[-1])
                if size > 1_000_000:
                    runs, n = np.unique(np.concatenate(low), return_counts=True)
                    yield _batch("run n", runs.view(np.int64), n)
                    low, size = [], 0
        if low:
            runs, n = np.unique(np.concatenate(low), return_counts=True)
            yield _batch("run n", runs.view(np.int64), n)

    return docs.select("text").mapInArrow(thrifty(count), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def marks_of(rows: DataFrame, column: str) -> bytes:
    """A bitmap of fixed size with a bit for each value of a long column: values without their bit don't occur."""
    bit = F.pmod(column, F.lit(MARKS)) + 1  # buckets and their bits are told from numbers above 0
    parts = rows.groupBy(F.bitmap_bucket_number(bit).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
    marks = bytearray(MARKS // 8)
    for k, part in parts.toLocalIterator():
        marks[(k - 1) * len(part) : k * len(part)] = part
    return bytes(marks)


def _prefix(n: int, shared: int) -> int:
    """First runs of a set of ``n`` among which it shares ``shared`` with every set similar enough."""
    return n - -(-SIMILARITY * n // 100) + shared


def small_set_boundary(list_length: float) -> int:
    """Largest set for which pairs of its first runs cost no more than scanning lists of the given mean length."""
    n = 5
    while _prefix(n + 1, 2) * (_prefix(n + 1, 2) - 1) / 2 <= _prefix(n + 1, SHARED) * list_length:
        n += 1
    return n


def join_keys(docs: DataFrame, frequent: np.ndarray, boundary: int, repeated: bytes) -> DataFrame:
    """``key``, ``n`` and ``set_id``: the runs, or pairs of runs, by which each set looks for others.

    ``frequent`` holds runs in ascending order of frequency.  Small sets look for sets up to the size that can be
    similar to them, so those list pairs as well.  Most runs occur in one text only and lead nowhere; ``repeated`` has
    the marks of all counted runs that occur in several, and others are left out.
    """
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order.astype(np.uint64), repeated))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks, marks = shared.value
        marks = np.frombuffer(marks, np.uint8)
        done: set[int] = set()
        for batch in batches:
            out, about, size = [], [], 0
            for _, tokens in text_sets(batch.column("text")):
                n, set_id = len(tokens), _set_id(tokens)
                if n < 2 or set_id in done:  # copies are one set; a single run is only similar to itself
                    continue
                done.add(set_id)
                place = tokens >> np.uint64(1)
                if len(known):
                    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                    place = np.where(known[at] == tokens, ranks[at] | np.uint64(1 << 63), place)
                first = tokens[np.argsort(place)[: _prefix(n, SHARED)]]
                bit = first % np.uint64(MARKS)
                elsewhere = (marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)) & 1 > 0) | (first >= COUNTED_BELOW)
                own = []
                if n > boundary:
                    own.append(first[elsewhere])
                if SIMILARITY * n <= 100 * boundary:
                    head = first[: _prefix(n, 2)][elsewhere[: _prefix(n, 2)]]
                    a, b = np.triu_indices(len(head), 1)
                    own.append(mix(np.minimum(head[a], head[b]) * np.uint64(3) + mix(np.maximum(head[a], head[b]))))
                own = np.concatenate(own)
                out.append(own)
                about.append((len(own), n, set_id, n <= boundary))
                size += len(own)
                if size > 500_000:
                    yield _key_batch(out, about)
                    out, about, size = [], [], 0
            if out:
                yield _key_batch(out, about)

    return docs.select("text").mapInArrow(thrifty(keys), "key long, n long, set_id long")


def _key_batch(keys: list[np.ndarray], about: list[tuple]) -> pa.RecordBatch:
    length, n, ids, _ = np.array(about, np.int64).T
    return _batch("key n set_id", np.concatenate(keys).view(np.int64), np.repeat(n, length), np.repeat(ids, length))


def candidate_links(keys: DataFrame, boundary: int) -> DataFrame:
    """Links ``a``, ``b`` that put sets into one group if they can be similar."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        in_long = False  # whether the list that goes on in the next batch is known to be long
        for batch in batches:
            rows = np.concatenate((rest, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
            old = rest.shape[1]
            fresh = np.ones(rows.shape[1], bool)
            fresh[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[2, 1:] != rows[2, :-1])
            fresh[:old] = True
            key, n, ids = rows = rows[:, fresh]
            total = len(key)
            long = np.zeros(total, bool)
            long[LONG_LIST:] = key[LONG_LIST:] == key[:-LONG_LIST] if total > LONG_LIST else False
            for back in range(1, min(LONG_LIST, total - 1) + 1):
                same = key[back:] == key[:-back]
                if not same.any():
                    break
                new = np.arange(back, total) >= old
                near = 100 * n[:-back] >= SIMILARITY * n[back:]  # lists are ordered by size
                i = np.flatnonzero(same & new & near & ~long[back:])
                if len(i):
                    weight = np.where(n[i] <= boundary, SHARED, 1)
                    yield _batch("a b weight", ids[i], ids[i + back], weight)
            if long.any():
                # Neighbours in a long list hold together; its first rows are linked when it turns out to be long.
                chain = long.copy()
                begins = np.flatnonzero(long & ~np.concatenate(([False], long[:-1] & (key[1:] == key[:-1]))))
                for b in begins.tolist():
                    if not (in_long and b >= old and old and key[b] == key[old - 1]):
                        chain[b - LONG_LIST + 1 : b] = True
                j = np.flatnonzero(chain)
                j = j[(j > 0) & (100 * n[j - 1] >= SIMILARITY * n[j]) & (key[j - 1] == key[j])]
                yield _batch("a b weight", ids[j - 1], ids[j], np.full(len(j), SHARED))
            last = np.flatnonzero(key[-LONG_LIST:] == key[-1]) + max(0, total - LONG_LIST) if total else []
            in_long = bool(total and (long[-1] or (in_long and old and key[old - 1] == key[-1])))
            rest = rows[:, last]

    ordered = keys.repartition("key").sortWithinPartitions("key", "n", "set_id")
    links = ordered.mapInArrow(thrifty(scan), "a long, b long, weight long")
    met = links.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("weight").alias("weight"))
    return met.where(F.col("weight") >= SHARED).select("a", "b")


def linked_within(sets: list[np.ndarray], split: int) -> np.ndarray:
    """Smallest number of a set that each set is linked with, in a block or between its first and second part.

    ``split`` is the size of the first part; if it is all sets, the block is compared with itself.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(count), sizes)
    common = np.bincount(column) > 1
    place = np.cumsum(common) - 1
    keep = common[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((count, count), np.float32)
    width = 4096
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((count, width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    shared = shared.astype(np.int64)
    linked = 100 * shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared)
    if split < count:
        linked[:split, :split] = linked[split:, split:] = False
    a, b = np.nonzero(linked)
    return smallest_linked(count, a, b)


def smallest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each number's component under links given in both directions."""
    root = np.arange(count)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def in_blocks(members: DataFrame) -> DataFrame:
    """Add ``block``: 0 in a group of up to ``BLOCK`` sets; larger ones are cut by size, and by hash within a size.

    Only counts are gathered by group, so no task has to order the sets of a large one.
    """
    members = members.withColumn("band", F.floor(F.log("n") * BANDS))
    counts = members.groupBy("group", "band").agg(F.count("*").alias("sets"))
    large = counts.groupBy("group").agg(F.sum("sets").alias("all")).where(F.col("all") > BLOCK).select("group")
    cut = counts.join(large, "group").select("group", "band", F.ceil(F.col("sets") / BLOCK).alias("parts"))
    part = F.col("band") * (1 << 32) + F.pmod(F.xxhash64("set_id"), "parts")
    return members.join(cut, ["group", "band"], "left").select("set_id", "n", "group", F.coalesce(part, F.lit(0)).alias("block"))


def compare_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar sets of each group.

    ``members`` has ``set_id``, ``n`` and ``group``.  Groups are cut into blocks of sets of about one size; only blocks
    whose sizes allow it are compared.
    """
    members = saved(in_blocks(members), "group-members")
    blocks = members.groupBy("group", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = blocks.select("group", F.col("block").alias("j"), F.col("low").alias("from"))
    pairs = (
        blocks.withColumnRenamed("block", "i")
        .join(other, "group")
        .where((F.col("i") == F.col("j")) | ((F.col("i") < F.col("j")) & (100 * F.col("high") >= SIMILARITY * F.col("from"))))
        .select("group", "i", "j")
    )
    places = pairs.select("group", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"), "i", "j")
    # Where each set is compared is settled before the sets themselves, which are large, come in.
    places = members.select("set_id", "group", "block").join(places, ["group", "block"])

    shared = docs.sparkSession.sparkContext.broadcast(marks_of(members, "set_id"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            out: dict[int, bytes] = {}
            for _, tokens in text_sets(batch.column("text")):
                set_id = _set_id(tokens)
                if set_id not in done and shared.value[(set_id % MARKS) >> 3] >> (set_id & 7) & 1:
                    out[set_id] = tokens.tobytes()
            done.update(out)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.int64()), pa.array(out.values(), pa.binary())], ["set_id", "tokens"])

    sets = docs.select("text").mapInArrow(thrifty(sets_of), "set_id long, tokens binary").dropDuplicates(["set_id"])
    sets = sets.join(places, "set_id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("set_id", "ascending")])
        block, ids = table["block"].to_numpy(), table["set_id"].to_numpy()
        sets = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
        root = linked_within(sets, int((block == block[0]).sum()))
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    return sets.groupBy("group", "i", "j").applyInArrow(compare, "a long, b long")


def near_text_groups(docs: DataFrame) -> DataFrame:
    """Groups of similar texts among ``docs`` (``doc_id`` of any type with an order, ``text``), one row per input row.

    Returns ``doc_id``, ``n_shingles``, the number of distinct runs of five words, and ``component_id``, the smallest
    id that can be reached by links, the row's own included.  A text with fewer words is one run; null texts and texts
    without words have none and stay alone.  Equal texts are linked.
    """
    docs = in_small_batches(docs)
    sets = saved(describe_sets(docs), "text-sets")
    counts = saved(count_runs(docs).where("n > 1"), "run-counts")
    scanned = counts.where(F.col("n") <= FREQUENT).agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 1.0
    most = counts.where(F.col("n") > FREQUENT).orderBy(F.col("n").desc(), "run").limit(MAX_FREQUENT)
    frequent = most.select("run", "n").toArrow()
    frequent = frequent["run"].to_numpy()[::-1].astype(np.int64).view(np.uint64)
    boundary = small_set_boundary(scanned)
    candidates = connected_components(candidate_links(join_keys(docs, frequent, boundary, marks_of(counts, "run")), boundary))
    one_each = sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    one_each = saved(one_each, "distinct-sets")
    members = one_each.join(candidates.select(F.col("node").alias("set_id"), F.col("component").alias("group")), "set_id")
    linked = saved(connected_components(compare_groups(docs, members)), "linked-sets")
    smallest = (
        one_each.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    )
    lowest = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = smallest.join(lowest, "component").select("set_id", "component_id")
    return sets.join(classes, (sets.set_id == classes.set_id) & (sets.n > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_text_groups(read_corpus(spark, data_dir, "documents"))

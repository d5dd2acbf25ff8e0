"""Removing passages that occur more than once anywhere in a corpus, found by induced suffix sorting.

Every window of 400 bytes names the 64 bytes within it whose hash is smallest.  Windows that are equal name the same, so
only suffixes around equally named places have to be sorted together.  Texts are cut into pieces there; equal pieces are
counted and become one, and the rest is sorted from its last bytes to its first: the order of the suffixes one byte further
right, carried along with the lengths of their common prefixes, induces the order here.  Spark deals the pieces out by name
and keeps on disk what memory doesn't hold.  Names with very many different pieces are cut again into shorter ones, until
each sort is small.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import in_small_batches, join_by_share, read_corpus, saved
from civitas.session import new_run_path

#: Bytes of a passage, and of the part of it that names it.
WINDOW, GRAM = 400, 64
#: Most windows in a piece, at first and each time that pieces of a frequent name are cut again.
WIDTHS = (WINDOW - GRAM + 1, 48, 7, 1)
#: Different pieces of a name that are sorted together.
GROUP = 2000
#: Bytes whose windows are named at a time, and bytes of pieces sorted at a time.
CHUNK, SORTED = 1 << 19, 1 << 22
#: Odd multipliers that mix hashes.
MIX, LAST_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

PIECE = "gram long, digest binary, owner binary, shift long, key binary, place long, windows int, left int, n long"
_PIECE_ARROW = pa.schema(
    [("gram", pa.int64()), ("digest", pa.binary()), ("owner", pa.binary()), ("shift", pa.int64()), ("key", pa.binary()),
     ("place", pa.int64()), ("windows", pa.int32()), ("left", pa.int32()), ("n", pa.int64())]
)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 64 bytes from each place on, put together from halves."""
    h = (data.astype(np.uint64) + np.uint64(1)) * LAST_MIX
    step = 1
    while step < GRAM:
        h = h[:-step] * MIX + h[step:]
        h ^= h >> np.uint64(32)
        step *= 2
    return h * LAST_MIX


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    forward = np.minimum.accumulate(padded.reshape(blocks, width), axis=1).ravel()
    backward = np.minimum.accumulate(padded.reshape(blocks, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def named_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of successive windows that name the same place: ``text``, ``start``, ``windows``, ``left`` and ``gram``.

    ``data`` holds texts one after the other, cut at ``offsets``; no window crosses a cut.  The place lies ``left`` bytes
    after the first window's start.
    """
    for low in range(offsets[0], offsets[-1] - WINDOW + 1, CHUNK):
        part = data[low : low + CHUNK + WINDOW - 1]
        hashes = gram_hashes(part)
        # Places fit into the lower bits, so that the first of equal hashes is the least.
        ordered = (hashes & ~np.uint64((1 << 24) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        named = (sliding_least(ordered, WIDTHS[0]) & np.uint64((1 << 24) - 1)).astype(np.int64)
        start = low + np.arange(len(named))
        text = np.searchsorted(offsets, start, "right") - 1
        named[start + WINDOW > offsets[text + 1]] = -1
        begins = np.flatnonzero(np.diff(named, prepend=-2) | np.diff(text, prepend=-1))
        windows = np.diff(begins, append=len(named))
        inside = named[begins] >= 0
        begins, windows = begins[inside], windows[inside]
        place = named[begins]
        yield text[begins], start[begins], windows, place - begins, hashes[place].view(np.int64)


def _digest(piece: memoryview, left: int) -> bytes:
    return hashlib.blake2b(piece, digest_size=16, salt=left.to_bytes(2, "little")).digest()


def cut_texts(texts: DataFrame) -> DataFrame:
    """The pieces of ``texts`` (``key``, ``text``, ``n``), each with the windows of one run and what they cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, keys, copies = batch.column("text"), batch.column("key"), batch.column("n").to_numpy()
            offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
            if not len(column) or offsets[-1] == offsets[0]:
                continue
            data = np.frombuffer(column.buffers()[2], np.uint8)
            view = memoryview(data)
            for text, start, windows, left, gram in named_runs(data, offsets):
                spans = zip(start.tolist(), (start + windows + WINDOW - 1).tolist(), left.tolist(), strict=True)
                digests = pa.array([_digest(view[a:b], to) for a, b, to in spans], pa.binary())
                key, place = keys.take(pa.array(text)), pa.array(start - offsets[text])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), digests, key, place, key, place, pa.array(windows.astype(np.int32)),
                     pa.array(left.astype(np.int32)), pa.array(copies[text])], schema=_PIECE_ARROW)

    return texts.select("key", "text", "n").mapInArrow(cut, PIECE)


def cut_again(pieces: DataFrame, width: int) -> DataFrame:
    """Pieces (``digest``, ``key``, ``place``, ``left``, ``windows``, ``text``) in parts of at most ``width`` windows.

    Parts are named by all that their windows have in common, and owned by the piece that they come from.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                # Windows are counted by how far left of the named place they start, so that equal ones fall into equal parts.
                far, near = row["left"], row["left"] - row["windows"] + 1
                for part in range(near // width, far // width + 1):
                    first, last = min(far, part * width + width - 1), max(near, part * width)
                    at, count, to = row["left"] - first, first - last + 1, row["left"]
                    common = row["text"][to - part * width : to - part * width - width + 1 + WINDOW]
                    name = hashlib.blake2b(common, digest_size=8, salt=part.to_bytes(2, "little")).digest()
                    digest = _digest(memoryview(row["text"])[at : at + count + WINDOW - 1], first)
                    rows.append((int.from_bytes(name, "little", signed=True), digest, row["digest"], at, row["key"],
                                 row["place"] + at, count, first, 1))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECE_ARROW, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, schema=_PIECE_ARROW)

    return pieces.mapInArrow(cut, PIECE)


def least_between(lengths: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``lengths[low + 1 : high + 1]`` for each pair, from minima over spans of powers of two."""
    level = np.frexp((high - low).astype(float))[1] - 1
    table = [lengths]
    for k in range(int(level.max(initial=0))):
        last = table[-1]
        table.append(np.minimum(last, np.concatenate([last[1 << k :], last[-1:].repeat(min(1 << k, len(last)))])))
    table = np.stack(table)
    return np.minimum(table[level, low + 1], table[level, high + 1 - (1 << level)])


def sort_suffixes(texts: list[bytes], lefts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which windows of some pieces occur in another of them: pieces x how far right of the leftmost start.

    Pieces are laid below each other with their named places in one column.  Going left column by column, the order of
    the suffixes is that of one column before, dealt out by the byte here, and neighbours have in common one byte more
    than the least of what lay between them.
    """
    place = int(lefts.max())
    # 0xFF is no byte of UTF-8 text, so nothing outside a piece equals anything inside another.
    table = np.full((len(texts), place + WINDOW), 0xFF, np.uint8)
    for row, text, left in zip(table, texts, lefts.tolist(), strict=True):
        row[place - left : place - left + len(text)] = np.frombuffer(text, np.uint8)
    columns = np.ascontiguousarray(table.T)
    order, common = np.arange(len(texts)), np.zeros(len(texts), np.int32)
    repeated = np.zeros((place + 1, len(texts)), bool)
    for at in range(len(columns) - 1, -1, -1):
        byte = columns[at][order]
        dealt = np.argsort(byte, kind="stable")
        same = np.flatnonzero(byte[dealt[1:]] == byte[dealt[:-1]]) + 1
        longer = np.zeros_like(common)
        if len(same):
            longer[same] = least_between(common, dealt[same - 1], dealt[same]) + 1
        order, common = order[dealt], longer
        if at <= place:
            long_enough = np.flatnonzero(common >= WINDOW)
            repeated[at, order[long_enough]] = repeated[at, order[long_enough - 1]] = True
    starts = np.arange(place + 1)[:, None] - (place - lefts)
    return (repeated & (starts >= 0) & (starts < windows)).T


def compare_pieces(pieces: DataFrame) -> DataFrame:
    """Runs of windows in ``pieces`` that another piece of the same name has too: ``digest``, ``begin``, ``end``."""

    def runs(rows: list[dict]) -> pa.RecordBatch:
        lefts = np.array([row["left"] for row in rows])
        found = sort_suffixes([row["text"] for row in rows], lefts, np.array([row["windows"] for row in rows]))
        edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        (piece, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        shift = lefts.max() - lefts[piece]
        digests = pa.array([rows[i]["digest"] for i in piece.tolist()], pa.binary())
        return pa.RecordBatch.from_arrays([digests, pa.array(begin - shift), pa.array(end - shift)], ["digest", "begin", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > SORTED and row["gram"] != rows[-1]["gram"]:
                    yield runs(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["text"])
        if rows:
            yield runs(rows)

    dealt = pieces.select("gram", "digest", "left", "windows", "text").repartition("gram").sortWithinPartitions("gram")
    return dealt.mapInArrow(compare, "digest binary, begin long, end long")


def with_text(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """``pieces`` with the ``text`` that their windows cover; the texts themselves stay in their buckets."""
    about = ["gram", "digest", "place", "windows", "left"]
    lists = pieces.groupBy("key").agg(F.collect_list(F.struct(*about)).alias("pieces"))
    rows = texts.join(lists.hint("shuffle_merge"), "key").select("key", F.explode("pieces").alias("p"), "text")
    covered = F.expr("substring(text, cast(p.place + 1 as int), p.windows + %d)" % (WINDOW - 1))
    return rows.select("key", "p.*", covered.alias("text"))


def repeated_windows(texts: DataFrame, pieces: DataFrame, level: int = 0, group: int = GROUP) -> DataFrame:
    """``owner`` and runs of windows, ``begin`` to ``end``, that occur more than once in ``pieces``."""
    pieces = saved(pieces, "passage-pieces")
    first = F.min(F.struct("key", "place", "windows", "left"))
    kinds = pieces.groupBy("gram", "digest").agg(F.sum("n").alias("n"), F.count("*").alias("rows"), first.alias("first"))
    kinds = saved(kinds.select("gram", "digest", "n", "rows", "first.*"), "passage-kinds")
    names = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").withColumn("n_", F.col("kinds"))
    several = saved(join_by_share(kinds.drop("n", "rows"), names, "gram", "n_"), "passage-kinds")
    found = compare_pieces(with_text(several.where(F.col("kinds") <= group), texts))
    many = several.where(F.col("kinds") > group)
    if not many.isEmpty():
        again = cut_again(with_text(many, texts), WIDTHS[level + 1])
        found = found.unionByName(repeated_windows(texts, again, level + 1, group).withColumnRenamed("owner", "digest"))
    whole = kinds.where("n > 1").select("digest", F.lit(0).cast("long").alias("begin"), F.col("windows").cast("long").alias("end"))
    runs = found.unionByName(whole).groupBy("digest").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))
    runs = saved(runs.join(kinds.select("digest", "rows"), "digest"), "passage-runs")
    marked = join_by_share(pieces.select("digest", "owner", "shift"), runs, "digest", "rows")
    return marked.select("owner", "shift", F.explode("runs").alias("run")).select(
        "owner", (F.col("shift") + F.col("run.begin")).alias("begin"), (F.col("shift") + F.col("run.end")).alias("end"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Every text once, with ``key``, its bytes and ``n``, how many rows have it, in buckets by key.

    Buckets let later joins by key leave the texts where they are.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.unhex(F.md5(text)).alias("key"), text.cast("binary").alias("text"))
    texts = texts.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("n"))
    name, path = f"corpus_texts_{uuid.uuid4().hex[:12]}", new_run_path(spark, "corpus", "texts")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts.write.bucketBy(buckets, "key").sortBy("key").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def without_repeats(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """Distinct texts of ``docs`` with the passages removed that occur elsewhere, in the same text or another.

    A byte goes if a string of 400 bytes that covers it starts at another place too.  Returns ``key`` (MD5 of the text), ``n``
    rows with it, ``n_bytes``, the removed ``spans`` in bytes, and what is ``kept``, which may begin or end within a
    character.  Null counts as empty; texts of fewer than 400 bytes stay whole.
    """
    texts = distinct_texts(in_small_batches(docs))
    found = repeated_windows(texts, cut_texts(texts), group=group)
    lists = found.groupBy("owner").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("runs"))
    rows = texts.join(lists.withColumnRenamed("owner", "key").hint("shuffle_merge"), "key", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                spans: list[dict] = []
                for run in row["runs"] or ():
                    end = run["end"] + WINDOW - 1
                    if spans and run["begin"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": run["begin"], "end": end})
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(row["text"])]
                kept = b"".join(row["text"][a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append({"key": row["key"], "n": row["n"], "n_bytes": len(row["text"]), "spans": spans, "kept": kept})
            yield pa.RecordBatch.from_pylist(out, schema=_KEPT_ARROW)

    return rows.select("key", "text", "n", "runs").mapInArrow(
        remove, "key binary, n long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


_KEPT_ARROW = pa.schema(
    [("key", pa.binary()), ("n", pa.int64()), ("n_bytes", pa.int64()),
     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]
)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages: sizes, number of cuts and a digest."""
    docs = read_corpus(spark, data_dir, "documents")
    removed = F.col("n_bytes") - F.octet_length("kept")
    about = without_repeats(docs).select("key", "n", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                                         F.sha2("kept", 256).alias("kept_sha256"))
    keyed = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    return join_by_share(keyed, saved(about, "passages"), "key").drop("key")

"""Finding benchmark questions and answers inside training documents.

Texts are compared as lower-case words.  Every window of 13 words of a benchmark item, or the whole item if it is
shorter, becomes a pattern of one Aho-Corasick automaton; each document is scanned once, and hits are mapped back
to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import in_small_batches, read_corpus, saved, thrifty

WINDOW = 13
#: Characters of benchmark text in one automaton, which takes some 230 times as many bytes in each Python worker; a larger
#: benchmark is scanned for in several passes.
BLOCK_BYTES = 1_000_000
#: Values of a character in the automaton.
BRANCHES = 64
#: A document is contaminated when at least this share of its words is hit: one in twenty.
HIT_SHARE = 20

# Upper case to lower case, digits, letters and all non-ASCII bytes kept, the rest to spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

HITS_SCHEMA = "n_words long, spans array<struct<first:long,last:long,start:long,end:long>>, items array<string>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass
class Windows:
    """All windows of some benchmark items in one automaton over the numbers of their words.

    Numbers are written in ``digits`` characters, as nodes with many branches are slow.  The first character is of a
    range of its own, so matches begin where words do.
    """

    numbers: dict[bytes, str]
    digits: int
    found: ahocorasick.Automaton

    @classmethod
    def build(cls, items: list[tuple[str, str | None]], window: int = WINDOW) -> Windows:
        """Each window leads to its number of words and the items that hold it."""
        split = [(item, _words(text)) for item, text in items]
        distinct = dict.fromkeys(word for _, words in split for word in words)
        digits = 1
        while BRANCHES**digits < len(distinct):
            digits += 1
        numbers = {
            word: chr(BRANCHES + i % BRANCHES) + "".join(chr(i // BRANCHES**d % BRANCHES) for d in range(1, digits))
            for i, word in enumerate(distinct)
        }
        found = ahocorasick.Automaton()
        for item, words in split:
            size = min(window, len(words))
            alone = (size, {item})  # shared by the windows that only this item has
            joined = "".join(numbers[word] for word in words)
            for i in range(0, (len(words) - size + 1) * digits if words else 0, digits):
                part = joined[i : i + size * digits]
                holders = found.get(part, alone)
                if holders is alone:
                    found.add_word(part, alone)
                elif len(holders) == 3:  # a set of this window alone
                    holders[1].add(item)
                elif item not in holders[1]:
                    found.add_word(part, (size, {*holders[1], item}, "shared"))
        if len(found):
            found.make_automaton()
        return cls(numbers, digits, found)

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """First and last word of every window in a text, by where they end, and the items that hold it."""
        other = chr(2 * BRANCHES) * self.digits
        for end, (size, holders, *_) in self.found.iter("".join(map(self.numbers.get, words, repeat(other)))):
            last = end // self.digits
            yield last - size + 1, last, holders


def _char_spans(text: str, merged: list[list[int]]) -> list[dict]:
    """Runs of hit words with the character offsets they have in the original text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.frombuffer(_WORD_BYTES, np.uint8)[raw] != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))  # characters before each byte
    starts, ends = chars[edges[::2]], chars[edges[1::2]]
    return [{"first": a, "last": b, "start": int(starts[a]), "end": int(ends[b])} for a, b in merged]


def scan_text(text: str | None, windows: Windows) -> tuple[int, list[dict], list[str]]:
    """Words of a text, its runs of hit words (last one included), and the items found in it."""
    words = _words(text)
    if not words or not len(windows.found):
        return len(words), [], []
    runs, items = [], set()
    for first, last, holders in windows.hits(words):
        items |= holders
        while runs and first <= runs[-1][1] + 1:
            first = min(first, runs.pop()[0])
        runs.append([first, last])
    return len(words), _char_spans(text, runs) if runs else [], sorted(items)


def _scan(docs: DataFrame, text: str, items: list[tuple[str, str | None]], window: int) -> DataFrame:
    """All columns of ``docs`` but the text, with what the scan found."""
    keep = [c for c in docs.columns if c != text]
    schema = docs.select(*keep).schema
    for field in docs.sparkSession.createDataFrame([], HITS_SCHEMA).schema:
        schema = schema.add(field)
    hits_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "start", "end")]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows.build(items, window)
        for batch in batches:
            found = [scan_text(value.as_py(), windows) for value in batch.column(text)]
            counts, spans, holders = zip(*found, strict=True) if found else ((), (), ())
            arrays = [pa.array(counts, pa.int64()), pa.array(spans, hits_type), pa.array(holders, pa.list_(pa.string()))]
            names = [*keep, "n_words", "spans", "items"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *arrays], names)

    return docs.mapInArrow(thrifty(scan), schema)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark's items in blocks of bounded size; the driver holds one at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        block.append((row[0] if row[0] is not None else "null", row[1]))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with the benchmark, one row per input row.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any window found), ``items`` (sorted ids, as text),
    ``spans`` (runs of hit words by number, last one included, and by character offset, end excluded) and
    ``contaminated`` (some word is hit, and at least one in twenty).

    A null or empty text has no words and is clean.  Benchmark items without words have no window; an item
    without id is reported as ``null``.  Repeated rows are judged each for itself.
    """
    docs = in_small_batches(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    blocks = [block for n, block in enumerate(_blocks(benchmark)) if n == 0 or block]
    if len(blocks) > 1:
        docs = saved(docs, "numbered-texts")  # every pass has to see the same row numbers
    passes = [_scan(docs, "text", block, window) for block in blocks]
    found = passes[0]
    if len(passes) > 1:
        for more in passes[1:]:
            found = found.unionByName(more)
        merged = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        found = merged
    # Runs of different passes may overlap: count each word from where the runs before it end.
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last"))
    hit = F.aggregate(
        "spans",
        state,
        lambda s, run: F.struct(
            (s["n"] + F.greatest(F.lit(0), run["last"] - F.greatest(run["first"] - 1, s["last"]))).alias("n"),
            F.greatest(s["last"], run["last"]).alias("last"),
        ),
    )["n"]
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "items", "spans").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its share of benchmark words and a digest of the items found in it."""
    found = find_benchmark_passages(
        read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )

"""Token ids of a corpus as wavelet-matrix shards.

Documents are tokenized in the order of their ids and cut into shards.  A shard stores its ids as bit planes with
rank directories, so one row of the shard table answers which token stands at a position, how often a token
occurs before it, and where its k-th occurrence is, without decoding the rest.  The table is plain Parquet: it can
lie in any store Spark knows, and its commit protocol keeps half-written shards of lost executors out.
"""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from civitas.llm.common import in_small_batches, read_corpus, saved, thrifty

END_ID = 2
#: A shard is closed by the document that brings it to this many tokens.
SHARD_TOKENS = 1 << 20
#: Words after which a worker starts to forget, and texts encoded at a time; both bound its memory.
CACHED_WORDS = 200_000
TEXTS = 1000
#: New words encoded as one text; the library slows down on long ones.
_LEARNED = 500
_RANK_BITS = 512
#: A space that no visible character follows: such texts are encoded whole.
_UNCUT = re.compile(r" (?:\s|\Z)")
#: Marks that often end a word, and letters in every version of Unicode: byte-level BPE cuts between such a letter and a mark.
_MARKS = string.punctuation
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_LETTER_SET = frozenset(_LETTERS)
_IS_MARK = np.isin(np.arange(256), list(_MARKS.encode()))
_IS_LETTER = np.isin(np.arange(1 << 11), list(map(ord, _LETTERS)))
#: More marks in a row stay with their word.
_END_MARKS = 8
#: Words whose cuts are plain: where letters, digits and marks meet, and around single line ends.  Apostrophes have rules of their own.
_SIGNS = re.escape(_MARKS.replace("'", ""))
_PLAIN = re.compile(rf"[{_LETTERS}0-9{_SIGNS}]+(?:\n[{_LETTERS}0-9{_SIGNS}]+)*\Z")
_RUNS = re.compile(rf" ?[{_LETTERS}]+| ?[0-9]+| ?[{_SIGNS}]+|\n")
#: How byte-level vocabularies write a space and a line end.
_WRITTEN = {" ": "\u0120", "\n": "\u010a"}
#: The character that stands for each byte there; tabs stay, as they part the runs of plain words.
_SHOWN = np.arange(256, dtype="<u2")
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SHOWN[_HIDDEN] = 0x100 + np.arange(len(_HIDDEN))
_SHOWN[ord("\t")] = ord("\t")

SHARD_SCHEMA = (
    "part int, seq int, doc_ids array<long>, lengths array<long>, n_tokens long, "
    "alphabet binary, zeros array<long>, planes binary, ranks binary"
)


class WaveletMatrix:
    """A sequence of token ids as bit planes, from the highest bit of the ids' position in the alphabet down.

    The alphabet begins with the most frequent token: so planes have long stretches of few ones, which compress well.
    """

    def __init__(self, n: int, alphabet: np.ndarray, zeros: np.ndarray, planes: np.ndarray, ranks: np.ndarray):
        self.n, self.alphabet, self.zeros, self.planes, self.ranks = n, alphabet, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        place = np.zeros(len(counts), np.uint32)
        place[alphabet] = np.arange(len(alphabet))
        rest = place.astype(np.uint16 if len(alphabet) <= 1 << 16 else np.uint32).take(ids)
        levels = max(1, int(len(alphabet) - 1).bit_length()) if len(alphabet) else 1
        width = -(-len(ids) // _RANK_BITS) * (_RANK_BITS // 8)
        planes = np.zeros((levels, width), np.uint8)
        zeros = np.zeros(levels, np.int64)
        for level in range(levels):
            bits = (rest >> rest.dtype.type(levels - 1 - level) & 1).astype(bool)
            packed = np.packbits(bits)
            planes[level, : len(packed)] = packed
            low = np.flatnonzero(~bits)  # places are several times faster than masks here
            zeros[level] = len(low)
            rest = np.concatenate((rest.take(low), rest.take(np.flatnonzero(bits))))
        per_block = np.bitwise_count(planes).reshape(levels, -1, _RANK_BITS // 8).sum(axis=2, dtype=np.uint32)
        return cls(len(ids), alphabet.astype(np.uint32), zeros, planes, cls._directory(per_block))

    @staticmethod
    def _directory(per_block: np.ndarray) -> np.ndarray:
        """Ones before each block of a plane, from the ones in each."""
        return np.concatenate((np.zeros((len(per_block), 1), np.uint32), np.cumsum(per_block, axis=1, dtype=np.uint32)), 1)

    def _ones(self, level: int, end: int) -> int:
        block, byte = end // _RANK_BITS, end // 8
        plane = self.planes[level]
        ones = int(self.ranks[level, block]) + int(np.bitwise_count(plane[block * (_RANK_BITS // 8) : byte]).sum())
        return ones + (int(plane[byte]) >> (8 - end % 8)).bit_count() if end % 8 else ones

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level, i // 8]) >> (7 - i % 8) & 1

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place = 0
        for level in range(len(self.zeros)):
            bit = self._bit(level, i)
            ones = self._ones(level, i)
            i = int(self.zeros[level]) + ones if bit else i - ones
            place = place << 1 | bit
        return int(self.alphabet[place])

    def _range(self, token: int, end: int) -> tuple[int, int, int]:
        """Place of a token in the alphabet, and where its occurrences before ``end`` lie below the last plane."""
        found = np.flatnonzero(self.alphabet == token)
        if not len(found):
            return -1, 0, 0
        place = int(found[0])
        start, levels = 0, len(self.zeros)
        for level in range(levels):
            a, b = self._ones(level, start), self._ones(level, end)
            if place >> (levels - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return place, start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``, or in all."""
        _, a, b = self._range(token, self.n if end is None else end)
        return b - a

    def select(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` of ``token``, from 0; -1 if there are fewer."""
        place, start, end = self._range(token, self.n)
        if place < 0 or not 0 <= k < end - start:
            return -1
        i = start + k
        for level in reversed(range(len(self.zeros))):
            one = place >> (len(self.zeros) - 1 - level) & 1
            wanted = i - int(self.zeros[level]) if one else i
            low, high = 0, self.n - 1
            while low < high:  # the position whose bit is number `wanted` of its kind
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            i = low
        return i

    def tokens(self) -> np.ndarray:
        """All ids, planes undone from the last to the first."""
        rest = np.zeros(self.n, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        for level in reversed(range(len(self.zeros))):
            bits = np.unpackbits(self.planes[level], count=self.n).view(bool)
            before = np.empty_like(rest)
            before[np.flatnonzero(~bits)] = rest[: self.zeros[level]]
            before[np.flatnonzero(bits)] = rest[self.zeros[level] :] | (1 << (len(self.zeros) - 1 - level))
            rest = before
        return self.alphabet.take(rest)

    def as_row(self) -> dict:
        return {
            "n_tokens": self.n,
            "alphabet": self.alphabet.astype("<u4").tobytes(),
            "zeros": self.zeros.tolist(),
            "planes": self.planes.tobytes(),
            "ranks": np.diff(self.ranks, axis=1).astype("<u2").tobytes(),  # ones in each block take less than half the room
        }

    @classmethod
    def from_row(cls, row: dict) -> WaveletMatrix:
        levels = len(row["zeros"])
        return cls(
            row["n_tokens"],
            np.frombuffer(row["alphabet"], "<u4"),
            np.array(row["zeros"], np.int64),
            np.frombuffer(row["planes"], np.uint8).reshape(levels, -1),
            cls._directory(np.frombuffer(row["ranks"], "<u2").reshape(levels, -1)),
        )


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    Byte-level BPE first cuts a text, and always before a space that a visible character follows, so the ids of
    a text are those of its pieces.  Vocabularies that normalize, pad or add spaces get whole texts instead.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        cut = config.get("pre_tokenizer") or {}
        self.by_word = (
            cut.get("type") == "ByteLevel"
            and not cut.get("add_prefix_space")
            and cut.get("use_regex", True)
            and not any(config.get(k) for k in ("normalizer", "truncation", "padding"))
        )
        self.added = [t["content"] for t in config.get("added_tokens") or []]
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.after_lines: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        #: The same vocabulary for text that is cut and written in its characters already, which takes half the time.
        self.runs = Tokenizer(self.tokenizer.model)
        self.runs.pre_tokenizer = Split("\t", "removed")
        #: Which tokens begin with a space or a line end.
        self.starts = {before: np.zeros(max(vocabulary.values()) + 1, bool) for before in _WRITTEN}
        for before, written in _WRITTEN.items():
            self.starts[before][[i for token, i in vocabulary.items() if token.startswith(written)]] = True

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_words(self, words: list[str], plain: bool, before: str = " ") -> Iterator[bytes]:
        """Ids of new words as they stand after a space, or of words and the line end before them."""
        tokenizer, starts = self.runs if plain else self.tokenizer, self.starts[before]
        for start in range(0, len(words), 20 * _LEARNED):
            some = words[start : start + 20 * _LEARNED]
            texts = [before + before.join(some[i : i + _LEARNED]) for i in range(0, len(some), _LEARNED)]
            encoded = tokenizer.encode_batch_fast(list(map(_in_runs, texts)) if plain else texts, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, "<u4") for e in encoded])
            cuts = [*(4 * np.flatnonzero(starts[ids])).tolist(), 4 * len(ids)]
            yield from map(ids.tobytes().__getitem__, map(slice, cuts[:-1], cuts[1:]))

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of words as they stand after a space; new ones are remembered."""
        found = list(map(self.words.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        plain, lines, other = [], [], []
        for i in missing:
            word = words[i]
            found[i] = self.older.get(word)
            if found[i] is None:
                (other if not _PLAIN.match(word) else lines if word.count("\n") == 1 else plain).append(i)
        for new, ids_of in (
            (plain, lambda some: self._encode_words(some, True)),
            (other, lambda some: self._encode_words(some, False)),
            (lines, self._ids_of_two),
        ):
            for i, ids in zip(new, ids_of([words[i] for i in new]), strict=True):
                found[i] = ids
        self.words.update((words[i], found[i]) for i in missing)
        return found

    def _ids_of_two(self, pairs: list[str]) -> list[bytes]:
        """Ids of plain words that only a line end parts: both sides are often known already."""
        if not pairs:
            return []
        parts = [pair.split("\n") for pair in pairs]
        stems = [stem if (stem := first.rstrip(_MARKS))[-1:] in _LETTER_SET else first for first, _ in parts]
        marks = [first[len(stem) :] for stem, (first, _) in zip(stems, parts, strict=True)]
        new = list({second for _, second in parts if second not in self.after_lines})
        self.after_lines.update(zip(new, self._encode_words(new, True, "\n"), strict=True))
        known = {stem: i for i, stem in enumerate(dict.fromkeys(stems))}
        ids = self._ids_of(list(known))
        ends = self._ids_of_marks(marks)
        return [ids[known[s]] + end + self.after_lines[second] for s, end, (_, second) in zip(stems, ends, parts, strict=True)]

    def _ids_of_marks(self, marks: list[str]) -> list[bytes]:
        """Ids of marks behind a letter, which are the same whatever the word."""
        self.marks.update((m, self.whole(m)) for m in marks if m not in self.marks)
        return [self.marks[m] for m in marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self.words) + len(self.marks) + len(self.after_lines) > CACHED_WORDS:
            # Words that still occur come back from the older ones.
            self.words, self.older, self.marks, self.after_lines = {}, self.words, {}, {}
        firsts, rests = [], []
        for text in texts:
            if not self.by_word or _UNCUT.search(text) or any(t in text for t in self.added):
                first, rest = text, None
            else:
                first, space, rest = text.partition(" ")
                rest = rest if space else None
            firsts.append(first)
            rests.append(rest)
        # Each different word and each different end is looked up once; the ids of all are then copied together.
        split = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        pieces = _without_marks(split.values).dictionary_encode()
        names, piece = pieces.dictionary.to_numpy(zero_copy_only=False), pieces.indices.to_numpy().reshape(-1, 2)
        known, place = [], np.zeros(piece.shape, np.int64)
        for column, ids_of in enumerate((self._ids_of, self._ids_of_marks)):
            used = np.flatnonzero(np.bincount(piece[:, column], minlength=len(names)))
            number = np.zeros(len(names), np.int64)
            number[used] = len(known) + np.arange(len(used))
            place[:, column] = number[piece[:, column]]
            known += ids_of(names[used].tolist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts, place = np.cumsum(sizes) - sizes, place.ravel()
        ends = np.concatenate(([0], np.cumsum(sizes[place])))
        ids = np.frombuffer(b"".join(known), "<u4")
        ids = ids[np.repeat(starts[place] - ends[:-1], sizes[place]) + np.arange(ends[-1])]
        cuts = ends[2 * split.offsets.to_numpy()].tolist()
        return [self.whole(first) + ids[a:b].tobytes() for first, a, b in zip(firsts, cuts[:-1], cuts[1:], strict=True)]


def _in_runs(text: str) -> str:
    """Plain words as the vocabulary writes them; tabs stand where byte-level BPE cuts."""
    return _SHOWN[np.frombuffer("\t".join(_RUNS.findall(text)).encode(), np.uint8)].tobytes().decode("utf-16-le")


def _without_marks(words: pa.LargeStringArray) -> pa.LargeStringArray:
    """Each word up to the marks behind its last letter, followed by these marks; other words are whole, followed by nothing."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    chars = np.frombuffer(data or b"", np.uint8)
    starts, ends = offsets[:-1], offsets[1:]
    cuts, at = ends.copy(), np.flatnonzero(ends > starts)
    for _ in range(_END_MARKS):
        at = at[_IS_MARK[chars[cuts[at] - 1]]]
        cuts[at] -= 1
        at = at[cuts[at] > starts[at]]
    marked = np.flatnonzero(cuts < ends)
    last, before = (chars[cuts[marked] - i].astype(np.int64) for i in (1, 2))
    letter = np.where(last < 0x80, last, np.where(before >> 5 == 0b110, (before & 31) << 6 | last & 63, 0))
    whole = marked[~_IS_LETTER[letter] | (cuts[marked] == starts[marked])]
    cuts[whole] = ends[whole]
    bounds = np.append(np.stack((starts, cuts), axis=1).ravel(), offsets[-1])
    return pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), data)


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, on the one core that Spark gives a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def write_token_shards(docs: DataFrame, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) in ascending order of ids and save the shards; returns them reread.

    ``tokenizer`` is a file of the tokenizers library that every worker can read.  Each document ends with id 2.
    A null text counts as empty.  Rows of one id follow each other, ordered by text; a null id comes first.
    No documents, no shards.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        seq, size, ids, texts = 0, 0, [], []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), "<u4"))
            row = {"part": part, "seq": seq, "doc_ids": ids, "lengths": [len(t) // 4 for t in texts]}
            return pa.RecordBatch.from_pylist([row | matrix.as_row()], schema=_ARROW)

        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                some = batch.slice(start, TEXTS)
                encoded = encoder.encode([text or "" for text in some.column("text").to_pylist()])
                for doc_id, text in zip(some.column("doc_id").to_pylist(), encoded, strict=True):
                    ids.append(doc_id)
                    texts.append(text + end)
                    size += len(texts[-1]) // 4
                    if size >= shard_tokens:
                        yield shard()
                        seq, size, ids, texts = seq + 1, 0, [], []
        if ids:
            yield shard()

    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # Bit planes hold few different bytes where tokens are frequent: only entropy coding makes use of that.
    return saved(ordered.mapInArrow(thrifty(encode), SHARD_SCHEMA), "token-shards", "zstd")


_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("seq", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()),
        ("alphabet", pa.binary()),
        ("zeros", pa.list_(pa.int64())),
        ("planes", pa.binary()),
        ("ranks", pa.binary()),
    ]
)


def shard_starts(shards: DataFrame) -> DataFrame:
    """Each shard's ``part``, ``seq`` and ``base``, the tokens of all shards before it.

    Totals are summed within each part first, so the one ordered sum over all has a row per part only.
    """
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    return (
        shards.select("part", "seq", F.coalesce(within, F.lit(0)).alias("inside"))
        .join(offsets, "part")
        .select("part", "seq", (F.col("offset") + F.col("inside")).alias("base"))
    )


def read_documents(shards: DataFrame) -> DataFrame:
    """Decode shards: per document ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = memoryview(WaveletMatrix.from_row(row).tokens().astype("<u4", copy=False)).cast("B")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                crcs = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array([row["seq"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["part", "seq", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    decoded = shards.mapInArrow(
        thrifty(decode), "part int, seq int, doc_id long, inside long, n_tokens long, ids_crc32 long"
    )
    return decoded.join(shard_starts(shards), ["part", "seq"]).select(
        "doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Occurrences of one token per shard: ``part``, ``seq``, ``n`` and the ``first`` position in it (-1: none)."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                matrix = WaveletMatrix.from_row(row)
                found.append((row["part"], row["seq"], matrix.rank(token), matrix.select(token, 0)))
            columns = list(zip(*found, strict=True)) or [(), (), (), ()]
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["part", "seq", "n", "first"])

    return shards.mapInArrow(thrifty(look), "part int, seq int, n long, first long")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as written to the token shards and read back: position, length and checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_token_shards(read_corpus(spark, data_dir, "documents"), path))

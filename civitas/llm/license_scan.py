"""License texts inside documents, found even where words were changed.

Templates are cut into runs of words, and a winnowed choice of the runs' hashes forms an inverted index.  A
document's own runs are looked up there; each hit names a template and how far the two texts are shifted.  An
alignment within a band around the shifts that lie close together then tells how much of the template is there, and
where.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import read_corpus
from civitas.llm.license_texts import LICENSE_TEXTS
from civitas.llm.word_hashes import batch_words, shingle_hashes

RUN = 3
WINNOW = 4
BAND = 8
#: Words that can be added within a copy of a template, beside those that the band allows for.
MAX_ADDED = 48
MIN_COVERAGE = 0.75

# Letters of either case, digits and non-ASCII bytes form words.
_LOWER = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8
)


def winnow(hashes: np.ndarray, window: int = WINNOW) -> np.ndarray:
    """Places of the smallest hash of every window, the last one on ties; all texts keep at least one."""
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - int(np.argmin(hashes[::-1]))]) if len(hashes) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(views)) + window - 1 - np.argmin(views[:, ::-1], axis=1))


class TemplateIndex:
    """Winnowed runs of all templates as sorted hashes with template and place."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words: list[list[int]] = [[] for _ in templates]
        entries = []
        for words in batch_words(pa.array([text for _, text in templates], pa.string()), _LOWER):
            hashes, first = shingle_hashes(words, RUN)
            for i in range(len(words.rows) - 1):
                t = words.first_row + i
                self.words[t] = words.hashes[words.rows[i] : words.rows[i + 1]].tolist()
                own = hashes[first[i] : first[i + 1]]
                entries += [(int(own[k]), t, int(k)) for k in winnow(own)]
        self.counts = [Counter(words) for words in self.words]
        entries.sort()
        self.hashes = np.array([e[0] for e in entries], np.uint64)
        self.entries = [e[1:] for e in entries]

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Place in ``hashes``, template and place in it, for every run that is in the index."""
        if not len(self.hashes):
            return
        left = np.searchsorted(self.hashes, hashes, "left")
        for i in np.flatnonzero(self.hashes[np.minimum(left, len(self.hashes) - 1)] == hashes).tolist():
            k = int(left[i])
            while k < len(self.hashes) and self.hashes[k] == hashes[i]:
                yield i, *self.entries[k]
                k += 1


def shift_ranges(shifts: list[int]) -> Iterator[tuple[int, int]]:
    """Smallest and largest shift that one copy of a template may have, from the shifts of all hits."""
    shifts, start, reach = sorted(set(shifts)), None, None
    for low in shifts:
        high = shifts[bisect_right(shifts, low + MAX_ADDED) - 1]
        if start is None or low - start > BAND // 2 and high > reach:
            yield low, high
            start, reach = low, high


def align(template: list[int], words: list[int], low: int, high: int, band: int = BAND) -> tuple[int, int, int]:
    """Most template words found in order between two shifts, and the first and last document word matched."""
    best: dict[int, tuple[int, int, int]] = {}  # by document word: words matched, -first, last
    top = (0, 0, 0)
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        left = (0, 0, 0)
        for j in range(max(0, i + low - band), min(len(words), i + high + band + 1)):
            above, corner = best.get(j, (0, 0, 0)), best.get(j - 1, (0, 0, 0))
            cell = max(left, above)
            if words[j] == word:
                cell = max(cell, (corner[0] + 1, corner[1] if corner[0] else -j, j))
            row[j] = left = cell
        best = row
        top = max(top, left)
    return top[0], -top[1], top[2]


def can_match(needed: Counter, least: float, words: list[int]) -> bool:
    """Whether ``words`` hold at least ``least`` of the words of a template, in any order."""
    return sum(min(n, needed[word]) for word, n in Counter(words).items() if word in needed) >= least


def scan_words(words: list[int], hashes: np.ndarray, index: TemplateIndex, min_coverage: float) -> list[tuple]:
    """Licenses of one document: name, coverage, first and last word.

    Of overlapping findings the one that explains most stays: its matched words less the template's missing ones.
    """
    found, shifts = [], defaultdict(list)
    for i, template, place in index.candidates(hashes):
        shifts[template].append(i - place)
    for template, low, high in ((t, *span) for t, own in shifts.items() for span in shift_ranges(own)):
        size = len(index.words[template])
        near = words[max(0, low - BAND) : max(0, high + size + BAND)]
        if not can_match(index.counts[template], min_coverage * size, near):
            continue
        matched, first, last = align(index.words[template], words, low, high)
        if matched >= min_coverage * size:
            found.append((size - 2 * matched, first, last, template, matched / size))
    kept: list[tuple] = []
    for item in sorted(found):
        if all(item[2] < other[1] or item[1] > other[2] for other in kept):
            kept.append(item)
    return [(index.names[t], coverage, first, last) for _, first, last, t, coverage in sorted(kept, key=lambda f: f[1])]


LICENSES = "licenses array<struct<license:string,coverage:double,start:long,end:long>>"


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]], min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Licenses in every document of ``docs`` (``doc_id``, ``text``), one row per input row.

    ``templates`` are pairs of license and text; a license can have several.  Returns ``doc_id`` and ``licenses``:
    ``license``, ``coverage`` (share of the template's words found in order) and the span in code points, end
    excluded, ordered by place.  Where findings overlap, the one with the most matched and fewest missing words stays.  Null and
    empty texts, and templates without words, match nothing.
    """
    struct = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            texts = batch.column("text")
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for words in batch_words(texts, _LOWER):
                hashes, first = shingle_hashes(words, RUN)
                hit = np.flatnonzero(np.isin(hashes, index.hashes))
                for i in np.unique(np.searchsorted(first, hit, "right") - 1).tolist():
                    a, b = words.rows[i], words.rows[i + 1]
                    own = scan_words(words.hashes[a:b].tolist(), hashes[first[i] : first[i + 1]], index, min_coverage)
                    if own:
                        text = texts[words.first_row + i].as_py().encode()
                        base = int(words.row_bytes[i])
                        for name, coverage, f, last in own:
                            start = len(text[: words.starts[a + f] - base].decode())
                            end = start + len(text[words.starts[a + f] - base : words.ends[a + last] - base].decode())
                            found[words.first_row + i].append(
                                {"license": name, "coverage": coverage, "start": start, "end": end}
                            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(struct))], ["doc_id", "licenses"]
            )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, {LICENSES}")


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licenses that it states or quotes."""
    found = find_licenses(read_corpus(spark, data_dir, "documents"), LICENSE_TEXTS)
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")

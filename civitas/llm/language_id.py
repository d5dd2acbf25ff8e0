"""Language of a text by character language models with interpolated Kneser-Ney smoothing.

Each language has a model of how likely a letter is after the three before it, within words.  A text gets the
language whose model needs the fewest bits per letter.  A text is rejected when even its best model does much worse
than on that language's own documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.common import in_small_batches, read_corpus, saved, thrifty
from civitas.llm.word_hashes import mix

ORDER = 4
DISCOUNT = 0.75
#: Runs of letters in all models together; of more, the most frequent of each language are kept.
MAX_GRAMS = 2_000_000
#: Standard deviations above its language's mean at which a text is rejected.
REJECT_AT = 8.0
#: The spread of a language's documents counts as if so many more had the spread usual in all languages.
USUAL_TEXTS = 10
UNDETERMINED = "und"
#: Characters worked on at a time; a longer text is cut and its parts are summed.
PIECE = 500_000
_SPACE = 32


@dataclass
class Piece:
    """Letters of several texts: distinct runs with their four code points, and the run and text of each letter."""

    grams: np.ndarray
    gram_of: np.ndarray
    text_of: np.ndarray


def _letters(texts: list[str]) -> Piece:
    lowered = [t.lower() for t in texts]
    joined = " " + " ".join(lowered)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    seen = np.zeros(int(points.max()) + 1, bool)
    seen[points] = True
    alphabet = [_SPACE] + [int(p) for p in np.flatnonzero(seen) if chr(p).isalpha()]
    place = np.zeros(len(seen), np.int64)
    if len(alphabet) > 1:
        place[alphabet[1:]] = np.arange(1, len(alphabet))
    now = place[points]
    # What stands before the last break of a letter's context does not count.
    context = []
    open_ = np.ones(len(now), bool)
    for back in range(1, ORDER):
        before = np.concatenate((np.zeros(min(back, len(now)), np.int64), now[:-back] if back < len(now) else now[:0]))
        open_ = open_ & (before > 0) if back > 1 else before > 0
        context.append(np.where(open_, before, 0))
    code = context[-1]
    for c in [*context[-2::-1], now]:
        code = code * len(alphabet) + c
    letters = np.flatnonzero(now)
    code = code[letters]
    lengths = np.array([len(t) + 1 for t in lowered])
    text_of = np.repeat(np.arange(len(texts)), lengths)[np.maximum(letters - 1, 0)]
    if len(alphabet) ** ORDER <= 1 << 24:
        where = np.zeros(len(alphabet) ** ORDER, np.int32)
        where[code] = 1
        distinct = np.flatnonzero(where)
        where[distinct] = np.arange(len(distinct))
        gram_of = where[code]
    else:
        distinct, gram_of = np.unique(code, return_inverse=True)
    parts = []
    for _ in range(ORDER):
        distinct, part = np.divmod(distinct, len(alphabet))
        parts.append(np.array(alphabet, np.uint32)[part])
    return Piece(np.stack(parts[::-1], axis=1) if len(gram_of) else np.zeros((0, ORDER), np.uint32), gram_of, text_of)


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], Piece]]:
    """Texts in pieces of bounded length, with the number of each part's text."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for i in range(0, len(text or ""), PIECE):
            rows.append(row)
            parts.append(text[i : i + PIECE])
            size += len(parts[-1])
            if size >= PIECE:
                yield rows, _letters(parts)
                rows, parts, size = [], [], 0
    if parts:
        yield rows, _letters(parts)


def _hash(grams: np.ndarray) -> np.ndarray:
    out = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64))
    return out


def _sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.float32)


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[1][at], missing)


class CharacterModel:
    """Interpolated Kneser-Ney model of one language in sorted arrays of hashes, one pair for each order.

    The longest runs count by how often they occur, shorter ones by how many different letters precede them.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.runs, self.rest = [], []
        for order in range(ORDER, 0, -1):
            contexts, of = np.unique(_hash(grams[:, :-1]), return_inverse=True)
            total = np.bincount(of, counts)
            kinds = np.bincount(of)
            self.runs.append(_sorted(_hash(grams), np.maximum(counts - DISCOUNT, 0) / total[of]))
            self.rest.append(_sorted(contexts, np.minimum(DISCOUNT * kinds, total) / total))
            if order > 1:
                _, first, counts = np.unique(_hash(grams[:, 1:]), return_index=True, return_counts=True)
                grams, counts = grams[first, 1:], counts.astype(float)
        self.letters = max(2, len(grams))

    def log_chances(self, grams: np.ndarray) -> np.ndarray:
        """Log-likelihood of the last letter of each run after the others."""
        chance = np.full(len(grams), 1 / (2 * self.letters))
        for order in range(1, ORDER + 1):
            part = grams[:, ORDER - order :]
            chance = _look_up(self.runs[ORDER - order], _hash(part), 0.0) + chance * _look_up(
                self.rest[ORDER - order], _hash(part[:, :-1]), 1.0
            )
        return np.log(chance)


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` and ``n_half``: how often each run of letters occurs in the texts of each language.

    ``n_half`` counts the texts whose ``half`` is true.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            names = sorted(set(langs))
            number = np.array([names.index(x) for x in langs])
            half = np.array(batch.column("half").to_pylist(), bool)
            for rows, piece in _pieces(batch.column("text").to_pylist()):
                n = len(piece.grams)
                if not n:
                    continue
                text_of = np.array(rows)[piece.text_of]
                at = number[text_of] * n + piece.gram_of
                sums = np.bincount(at, minlength=n * len(names))
                of_half = np.bincount(at[half[text_of]], minlength=n * len(names))
                used = np.flatnonzero(sums)
                text = piece.grams[used % n].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([names[k] for k in (used // n).tolist()], pa.string()),
                        pa.array([text[i : i + ORDER] for i in range(0, len(text), ORDER)], pa.string()),
                        pa.array(sums[used], pa.int64()),
                        pa.array(of_half[used], pa.int64()),
                    ],
                    ["lang", "gram", "n", "n_half"],
                )

    counts = docs.select("lang", "text", "half").mapInArrow(thrifty(count), "lang string, gram string, n long, n_half long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("n_half").alias("n_half"))


@dataclass
class LanguageModels:
    """A model per language, and how many bits per letter it needs for its own documents."""

    names: list[str]
    models: list[CharacterModel]
    limits: np.ndarray | None = None  # per language: mean, variance between texts, variance of single letters

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text under each model, and the number of letters."""
        bits = np.zeros((len(texts), len(self.names)))
        letters = np.zeros(len(texts))
        for rows, piece in _pieces(texts):
            np.add.at(letters, rows, np.bincount(piece.text_of, minlength=len(rows)))
            for k, model in enumerate(self.models):
                cost = -model.log_chances(piece.grams)[piece.gram_of] / np.log(2)
                np.add.at(bits[:, k], rows, np.bincount(piece.text_of, cost, minlength=len(rows)))
        return bits / np.maximum(letters, 1)[:, None], letters

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and acceptance of each text."""
        if not self.names:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        bits, letters = self.entropies(texts)
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(texts)), best]
        # Neighbouring letters depend on each other, so evidence grows with the root of the length.
        odds = np.exp2((least[:, None] - bits) * np.sqrt(letters)[:, None])
        known = letters > 0
        score = np.where(known, 1 / odds.sum(axis=1), 0.0)
        accepted = known
        if self.limits is not None:
            mean, text_variance, letter_variance = self.limits[best].T
            spread = np.sqrt(text_variance + letter_variance / np.maximum(letters, 1))
            accepted = known & (least <= mean + REJECT_AT * spread)
        return [self.names[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], score, accepted


def _calibrate(docs: DataFrame, names: list[str], halves: dict[tuple[str, bool], CharacterModel]) -> np.ndarray:
    """Bits per letter of each language's own documents: mean, variance between texts and variance of letters.

    Every document is measured by the model of the half that it is not in, so that none is judged by itself.  A
    language that cannot be measured gets the highest mean of the others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(halves)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple[str, bool], list[str]] = {}
            for lang, half, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "half", "text")), strict=True):
                groups.setdefault((lang, not half), []).append(text)
            for key, texts in groups.items():
                if key in shared.value:
                    bits, letters = LanguageModels([key[0]], [shared.value[key]]).entropies(texts)
                    columns = [pa.array([key[0]] * len(texts), pa.string()), pa.array(bits[:, 0]), pa.array(letters)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "bits", "n"])

    measured = docs.select("lang", "half", "text").mapInArrow(thrifty(measure), "lang string, bits double, n double").where("n > 0")
    n, bits = F.col("n"), F.col("bits")
    sums = measured.groupBy("lang").agg(F.count("*"), F.sum(n), F.sum(n * bits), F.sum(n * bits * bits)).collect()
    if not sums:  # a single text for each language: what even guesses need is all that is known
        return np.array([(np.log2(max(halves[k].letters for k in halves if k[0] == name)), 0.0, 0.0) for name in names])
    by_name = {}
    for name, texts, letters, first, second in sums:
        variance = max(0.0, second / letters - (first / letters) ** 2)
        by_name[name] = np.array([texts, first / letters, variance, variance * letters / texts])
    texts, means, *variances = np.array(list(by_name.values())).T
    usual = np.array([np.average(v, weights=texts) for v in variances])
    unknown = np.array([0, means.max(), 0, 0])
    limits = []
    for name in names:
        texts, mean, *own = by_name.get(name, unknown)
        limits.append((mean, *((texts * np.array(own) + USUAL_TEXTS * usual) / (texts + USUAL_TEXTS))))
    return np.array(limits)


def fit_languages(docs: DataFrame, max_grams: int = MAX_GRAMS) -> LanguageModels:
    """Learn a model of each language from all of ``docs`` (``text``, ``lang``); rows without either are left out.

    Counting runs over the whole corpus.  What reaches the driver are at most ``max_grams`` runs over all
    languages, the most frequent of each.  All documents calibrate the rejection.
    """
    known = in_small_batches(docs).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    known = known.select("lang", "text", (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("half"))
    counts = saved(count_grams(known), "letter-runs")
    names = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    kept = counts.withColumn("rank", rank).where(F.col("rank") <= max(1000, max_grams // max(1, len(names))))
    grams: dict[str, list[str]] = {name: [] for name in names}
    numbers: dict[str, list[tuple[int, int]]] = {name: [] for name in names}
    for lang, gram, *n in kept.select("lang", "gram", "n", "n_half").toLocalIterator():
        grams[lang].append(gram)
        numbers[lang].append(n)
    models, halves = [], {}
    for name in names:
        points = np.frombuffer("".join(grams[name]).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, ORDER)
        n, n_half = np.array(numbers[name], float).T
        models.append(CharacterModel(points, n))
        for half, part in ((True, n_half), (False, n - n_half)):
            if part.any():
                halves[name, half] = CharacterModel(points[part > 0], part[part > 0])
    fitted = LanguageModels(names, models)
    if names:
        fitted.limits = _calibrate(known, names, halves)
    return fitted


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``.

    Only ``text`` is looked at.  Null texts and texts without letters are ``und``, score 0 and are rejected.  A text
    is also rejected when its best model needs many more bits per letter than for its own documents.
    """
    shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(models)
    added = {"lang_pred": "string", "lang_score": "double", "lang_accepted": "boolean"}
    kept = [c for c in docs.columns if c not in added]
    schema = docs.select(*kept).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, accepted = shared.value.identify(batch.column("text").to_pylist())
            new = [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], [*kept, *added])

    return docs.select(*kept).mapInArrow(thrifty(identify), schema)


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models of the labelled documents outside the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents")
    models = fit_languages(docs.where(~in_held_out_fold(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), models).select(
        "doc_id",
        in_held_out_fold(F.col("doc_id")).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )

"""Secrets in texts: known shapes, and strings that look drawn at random.

Passwords in assignments, access keys and long hex strings have known shapes.  Other keys only look random.  Two
character models, one of random strings and one of ordinary identifiers, give each pair of neighbouring characters
a log-likelihood ratio; a long string whose mean ratio favours the random model is reported too.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.common import read_corpus

ASSIGN = (
    r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings long enough to tell random from ordinary.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Samples of each label that the character models learn from.
MAX_SAMPLES = 50_000
#: Mean log-likelihood ratio per pair of characters above which a string counts as random.
MIN_RATIO = 0.5

_FIRST, _LAST = 43, 122  # codes of the characters that a candidate can hold
_WIDTH = _LAST - _FIRST + 1
_KINDS = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in map(chr, range(_FIRST, _LAST + 1))]
#: Weight of what usually follows a kind of character, in pairs seen.
_PRIOR = 100


def _running_total(lengths: Column) -> Column:
    """Sum of the values before each place of a non-empty array, in blocks so that long arrays stay quick."""
    block = F.ceil(F.sqrt(F.size(lengths))).cast("int")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, b: a + b)

    starts = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int"))
    blocks = F.transform(starts, lambda b: total(F.slice(lengths, b * block + 1, block)))
    before = F.transform(blocks, lambda _, b: total(F.slice(blocks, F.lit(1), b)))

    def at(_: Column, i: Column) -> Column:
        b = F.floor(i / block).cast("int")
        return F.get(before, b) + total(F.slice(lengths, b * block + 1, i % block))

    return F.transform(lengths, at)


def with_matches(df: DataFrame, text: str, patterns: dict[str, tuple[str, int]]) -> DataFrame:
    """Add an array column for each named pattern: ``start`` and ``end`` in code points, and ``value``.

    Matches are leftmost and do not overlap; ``value`` is the wanted group.  The pieces between the matches and the
    matches take turns, so running sums of their lengths give the positions.  Texts without a match get an empty
    array, null ones too.
    """
    # Each step is a projection of its own: its columns are used several times but computed once.
    keep = df.columns
    for name, (pattern, group) in patterns.items():
        hit = F.col(text).rlike(pattern)
        df = df.withColumns(
            {
                f"{name}_found": F.when(hit, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
                f"{name}_values": F.when(hit, F.regexp_extract_all(text, F.lit(pattern), F.lit(group))),
                f"{name}_gaps": F.when(hit, F.transform(F.split(text, pattern, -1), F.length)),
            }
        )
    steps = {
        f"{name}_steps": F.zip_with(
            F.slice(f"{name}_gaps", 1, F.size(f"{name}_found")), f"{name}_found", lambda gap, m: gap + F.length(m)
        )
        for name in patterns
    }
    df = df.withColumns(steps)
    totals = {f"{name}_before": F.when(F.size(f"{name}_steps") > 0, _running_total(F.col(f"{name}_steps"))) for name in patterns}
    df = df.withColumns(totals)

    def spans(name: str) -> Column:
        values = F.col(f"{name}_values")
        found = F.transform(
            f"{name}_before",
            lambda before, i: F.struct(
                (before + F.get(f"{name}_gaps", i)).alias("start"),
                (before + F.get(f"{name}_steps", i)).alias("end"),
                F.get(values, i).alias("value"),
            ),
        )
        return F.coalesce(found, F.array().cast("array<struct<start:int,end:int,value:string>>")).alias(name)

    return df.select(*keep, *map(spans, patterns))


def _pairs(value: Column) -> Column:
    """Place of each pair of neighbouring characters in a flat table of ratios."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST)
    return F.zip_with(
        F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: a * _WIDTH + b
    )


def fit_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of characters.

    ``samples`` has ``value`` and ``is_random``.  Each model gives a character's chance after the one before it, and
    leans on what kind of character (small, capital, digit, sign) usually follows where that pair is rare.  If a label has no samples there is nothing to compare,
    and the list is empty.  Only the counts of pairs reach the driver, at most two tables of 80 by 80.
    """
    known = samples.where(F.col("value").rlike(r"\A[+-z]{2,}\z"))
    counts = known.select("is_random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("is_random", "pair").count()
    tables = {True: [0] * _WIDTH**2, False: [0] * _WIDTH**2}
    for is_random, pair, n in counts.where("is_random is not null").collect():
        tables[is_random][pair] += n
    if not all(map(any, tables.values())):
        return []

    def log_chances(table: list[int]) -> list[float]:
        single = [1 + sum(table[i::_WIDTH]) for i in range(_WIDTH)]
        after = [sum(table[i : i + _WIDTH]) for i in range(0, len(table), _WIDTH)]
        of_kind, kinds = Counter(), Counter()
        for i, n in enumerate(table):
            kinds[_KINDS[i // _WIDTH], _KINDS[i % _WIDTH]] += n
        for kind, n in zip(_KINDS, single, strict=True):
            of_kind[kind] += n
        chances = []
        for i, n in enumerate(table):
            before, now = _KINDS[i // _WIDTH], _KINDS[i % _WIDTH]
            seen = sum(kinds[before, kind] for kind in of_kind)
            usual = (1 + kinds[before, now]) / (len(of_kind) + seen) * single[i % _WIDTH] / of_kind[now]
            chances.append(math.log((n + _PRIOR * usual) / (after[i // _WIDTH] + _PRIOR)))
        return chances

    return [a - b for a, b in zip(log_chances(tables[True]), log_chances(tables[False]), strict=True)]


def random_score(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's pairs of characters; above 0, it looks more random than ordinary."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate(_pairs(value), F.lit(0.0), lambda a, pair: a + F.get(table, pair))
    return total / F.greatest(F.length(value) - 1, F.lit(1))


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Secrets of every document of ``docs`` (``doc_id``, ``text``), one row per input row.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``kind``, ``end`` and ``value`` ordered by start and
    then kind: ``0`` an assignment to a name such as password, ``1`` an access key, ``2`` a hex string and ``3``
    a string that the character models ``ratios`` find random.  One string can be reported under several
    kinds.  Positions count code points, the end is excluded.  A null or empty text has no secrets.
    """
    patterns = {"assign": (ASSIGN, 2), "access": (ACCESS, 0), "hex": (HEX, 0)}
    if ratios:
        patterns["random"] = (CANDIDATE, 0)
    found = with_matches(docs.select("doc_id", "text"), "text", patterns)

    def numbered(kind: int, name: str) -> Column:
        spans = F.col(name)
        if name == "assign":
            spans = F.filter(spans, lambda m: F.length(m["value"]) >= 6)
        if name == "random":
            spans = F.filter(spans, lambda m: random_score(m["value"], ratios) > min_ratio)
        return F.transform(
            spans, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value"))
        )

    kinds = [numbered(kind, name) for kind, name in enumerate(patterns)]
    return found.select("doc_id", F.array_sort(F.concat(*kinds)).alias("spans"))


def labelled_strings(docs: DataFrame, limit: int = MAX_SAMPLES) -> DataFrame:
    """Samples for the character models: ``value`` and ``is_random``.

    The first few words in a row of each text, at most ``limit`` distinct ones chosen by their hash, are written in the
    ways of ordinary identifiers: constants, names in snake and camel case, paths, slugs with dates, UUIDs and
    numbers.  Random are the digests of the same words in base 64, and the access keys that the texts hold.
    """
    words = docs.select(F.regexp_extract("text", r"\b[A-Za-z]{3,}(?:\x20[A-Za-z]{2,}){2,5}", 0).alias("words")).where("words != ''")
    words = words.distinct().orderBy(F.xxhash64("words"), "words").limit(limit)
    text, digest, number = F.col("words"), F.md5("words"), F.pmod(F.xxhash64("words"), F.lit(10**12))

    def joined(by: str) -> Column:
        return F.replace(text, F.lit(" "), F.lit(by))

    day = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), (number % 10_000).cast("int")), "yyyy-MM-dd")
    uuid = F.concat_ws("-", *(F.substring(digest, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    ordinary = [
        F.lower(joined("_")), F.upper(joined("_")), F.lower(joined("/")), F.concat(F.lower(joined("-")), F.lit("-"), day),
        F.replace(F.initcap(text), F.lit(" "), F.lit("")), F.concat_ws("/", day, joined("-"), number), uuid, F.upper(uuid),
        F.concat_ws("-", number, number % 10_000, number % 997),
    ]
    random = F.regexp_replace(F.base64(F.unhex(F.sha2("words", 256))), "=", "")
    made = words.select(F.posexplode(F.array(random, *ordinary)).alias("place", "value"))
    made = made.select("value", (F.col("place") == 0).alias("is_random"))
    keys = docs.select(F.regexp_extract("text", ACCESS, 0).alias("value")).where("value != ''").distinct()
    keys = keys.orderBy(F.xxhash64("value"), "value").limit(limit)
    return made.unionByName(keys.withColumn("is_random", F.lit(True)))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of the known shapes and the positions of all findings."""
    docs = read_corpus(spark, data_dir, "documents")
    found = find_secrets(docs, fit_character_models(labelled_strings(docs)))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, ("assign", "access", "hex", "random")))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

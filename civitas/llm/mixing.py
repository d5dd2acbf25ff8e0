"""Mixing sources to target weights, repeating or leaving out whole documents.

Every source gets a target in words.  A document is then wanted a fractional number of times; dependent rounding
settles the fractions.  It takes two open documents of a source and moves words from one to the other until one is
wholly in or out, choosing the direction at random so that each keeps its expected share.  Words are only moved,
so a source misses its target by less than one document.  Groups settle their documents side by side and hand at most
one open document up to the next level of a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.llm.common import read_corpus, saved

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2
#: Documents that one group of the rounding tree settles, on average.
GROUP = 128
_CLOSED = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, cap: int = MAX_REPEATS
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source in a table of ``source`` and ``size``.

    Sources take the weights in turn, by code point and null last, and share ``budget`` times all words by weight.
    No target exceeds ``cap`` times its source; the others share what is left.  With the sources ordered by the
    level at which they reach their cap, that level is found from running sums over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (
        totals.withColumn("weight", weight)
        .withColumn("full_at", cap * F.col("source_size") / F.col("weight"))
        .withColumn("full_before", F.coalesce(F.sum(cap * F.col("source_size")).over(by_level), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_level), F.lit(0)))
        .withColumn("to_share", budget * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("to_share") - F.col("full_before")) / F.col("weight_left"))
    )
    # The first source that is not full decides the level for itself and all after it.
    open_level = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level"))
    level = F.coalesce(F.min(open_level).over(everything)["level"], F.max("full_at").over(everything))
    return levels.select(
        "source", "source_size", F.least(cap * F.col("source_size").cast("double"), level * F.col("weight")).alias("target")
    )


def _chance(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the given values only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def _settle(units: Column, seed: int) -> Column:
    """Settle a group's open units one after another: ``done`` with ``taken`` 0 or 1, and the one still ``open``."""
    unit = "struct<u:bigint,w:double,p:double>"
    start = F.struct(
        F.array().cast(f"array<{unit}>").alias("done"), F.get(units, F.lit(0)).cast(unit).alias("open")
    )

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        # Words that can move from b to a, and from a to b, before one of them is wholly in or out.
        to_a = F.least((1 - a["p"]) * a["w"], b["p"] * b["w"])
        to_b = F.least(a["p"] * a["w"], (1 - b["p"]) * b["w"])
        moved = F.when(_chance(seed, a["u"], b["u"]) * (to_a + to_b) < to_b, to_a).otherwise(-to_b)

        def after(x: Column, words: Column) -> Column:
            p = x["p"] + words / x["w"]
            p = F.when(p < _CLOSED, 0.0).when(p > 1 - _CLOSED, 1.0).otherwise(p)
            return F.struct(x["u"].alias("u"), x["w"].alias("w"), p.alias("p"))

        pair = F.struct(after(a, moved).alias("a"), after(b, -moved).alias("b"))
        # Named once, so that the two results are not computed again for each use.
        return F.transform(
            F.array(pair),
            lambda ab: F.when(
                ab["a"]["p"].isin(0.0, 1.0),
                F.struct(F.array_append(state["done"], ab["a"]).alias("done"), ab["b"].alias("open")),
            ).otherwise(F.struct(F.array_append(state["done"], ab["b"]).alias("done"), ab["a"].alias("open"))),
        )[0]

    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, step)


def round_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """Settle ``p`` (between 0 and 1, both excluded) of units to 0 or 1, keeping the words of each source.

    ``units`` has ``source``, ``u`` (a number of its own for each unit), ``w`` (words, above 0) and ``p``.
    Returns ``u`` and ``extra``, 0 or 1.
    """
    counts = units.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    most = counts.agg(F.max("groups")).first()[0] or 0
    level_rows = units.join(
        counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "inner"
    ).select("source", (F.pmod(F.xxhash64(F.lit(seed), "u"), "groups")).alias("group"), "u", "w", "p")
    settled = []
    while most:
        grouped = (
            level_rows.groupBy("source", "group")
            .agg(F.array_sort(F.collect_list(F.struct("u", "w", "p"))).alias("units"))
            .select("source", "group", _settle(F.col("units"), seed).alias("s"))
        )
        grouped = saved(grouped, "rounded")
        settled.append(grouped.select(F.explode("s.done").alias("d")).select("d.u", "d.p"))
        left = grouped.select("source", F.floor(F.col("group") / GROUP).alias("group"), "s.open.*")
        if most == 1:
            # One document of a source is left: in or out with its own chance.
            last = F.when(_chance(seed + 1, F.col("u")) < F.col("p"), 1.0).otherwise(0.0)
            settled.append(left.select("u", last.alias("p")))
            break
        level_rows, most = left, -(-most // GROUP)
    out = units.select("u", "p").limit(0)
    for part in settled:
        out = out.unionByName(part)
    return out.select("u", F.col("p").cast("long").alias("extra"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``rows``, the number of
    input rows that agree in the first three; those are taken equally often.  Documents without words are taken 0
    times.  A null source is a source of its own.  The choice depends on these values and ``seed`` only.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights, budget).withColumnRenamed("source", "of")
    units = (
        sizes.groupBy("doc_id", "source", "size")
        .agg(F.count("*").alias("rows"))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("wanted", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .withColumn("u", F.xxhash64("doc_id", "source", "size"))
    )
    units = saved(units, "mix-units")
    whole, part = F.floor("wanted"), F.col("wanted") - F.floor("wanted")
    words = (F.col("size") * F.col("rows")).cast("double")
    open_units = units.where((F.col("size") > 0) & (part > 0)).select("source", "u", words.alias("w"), part.alias("p"))
    copies = F.when(F.col("size") > 0, whole + F.coalesce("extra", F.lit(0))).otherwise(0).cast("long")
    return (
        units.join(round_copies(open_units, seed), "u", "left")
        .withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "copies", "rows")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    plan = plan_mix(docs).where("copies > 0").select(
        F.col("doc_id").alias("of"), F.col("source").alias("from"), F.col("size").alias("words"), "copies"
    )
    same = (
        docs["doc_id"].eqNullSafe(plan["of"]) & docs["source"].eqNullSafe(plan["from"]) & (word_count(docs["text"]) == plan["words"])
    )
    taken = docs.join(plan, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(*(docs[c] for c in docs.columns))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's size and target."""
    mix = plan_mix(read_corpus(spark, data_dir, "documents"))
    each = mix.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return each.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

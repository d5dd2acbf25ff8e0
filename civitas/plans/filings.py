"""Filings jobs: ingest, reporting rows, latest filings, code backfills and the clean national table.

Each job function takes ``(spark, data_dir)``, reads the tables it needs from
that folder and returns a DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over views named like the tables; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civitas.functions.columns import (
    LETTERS,
    equals_flag,
    major_group,
    nonzero,
    one_hot_codes,
    repair_year,
    truthy_flag,
)
from civitas.operators import relational as R
from civitas.operators.stats import quantiles
from civitas.sources import io, tables

FORM_FLAGS = ["org_form_association", "org_form_corp", "org_form_other_form", "org_form_trust"]
NUMERIC_FEATURES = [
    "formation_dur", "gross_receipts", "voting_memb_ct", "voting_indepmemb_ct", "employee_tot_ct",
    "rev_tot_curyr", "expense_tot_curyr", "rev_less_expense_curyr", "asset_tot_endyr", "asset_net_endyr",
]
CODE_FLAGS = [f"code_{c}" for c in LETTERS]
FLAG_FEATURES = FORM_FLAGS + ["local_chapt"] + CODE_FLAGS
# The 41 model features in table order.
FEATURES = FORM_FLAGS + NUMERIC_FEATURES + ["local_chapt"] + CODE_FLAGS
LABEL = "volunteer_tot_ct"
CODE_COLS = ["ntee_code_nccs", "ntee_description_nccs"]
# Year against which organization ages are measured.
AGE_AS_OF = 2018


def _num(c: str):
    """A feature as double with NaN and null read as 0."""
    x = F.col(c).cast("double")
    return F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(0.0))


def clean_features(rows: DataFrame) -> DataFrame:
    """Identity columns, label and the 41 features of already deduplicated, backfilled rows."""
    formed = repair_year("formation_yr", "tax_yr", AGE_AS_OF)
    return rows.select(
        "ein", "name_org", "tax_yr", "city", "state", LABEL,
        *[truthy_flag(c).alias(c) for c in FORM_FLAGS],
        (F.lit(AGE_AS_OF) - formed).cast("double").alias("formation_dur"),
        *[_num(c).alias(c) for c in NUMERIC_FEATURES[1:]],
        equals_flag("local_chapt", "yes").alias("local_chapt"),
        *one_hot_codes("ntee_code_nccs"),
    )


def latest_reporting(filings: DataFrame) -> DataFrame:
    """Each organization's latest filing among those that report volunteers."""
    return R.latest_per_key(R.reporting(filings))


def build_clean_filings(filings: DataFrame) -> DataFrame:
    """The clean national table: one cleaned latest reporting filing per organization.

    Steps: reporting rows; latest per ``ein``; code and description replaced by
    the last distinct pair among the organization's reporting rows; one row per
    ``(name_org, tax_yr)``; then flags, ages, indicators and numeric casts.
    """
    rep = R.reporting(filings)
    latest = R.latest_per_key(rep)
    coded = R.backfill_from_history(latest, rep, pick="last")
    return clean_features(R.one_per_group(coded, ["name_org", "tax_yr"]))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean national table, cached for jobs that scan it several times."""
    return build_clean_filings(tables.filings(spark, data_dir)).persist()


# --------------------------------------------------------------------------- jobs


def ingest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read filings with the declared schema, NaN made null, written as table ``filings_ingested``."""
    raw = tables.filings(spark, data_dir)
    return io.write_table(tables.nan_to_null(raw), "filings_ingested")


def reporting_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings that report a non-zero volunteer count (null read as 0; negatives stay)."""
    return R.reporting(tables.filings(spark, data_dir))


def latest_filing_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every filing of each organization's latest tax year."""
    return R.latest_with_ties(tables.filings(spark, data_dir))


def latest_filing_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """One filing per organization: latest tax year, earliest arrival on ties."""
    return R.latest_per_key(tables.filings(spark, data_dir))


def one_filing_per_name_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One filing per exact (name_org, tax_yr), the earliest arrived."""
    return R.one_per_group(tables.filings(spark, data_dir), ["name_org", "tax_yr"])


def distinct_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings without rows that repeat an earlier row in every column but ``row_id``."""
    return R.distinct_by_content(tables.filings(spark, data_dir))


def _backfill(spark: SparkSession, data_dir: str, pick: str) -> DataFrame:
    latest = R.latest_per_key(tables.filings(spark, data_dir))
    history = tables.code_history(spark, data_dir)
    return R.backfill_from_history(latest.select("ein", "tax_yr", *CODE_COLS), history, pick=pick).select(
        "ein", "tax_yr", *CODE_COLS
    )


def backfill_code_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest filing per organization with the first distinct code pair of its history."""
    return _backfill(spark, data_dir, "first")


def backfill_code_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest filing per organization with the last distinct code pair of its history."""
    return _backfill(spark, data_dir, "last")


def backfill_code_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest filing per organization with the code pair of its most recent history year."""
    return _backfill(spark, data_dir, "newest")


def org_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (ein, code, description) in the code history with first row and row count."""
    return R.code_pairs(tables.code_history(spark, data_dir))


def drop_max_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest filings without those at the single largest volunteer count (null counts stay)."""
    latest = R.latest_per_key(tables.filings(spark, data_dir)).select("ein", "tax_yr", LABEL)
    return R.exclude_max(latest, LABEL)


def clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean national table, with its reporting and latest stages saved as tables.

    Latest filings and codes have a row per organization and are staged in buckets of it, so joining them moves nothing.
    All reporting filings are not: an umbrella organization would fill a bucket of its own.
    """
    rep = io.stage_table(R.reporting(tables.filings(spark, data_dir)), "reporting_filings")
    latest = io.stage_table(R.latest_per_key(rep), "latest_reporting_filings", bucket_by="ein")
    codes = io.stage_table(R.pick_code_pair(rep, pick="last"), "reporting_codes", bucket_by="ein")
    coded = latest.drop(*CODE_COLS).join(codes, "ein", "left")
    clean = clean_features(R.one_per_group(coded, ["name_org", "tax_yr"]))
    return io.write_table(clean, "clean_filings")


def restartable_clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table built in saved stages; a rerun over the same files reuses finished stages."""
    source = tables.filings(spark, data_dir)
    run = io.StagedRun(spark, "clean_filings", source)
    rep = run.stage("reporting_rows", lambda: R.reporting(source))
    latest = run.stage("latest_rows", lambda: R.latest_per_key(rep))
    pairs = run.stage("code_pairs", lambda: R.pick_code_pair(rep, pick="last"))
    feats = run.stage(
        "features",
        lambda: clean_features(R.one_per_group(latest.drop(*CODE_COLS).join(pairs, "ein", "left"), ["name_org", "tax_yr"])),
    )
    return feats.select("ein", LABEL)


VOLUNTEER_LEVELS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def volunteers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity group: organizations, total and median volunteers, top 1% removed.

    Latest reporting filing per organization, code from the last distinct pair of
    its reporting rows, group = first letter of the code (Z when missing), then
    counts strictly below the exact 0.99 quantile.
    """
    rep = R.reporting(tables.filings(spark, data_dir))
    latest = R.latest_per_key(rep).select("ein", LABEL)
    coded = latest.join(R.pick_code_pair(rep, pick="last").select("ein", "ntee_code_nccs"), "ein", "left")
    rows = coded.select(major_group("ntee_code_nccs").alias("major_group"), LABEL).persist()
    (cut,) = quantiles(rows, LABEL, [0.99])
    kept = rows.where(F.col(LABEL) < F.lit(cut))
    return kept.groupBy("major_group").agg(
        F.count(F.lit(1)).alias("organizations"),
        F.sum(LABEL).alias("total_volunteers"),
        F.percentile(LABEL, 0.5).alias("median_volunteers"),
    )


def _latest_reporting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_reporting(tables.filings(spark, data_dir)).select(LABEL)


def volunteer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of volunteer counts over organizations' latest reporting filings."""
    vals = quantiles(_latest_reporting_values(spark, data_dir), LABEL, VOLUNTEER_LEVELS)
    return spark.createDataFrame([(p, v) for p, v in zip(VOLUNTEER_LEVELS, vals)], "p double, value double")


def approx_volunteer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles (observed values, rank error at most n/10000) of the same counts."""
    vals = _latest_reporting_values(spark, data_dir).agg(
        F.percentile_approx(F.col(LABEL).cast("double"), VOLUNTEER_LEVELS, 10_000).alias("q")
    )
    return vals.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in VOLUNTEER_LEVELS]).alias("p"), F.col("q").alias("value")))
    ).select(F.col("col.p").alias("p"), F.col("col.value").alias("value"))


def volunteer_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of latest reporting volunteer counts on 100 evenly spaced points.

    Bandwidth ``h = s * n^(-1/5)`` with the sample deviation ``s``.  The density at
    each grid point is a mean over all values: the values are pre-aggregated to
    (value, count), the 100-point grid is a fixed-size broadcast, and each
    partition contributes partial sums per point.
    """
    vals = _latest_reporting_values(spark, data_dir).select(F.col(LABEL).cast("double").alias("v")).where(
        F.col("v").isNotNull()
    )
    s = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"),
        F.max("v").alias("hi"), F.countDistinct("v").alias("nd"),
    ).first()
    schema = "i int, x double, density double"
    if s["n"] < 2 or s["nd"] < 2:
        return spark.createDataFrame([], schema)
    n, h, lo, hi = s["n"], s["sd"] * s["n"] ** (-0.2), s["lo"], s["hi"]
    step = (hi - lo) / (points - 1)
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    # Each distinct value emits its kernel weight at the fixed grid points; partial sums per point follow.
    at_points = counts.select(
        "v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    ).withColumn("x", F.lit(lo) + F.col("i") * F.lit(step))
    kernel = F.exp(-F.pow((F.col("x") - F.col("v")) / F.lit(h), 2) / 2) / F.lit(h * (2 * 3.141592653589793) ** 0.5)
    return (
        at_points.groupBy("i", "x")
        .agg((F.sum(kernel * F.col("c")) / F.lit(n)).alias("density"))
        .select(F.col("i").cast("int").alias("i"), "x", "density")
    )


def approx_orgs_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct organizations per activity group over all years (HyperLogLog++, standard error 0.4%)."""
    f = tables.filings(spark, data_dir)
    return f.groupBy(major_group("ntee_code_nccs", letters_only=True).alias("major_group")).agg(
        F.approx_count_distinct("ein", 0.004).alias("organizations")
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count of every filings column, plus the row count, in one pass."""
    f = tables.filings(spark, data_dir)
    aggs = [F.count(F.col(c)).alias(c) for c in f.columns] + [F.count(F.lit(1)).alias("__rows")]
    counts = f.agg(*aggs)
    stack = ", ".join(f"'{c}', '{f.schema[c].dataType.simpleString()}', `{c}`" for c in f.columns)
    return counts.select(
        F.expr(f"stack({len(f.columns)}, {stack}) as (column_name, data_type, non_null)"), F.col("__rows").alias("rows")
    ).select("column_name", "data_type", F.col("non_null").cast("long"), F.col("rows").cast("long"))


# Optional sign, digits with an optional point (or a point and digits), optional exponent, blanks around.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def infer_numeric_columns(spark: SparkSession, data_dir: str, exclude: tuple[str, ...] = ("ein",)) -> DataFrame:
    """For every text column but identifiers: does every non-null value parse as a number?"""
    f = tables.filings(spark, data_dir)
    text = [c.name for c in f.schema.fields if isinstance(c.dataType, T.StringType) and c.name not in exclude]
    bad = f.agg(*[F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(NUMERIC_TEXT)).alias(c) for c in text])
    stack = ", ".join(f"'{c}', `{c}` = 0" for c in text)
    return bad.select(F.expr(f"stack({len(text)}, {stack}) as (column_name, all_numeric)"))


def to_numeric(df: DataFrame, exclude: tuple[str, ...] = ("ein",)) -> DataFrame:
    """Convert the text columns that hold only numbers (see ``infer_numeric_columns``) to double."""
    text = [c.name for c in df.schema.fields if isinstance(c.dataType, T.StringType) and c.name not in exclude]
    if not text:
        return df
    bad = df.agg(*[F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(NUMERIC_TEXT)).alias(c) for c in text]).first()
    convert = {c for c in text if bad[c] == 0}
    return df.select(*[F.trim(F.col(c)).cast("double").alias(c) if c in convert else F.col(c) for c in df.columns])

"""Profiles of the clean national table: bounds, summaries, flags and chart tables.

Every job reads the filings from ``data_dir``, builds the clean table (see
``filings.build_clean_filings``) and summarizes it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.columns import LETTERS, cap_age, volunteer_band
from civitas.operators import profiling as PR
from civitas.operators.stats import quantiles
from civitas.plans.filings import CODE_FLAGS, FLAG_FEATURES, LABEL, NUMERIC_FEATURES, clean_table
from civitas.sources import io, tables

PROFILE_COLUMNS = NUMERIC_FEATURES + [LABEL]


def group_from_flags(prefix: str = "code_") -> Column:
    """The letter whose indicator is 1."""
    return F.coalesce(*[F.when(F.col(f"{prefix}{x}") == 1, F.lit(x)) for x in LETTERS])


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, has-negative and has-zero of each numeric feature and the label."""
    return PR.column_bounds(clean_table(spark, data_dir), PROFILE_COLUMNS)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per numeric column."""
    return PR.describe(clean_table(spark, data_dir), PROFILE_COLUMNS)


def feature_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness per numeric column, the quantity behind the skew correction."""
    return PR.skewness(clean_table(spark, data_dir), PROFILE_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return PR.correlation_matrix(clean_table(spark, data_dir), PROFILE_COLUMNS)


def zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros per numeric column and activity flag, to spot empty columns."""
    return PR.zero_counts(clean_table(spark, data_dir), PROFILE_COLUMNS + CODE_FLAGS)


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations carrying each legal-form, chapter and activity flag."""
    return PR.flag_counts(clean_table(spark, data_dir), FLAG_FEATURES)


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of organizations carrying each flag."""
    return PR.flag_rates(clean_table(spark, data_dir), FLAG_FEATURES)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations per activity group."""
    clean = clean_table(spark, data_dir)
    return PR.category_counts(clean.select(group_from_flags().alias("major_group")), "major_group")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins per numeric column, empty bins included."""
    return PR.histogram(clean_table(spark, data_dir), PROFILE_COLUMNS)


def feature_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint 10x10 bin counts of the 55 pairs of numeric columns."""
    return PR.pair_grid(clean_table(spark, data_dir), list(itertools.combinations(PROFILE_COLUMNS, 2)))


def faceted_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint bin counts of each numeric feature against volunteers, per activity group."""
    clean = clean_table(spark, data_dir).withColumn("major_group", group_from_flags())
    return PR.pair_grid(clean, [(c, LABEL) for c in NUMERIC_FEATURES], by="major_group",
                        names=("feature", "_b", "bin_feature", "bin_volunteers")).drop("_b")


def group_volunteer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volunteer quartiles per activity group (the violin-plot table)."""
    clean = clean_table(spark, data_dir).withColumn("major_group", group_from_flags())
    return PR.grouped_quartiles(clean, "major_group", LABEL)


def group_volunteer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed volunteer counts per activity group with their frequency (the strip-plot table)."""
    clean = clean_table(spark, data_dir).withColumn("major_group", group_from_flags())
    return clean.groupBy("major_group", LABEL).agg(F.count(F.lit(1)).alias("organizations"))


def volunteer_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of volunteers per activity group."""
    clean = clean_table(spark, data_dir).withColumn("major_group", group_from_flags())
    return PR.box_stats(clean, "major_group", LABEL)


def extreme_volunteer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations at the overall highest and lowest volunteer count, ties kept."""
    clean = clean_table(spark, data_dir)
    b = clean.agg(F.max(LABEL).alias("mx"), F.min(LABEL).alias("mn")).first()
    cols = ["ein", "name_org", "tax_yr", "city", "state", LABEL, "employee_tot_ct"]
    sides = F.filter(F.array(F.when(F.col(LABEL) == F.lit(b["mx"]), F.lit("max")),
                             F.when(F.col(LABEL) == F.lit(b["mn"]), F.lit("min"))), lambda s: s.isNotNull())
    return clean.select(F.explode(sides).alias("side"), *cols)


def indicators_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per organization and set activity flag, keeping the key and the label."""
    clean = clean_table(spark, data_dir)
    long = clean.unpivot(["ein", LABEL], CODE_FLAGS, "flag", "value")
    return long.where(F.col("value") == 1).select(
        "ein", F.regexp_replace("flag", "^code_", "").alias("major_group"), LABEL)


def capped_formation_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization ages over 800 replaced by 2020 minus the tax year."""
    clean = clean_table(spark, data_dir)
    return clean.select("ein", "tax_yr", cap_age("formation_dur", "tax_yr", 800, 2020).cast("double").alias("formation_dur"))


def top_volunteer_organizations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten organizations with the most volunteers (ties by ein)."""
    top = clean_table(spark, data_dir).orderBy(F.col(LABEL).desc(), F.col("ein").asc()).limit(n)
    w = Window.orderBy(F.col(LABEL).desc(), F.col("ein").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ein", "name_org", LABEL)


def label_activity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label and marker color of each organization's activity group."""
    clean = clean_table(spark, data_dir).select("ein", group_from_flags().alias("major_group"))
    groups = io.checked_broadcast(tables.activity_groups(spark, data_dir).withColumnRenamed("code", "major_group"))
    return clean.join(groups, "major_group", "left").select("ein", "major_group", "label", "color")


def volunteer_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed volunteer band 1..5 of each organization (null at or below 0)."""
    clean = clean_table(spark, data_dir)
    return clean.select("ein", LABEL, volunteer_band(LABEL).alias("stratum"))


def sample_organizations(spark: SparkSession, data_dir: str, n: int = 15, seed: int = 42) -> DataFrame:
    """Fifteen organizations drawn without replacement, fixed by the seed."""
    return PR.sample_n(clean_table(spark, data_dir), n, "ein", seed).select("ein", "name_org", LABEL)



def group_volunteer_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed curve of volunteer counts within each activity group, the top 1% of all organizations removed."""
    clean = clean_table(spark, data_dir).select(group_from_flags().alias("major_group"), LABEL)
    (cut,) = quantiles(clean, LABEL, [0.99])
    kept = clean.where(F.col(LABEL) < F.lit(cut))
    return PR.grouped_density(kept, "major_group", LABEL)

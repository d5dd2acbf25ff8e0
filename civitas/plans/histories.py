"""Organizations over the years: what they filed each tax year, and how groups of them change.

Chapters of one umbrella organization file under its number, so an organization here is a number together with a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.columns import major_group, nonzero
from civitas.operators import relational as R
from civitas.plans.filings import LABEL
from civitas.sources import tables

ORGANIZATION = ["ein", "org_name"]


def yearly_filings(filings: DataFrame, columns: list[str]) -> DataFrame:
    """The filing received last of each organization and tax year, so that amended returns replace earlier ones.

    Returns ``ein``, ``org_name`` (upper case, without outer spaces), ``tax_yr`` and ``columns``.  One aggregate with
    partial results finds them; no organization's filings have to be sorted.
    """
    rows = filings.withColumn("org_name", F.upper(F.trim("name_org")))
    last = F.max_by(F.struct(*columns), F.struct("received_ts", "row_id")).alias("_last")
    return rows.groupBy(*ORGANIZATION, "tax_yr").agg(last).select(*ORGANIZATION, "tax_yr", "_last.*")


def build_volunteer_trend(filings: DataFrame) -> DataFrame:
    """Volunteers per activity group and tax year, and those of organizations that also reported the year before.

    Sums are taken per ``ein`` and year before the group is joined, so an umbrella organization adds a row a year.
    """
    reported = yearly_filings(filings, [LABEL]).where(nonzero(LABEL))
    last = Window.partitionBy(*ORGANIZATION).orderBy("tax_yr")
    follows = F.lag("tax_yr").over(last) == F.col("tax_yr") - 1
    reported = reported.withColumn("_before", F.when(follows, F.lag(LABEL).over(last)))
    returning = F.col("_before").isNotNull()

    def total(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    yearly = reported.groupBy("ein", "tax_yr").agg(
        F.count("*").alias("organizations"), total(LABEL).alias("total_volunteers"), F.count_if(returning).alias("returning"),
        total(F.when(returning, F.col(LABEL))).alias("returning_volunteers"), total("_before").alias("returning_before"))
    codes = R.pick_code_pair(R.reporting(filings), pick="last").select("ein", "ntee_code_nccs")
    sums = ["organizations", "total_volunteers", "returning", "returning_volunteers", "returning_before"]
    grouped = yearly.join(codes, "ein", "left").groupBy(major_group("ntee_code_nccs").alias("major_group"), "tax_yr")
    return grouped.agg(*[F.sum(c).alias(c) for c in sums])


def volunteer_trend_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How volunteering changes from year to year in each activity group, also like for like."""
    return build_volunteer_trend(tables.filings(spark, data_dir))

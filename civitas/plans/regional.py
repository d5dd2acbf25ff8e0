"""Regional extracts: latest cleaned filing per organization in two city areas, or in each area of a list.

The areas and their cities come from the ``area_cities`` table, a small
dimension that is broadcast after a size check.  City and state are matched
case-insensitively but without trimming, as the filings deliver them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.columns import age_from_year, major_group
from civitas.operators import relational as R
from civitas.sources import io, tables

AREA_ORDER = ["nj_area", "ny_area"]

# What the regional extract takes from a filing; everything else can be left unread.
EXTRACT_INPUTS = ["row_id", "ein", "name_org", "tax_yr", "city", "state", "volunteer_tot_ct", "formation_yr",
                  "ntee_code_nccs", "ntee_description_nccs"]


def area_rows(filings: DataFrame, cities: DataFrame) -> DataFrame:
    """Filings whose upper-cased state is an area's state and lower-cased city one of that area's cities."""
    dim = io.checked_broadcast(cities.select(F.col("city").alias("_city"), F.col("state").alias("_state"), "area"))
    cond = (F.lower(F.col("city")) == F.col("_city")) & (F.upper(F.col("state")) == F.col("_state"))
    return filings.join(dim, cond, "inner").drop("_city", "_state")


def per_state_name_year(rows: DataFrame) -> DataFrame:
    """Per upper-cased state, one row per exact (name_org, tax_yr): the earliest arrived."""
    return R.one_per_group(rows.withColumn("_st", F.upper("state")), ["_st", "name_org", "tax_yr"]).drop("_st")


def latest_in_area(rows: DataFrame) -> DataFrame:
    """Rows of each organization's greatest tax year within its area; ties stay."""
    return R.latest_with_ties(rows, key=["area", "ein"])


def prefer_first_area(rows: DataFrame) -> DataFrame:
    """One row per ein: NJ-area rows before NY-area rows, then the earliest arrival."""
    prio = F.when(F.col("area") == AREA_ORDER[0], 0).otherwise(1)
    return R.first_per_group(rows.where(F.col("ein").isNotNull()), "ein", [prio.asc(), F.col("row_id").asc()])


def area_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All years of area filings, one row per state, name and tax year (the extract's code history)."""
    rows = per_state_name_year(area_rows(tables.filings(spark, data_dir), tables.area_cities(spark, data_dir)))
    return rows.select("row_id", "area", "ein", "name_org", "tax_yr", "city", "state", "ntee_code_nccs",
                       "ntee_description_nccs")


def union_area_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NJ and NY parts of the deduplicated area filings appended by column name, every row kept."""
    rows = per_state_name_year(area_rows(tables.filings(spark, data_dir), tables.area_cities(spark, data_dir)))
    sel = ["row_id", "ein", "name_org", "tax_yr", F.upper("state").alias("state"), "city"]
    nj = rows.where(F.upper("state") == "NJ").select(*sel)
    ny = rows.where(F.upper("state") == "NY").select(*sel)
    return R.union_all(nj, ny)


def area_union_prefer_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's latest filings combined into one row per organization, the NJ area winning."""
    rows = area_rows(tables.filings(spark, data_dir), tables.area_cities(spark, data_dir))
    latest = latest_in_area(rows.where(F.col("ein").isNotNull() & F.col("tax_yr").isNotNull()))
    return prefer_first_area(latest).select("row_id", "ein", "area", "tax_yr", "name_org", "city", "state")


def focus_city_rows(filings: DataFrame, cities: DataFrame) -> DataFrame:
    """Contact rows of the focus city: NJ filings of that city, one per exact name and tax year."""
    focus = io.checked_broadcast(cities.where(F.col("focus")).select(F.col("city").alias("_city")))
    rows = filings.where(F.upper("state") == "NJ").join(focus, F.lower(F.col("city")) == F.col("_city"), "left_semi")
    return R.one_per_group(rows, ["name_org", "tax_yr"]).select(
        "ein", "name_org", "tax_yr", "phone", "address", "city", "formation_yr")


def focus_city_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focus city's contact list, written as table ``focus_city_contacts``."""
    rows = focus_city_rows(tables.filings(spark, data_dir), tables.area_cities(spark, data_dir))
    return io.write_table(rows, "focus_city_contacts")


def build_regional_extract(filings: DataFrame, cities: DataFrame, stage: bool = False) -> DataFrame:
    """Latest deduplicated filing per organization in the areas, cleaned.

    Steps: area rows; per state one row per name and year (staged per state when
    ``stage``); latest year per organization within each area; one row per
    organization with NJ first; the first distinct code pair of the
    organization's deduplicated rows; then flags and the organization age, where
    every age equal to the column's maximum is replaced by 24.
    """
    dedup = per_state_name_year(area_rows(filings, cities))
    if stage:
        parts = [io.stage_table(dedup.where(F.upper("state") == s), f"area_filings_{s.lower()}") for s in ("NJ", "NY")]
        dedup = R.union_all(*parts)
    return build_regional_extract_from_area_rows(dedup)


def chosen_filings(dedup: DataFrame) -> DataFrame:
    """The filing kept of each organization, with the first distinct code pair of its deduplicated rows."""
    latest = latest_in_area(dedup.where(F.col("ein").isNotNull() & F.col("tax_yr").isNotNull()))
    return R.backfill_from_history(prefer_first_area(latest), dedup, pick="first")


def build_regional_extract_from_area_rows(dedup: DataFrame) -> DataFrame:
    """The extract from area rows already reduced to one row per state, name and tax year."""
    dedup = dedup.persist()
    rows = chosen_filings(dedup).select(
        "ein", "name_org", "tax_yr", "volunteer_tot_ct",
        (F.upper("state") == "NY").alias("is_ny"),
        "ntee_code_nccs",
        major_group("ntee_code_nccs").alias("major_group"),
        age_from_year("formation_yr", "tax_yr", 2018).cast("int").alias("formation_dur"),
    ).persist()
    top = rows.agg(F.max("formation_dur").alias("m")).first()["m"]
    return rows.withColumn(
        "formation_dur", F.when(F.col("formation_dur") == F.lit(top), F.lit(24)).otherwise(F.col("formation_dur"))
    )


def regional_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional extract, written as a table, with per-state stages and the focus-city contacts as side output."""
    f = tables.filings(spark, data_dir)
    cities = tables.area_cities(spark, data_dir)
    io.write_table(focus_city_rows(f, cities), "focus_city_contacts")
    return io.write_table(build_regional_extract(f, cities, stage=True), "regional_extract")


def build_outreach_list(filings: DataFrame, cities: DataFrame) -> DataFrame:
    """Contact, activity and size of the extract's organizations whose kept filing reports volunteers.

    Contact columns are as filed; missing and NaN amounts count as 0.
    """
    rows = R.reporting(chosen_filings(per_state_name_year(area_rows(filings, cities))))

    def amount(c: str):
        return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c)

    return rows.select(
        "ein", "name_org", "tax_yr", "phone", "address", "city", "state", "ntee_description_nccs",
        F.coalesce("employee_tot_ct", F.lit(0)).alias("employee_tot_ct"), "volunteer_tot_ct",
        amount("rev_tot_prioryr"), amount("rev_tot_curyr"))


def area_outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to call in the two areas: organizations with volunteers, written as table ``area_outreach_list``."""
    rows = build_outreach_list(tables.filings(spark, data_dir), tables.area_cities(spark, data_dir))
    return io.write_table(rows, "area_outreach_list")


def build_area_extracts(filings: DataFrame, areas: DataFrame) -> DataFrame:
    """One cleaned row per area and organization, for any list of ``areas`` (``area``, ``state``, ``cities``).

    Areas don't affect each other: a filing counts in every area that lists its city, names and years are deduplicated
    within the area, and the largest age, which stands for a missing one, is the area's own.  An organization's latest
    filing and its first code come from one aggregate, so no organization's history is collected anywhere.
    """
    cities = areas.select("area", F.upper("state").alias("_state"), F.explode("cities").alias("_city"))
    cities = io.checked_broadcast(cities.withColumn("_city", F.lower("_city")).distinct())
    here = (F.lower(F.col("city")) == F.col("_city")) & (F.upper(F.col("state")) == F.col("_state"))
    columns = ["row_id", "ein", "name_org", "tax_yr", "city", "state", "volunteer_tot_ct", "formation_yr",
               "ntee_code_nccs", "ntee_description_nccs"]
    rows = R.one_per_group(filings.select(*columns).join(cities, here), ["area", "name_org", "tax_yr"])
    coded = F.col("ntee_code_nccs").isNotNull() & F.col("ntee_description_nccs").isNotNull()
    filing = F.struct("name_org", "tax_yr", F.upper("state").alias("state"), "volunteer_tot_ct",
                      age_from_year("formation_yr", "tax_yr", 2018).cast("int").alias("formation_dur"))
    latest = rows.where(F.col("tax_yr").isNotNull() & F.col("ein").isNotNull()).groupBy("area", "ein").agg(
        F.max_by(filing, F.struct("tax_yr", -F.col("row_id"))).alias("filing"),
        F.min_by("ntee_code_nccs", F.when(coded, F.col("row_id"))).alias("ntee_code_nccs"))
    latest = latest.select("area", "ein", "filing.*", "ntee_code_nccs", major_group("ntee_code_nccs").alias("major_group"))
    oldest = latest.groupBy("area").agg(F.max("formation_dur").alias("_oldest"))
    age = F.when(F.col("formation_dur") == F.col("_oldest"), 24).otherwise(F.col("formation_dur"))
    return latest.join(oldest, "area").select(
        "area", "ein", "name_org", "tax_yr", "state", "volunteer_tot_ct", "ntee_code_nccs", "major_group",
        age.alias("formation_dur"))


def regional_extract_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts of all listed areas, written as table ``regional_extract_by_area`` with a partition for each area."""
    rows = build_area_extracts(tables.filings(spark, data_dir), tables.area_lists(spark, data_dir))
    return io.write_table(rows, "regional_extract_by_area", partition_by=["area"])

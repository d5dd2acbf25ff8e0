"""Declared schemas of the filings warehouse and readers that apply them.

Reading with a declared schema means no inference pass over the files and a
hard failure when a delivery changes type, instead of silently different
results downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

# Money columns of a filing, in delivery order after the count columns.
MONEY_COLUMNS = [
    "gross_receipts", "rev_tot_curyr", "rev_tot_prioryr", "expense_tot_curyr",
    "expense_tot_prioryr", "rev_less_expense_curyr", "rev_less_expense_prioryr",
    "asset_tot_beginyr", "asset_tot_endyr", "liability_tot_beginyr", "liability_tot_endyr",
    "asset_net_beginyr", "asset_net_endyr", "comp_currkeypersons_tot", "cash_noninterest_endyr",
    "savingtempcash_endyr", "pledges_net_endyr", "accountreceivable_net_endyr",
    "invest_publicsec_endyr", "invest_othersec_endyr", "invest_prog_endyr",
    "asset_intangible_endyr", "asset_unrestrictnet_endyr", "asset_temprestrictnet_endyr",
    "asset_permrestrictnet_endyr",
]

FILINGS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", _L, False),
        T.StructField("ein", _S),
        T.StructField("name_org", _S),
        T.StructField("tax_yr", _I),
        T.StructField("tax_date_begin", _S),
        T.StructField("tax_date_end", _S),
        T.StructField("return_type", _S),
        T.StructField("amended_return", _S),
        T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("zip", _S),
        T.StructField("address", _S),
        T.StructField("phone", _S),
        T.StructField("website", _S),
        T.StructField("doing_business_as", _S),
        T.StructField("org_form_association", _S),
        T.StructField("org_form_corp", _S),
        T.StructField("org_form_other_form", _S),
        T.StructField("org_form_trust", _S),
        T.StructField("formation_yr", _I),
        T.StructField("discontinue_dispose25", _S),
        T.StructField("material_diversion", _S),
        T.StructField("local_chapt", _S),
        T.StructField("ntee_code_nccs", _S),
        T.StructField("ntee_description_nccs", _S),
        T.StructField("volunteer_tot_ct", _L),
        T.StructField("voting_memb_ct", _L),
        T.StructField("voting_indepmemb_ct", _L),
        T.StructField("employee_tot_ct", _L),
    ]
    + [T.StructField(c, _D) for c in MONEY_COLUMNS]
)

CODE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("row_id", _L, False),
        T.StructField("ein", _S),
        T.StructField("tax_yr", _I),
        T.StructField("ntee_code_nccs", _S),
        T.StructField("ntee_description_nccs", _S),
    ]
)

CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", _L, False),
        T.StructField("ein", _S),
        T.StructField("name_org", _S),
        T.StructField("tax_yr", _I),
        T.StructField("address", _S),
        T.StructField("phone", _S),
        T.StructField("city", _S),
        T.StructField("state", _S),
        T.StructField("ntee_code_nccs", _S),
    ]
)

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("address_key", _S),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
    ]
)

ACTIVITY_GROUPS_SCHEMA = T.StructType(
    [T.StructField("code", _S), T.StructField("label", _S), T.StructField("color", _S)]
)

AREA_CITIES_SCHEMA = T.StructType(
    [
        T.StructField("city", _S),
        T.StructField("area", _S),
        T.StructField("state", _S),
        T.StructField("focus", T.BooleanType()),
        T.StructField("center_lat", _D),
        T.StructField("center_lon", _D),
    ]
)

AREA_LISTS_SCHEMA = T.StructType(
    [T.StructField("area", _S), T.StructField("state", _S), T.StructField("cities", T.ArrayType(_S))]
)

SCHEMAS = {
    "filings": FILINGS_SCHEMA,
    "code_history": CODE_HISTORY_SCHEMA,
    "contacts": CONTACTS_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "activity_groups": ACTIVITY_GROUPS_SCHEMA,
    "area_cities": AREA_CITIES_SCHEMA,
    "area_lists": AREA_LISTS_SCHEMA,
}

FILINGS_COLUMNS = [f.name for f in FILINGS_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table below a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def clean_name(name: str) -> str:
    """Column names with dots break ``select`` and ``VectorAssembler``; use underscores."""
    return name.replace(".", "_").strip()


def scan_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a whole table with its declared schema; dots in names become underscores."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    renames = {c: clean_name(c) for c in df.columns if clean_name(c) != c}
    return df.withColumnsRenamed(renames) if renames else df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column; other columns untouched."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not doubles:
        return df
    return df.select(
        *[
            F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)).alias(c) if c in doubles else F.col(c)
            for c in df.columns
        ]
    )


def filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "filings")


def code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "code_history")


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "contacts")


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "gazetteer")


def activity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "activity_groups")


def area_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "area_cities")


def area_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "area_lists")

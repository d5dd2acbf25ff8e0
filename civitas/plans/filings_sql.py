"""DuckDB SQL stating what the filings jobs return, over views named like the tables."""

from civitas.sources.tables import FILINGS_COLUMNS

REPORTING_ROWS_SQL = "SELECT * FROM filings WHERE coalesce(volunteer_tot_ct, 0) <> 0"

LATEST_WITH_TIES_SQL = """
SELECT * FROM filings f
WHERE ein IS NOT NULL AND tax_yr IS NOT NULL
  AND tax_yr = (SELECT max(tax_yr) FROM filings g WHERE g.ein = f.ein)
"""

LATEST_PER_ORG_SQL = """
SELECT * FROM filings WHERE ein IS NOT NULL AND tax_yr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ein ORDER BY tax_yr DESC, row_id) = 1
"""

ONE_PER_NAME_YEAR_SQL = """
SELECT * FROM filings
QUALIFY row_number() OVER (PARTITION BY name_org, tax_yr ORDER BY row_id) = 1
"""

DISTINCT_CONTENT_SQL = f"""
SELECT * FROM filings
QUALIFY row_number() OVER (PARTITION BY {", ".join(c for c in FILINGS_COLUMNS if c != "row_id")} ORDER BY row_id) = 1
"""

_LATEST = f"latest AS ({LATEST_PER_ORG_SQL})"
_PAIRS = """pairs AS (
  SELECT ein, ntee_code_nccs AS code, ntee_description_nccs AS descr, min(row_id) AS first_row
  FROM code_history
  WHERE ein IS NOT NULL AND ntee_code_nccs IS NOT NULL AND ntee_description_nccs IS NOT NULL
  GROUP BY ALL)"""

BACKFILL_FIRST_SQL = f"""
WITH {_LATEST}, {_PAIRS},
picked AS (SELECT ein, arg_min(code, first_row) AS code, arg_min(descr, first_row) AS descr FROM pairs GROUP BY ein)
SELECT l.ein, l.tax_yr, p.code AS ntee_code_nccs, p.descr AS ntee_description_nccs
FROM latest l LEFT JOIN picked p USING (ein)
"""

BACKFILL_LAST_SQL = f"""
WITH {_LATEST}, {_PAIRS},
picked AS (SELECT ein, arg_max(code, first_row) AS code, arg_max(descr, first_row) AS descr FROM pairs GROUP BY ein)
SELECT l.ein, l.tax_yr, p.code AS ntee_code_nccs, p.descr AS ntee_description_nccs
FROM latest l LEFT JOIN picked p USING (ein)
"""

BACKFILL_NEWEST_SQL = f"""
WITH {_LATEST},
hist AS (
  SELECT ein, ntee_code_nccs AS code, ntee_description_nccs AS descr FROM code_history
  WHERE ein IS NOT NULL AND ntee_code_nccs IS NOT NULL AND ntee_description_nccs IS NOT NULL AND tax_yr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ein ORDER BY tax_yr DESC, row_id) = 1)
SELECT l.ein, l.tax_yr, h.code AS ntee_code_nccs, h.descr AS ntee_description_nccs
FROM latest l LEFT JOIN hist h USING (ein)
"""

ORG_CODE_PAIRS_SQL = """
SELECT ein, ntee_code_nccs, ntee_description_nccs, min(row_id) AS first_row_id, count(*) AS rows
FROM code_history
WHERE ein IS NOT NULL AND ntee_code_nccs IS NOT NULL AND ntee_description_nccs IS NOT NULL
GROUP BY ALL
"""

DROP_MAX_VOLUNTEERS_SQL = f"""
WITH {_LATEST}
SELECT ein, tax_yr, volunteer_tot_ct FROM latest
WHERE volunteer_tot_ct IS NULL OR volunteer_tot_ct <> (SELECT max(volunteer_tot_ct) FROM latest)
"""

# Reporting rows, their latest row per organization and the last distinct code pair among them.
_REPORTING_LATEST_CODED = """
rep AS (SELECT * FROM filings WHERE coalesce(volunteer_tot_ct, 0) <> 0),
latest AS (
  SELECT * FROM rep WHERE ein IS NOT NULL AND tax_yr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ein ORDER BY tax_yr DESC, row_id) = 1),
rpairs AS (
  SELECT ein, ntee_code_nccs AS code, ntee_description_nccs AS descr, min(row_id) AS first_row
  FROM rep WHERE ein IS NOT NULL AND ntee_code_nccs IS NOT NULL AND ntee_description_nccs IS NOT NULL
  GROUP BY ALL),
rpicked AS (SELECT ein, arg_max(code, first_row) AS code FROM rpairs GROUP BY ein),
coded AS (SELECT l.* EXCLUDE (ntee_code_nccs), p.code AS ntee_code_nccs FROM latest l LEFT JOIN rpicked p USING (ein))
"""

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NUMS = ["gross_receipts", "voting_memb_ct", "voting_indepmemb_ct", "employee_tot_ct", "rev_tot_curyr",
         "expense_tot_curyr", "rev_less_expense_curyr", "asset_tot_endyr", "asset_net_endyr"]


def _num(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}"


_GROUP = "CASE WHEN upper(substr(ntee_code_nccs, 1, 1)) BETWEEN 'A' AND 'Z' AND length(upper(substr(ntee_code_nccs, 1, 1))) = 1 THEN upper(substr(ntee_code_nccs, 1, 1)) ELSE 'Z' END"

CLEAN_FILINGS_SQL = f"""
WITH {_REPORTING_LATEST_CODED},
dedup AS (SELECT * FROM coded QUALIFY row_number() OVER (PARTITION BY name_org, tax_yr ORDER BY row_id) = 1),
grouped AS (SELECT *, {_GROUP} AS _g FROM dedup)
SELECT ein, name_org, tax_yr, city, state, volunteer_tot_ct,
  {", ".join(f"coalesce({c} IS NOT NULL AND {c} <> '', false) AS {c}" for c in ["org_form_association", "org_form_corp", "org_form_other_form", "org_form_trust"])},
  CAST(2018 - CASE WHEN formation_yr IS NULL OR formation_yr = 0 OR formation_yr > 2018 THEN tax_yr ELSE formation_yr END AS DOUBLE) AS formation_dur,
  {", ".join(_num(c) for c in _NUMS)},
  CASE WHEN local_chapt IS NOT DISTINCT FROM 'yes' THEN 1 ELSE 0 END AS local_chapt,
  {", ".join(f"CASE WHEN _g = '{x}' THEN 1 ELSE 0 END AS code_{x}" for x in _LETTERS)}
FROM grouped
"""

VOLUNTEERS_BY_CATEGORY_SQL = f"""
WITH {_REPORTING_LATEST_CODED},
grp AS (SELECT coalesce(nullif(upper(substr(ntee_code_nccs, 1, 1)), ''), 'Z') AS major_group, volunteer_tot_ct FROM coded),
cut AS (SELECT quantile_cont(volunteer_tot_ct, 0.99) AS q FROM grp)
SELECT major_group, count(*) AS organizations, CAST(sum(volunteer_tot_ct) AS BIGINT) AS total_volunteers,
       quantile_cont(volunteer_tot_ct, 0.5) AS median_volunteers
FROM grp WHERE volunteer_tot_ct < (SELECT q FROM cut)
GROUP BY major_group
"""

VOLUNTEER_QUANTILES_SQL = f"""
WITH {_REPORTING_LATEST_CODED},
q AS (SELECT quantile_cont(volunteer_tot_ct, [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS v FROM latest)
SELECT unnest([0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]::DOUBLE[]) AS p, unnest(v) AS value FROM q
"""

# Exact counts; the approximate job must stay within 2% of them.
ORGS_BY_GROUP_EXACT_SQL = f"""
SELECT {_GROUP} AS major_group, count(DISTINCT ein) AS organizations FROM filings GROUP BY 1
"""

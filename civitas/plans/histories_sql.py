"""DuckDB SQL stating what the jobs over the years return."""

_YEARLY = """
yearly AS (
  SELECT *, upper(trim(name_org)) AS org_name FROM filings
  QUALIFY row_number() OVER (PARTITION BY ein, upper(trim(name_org)), tax_yr ORDER BY received_ts DESC, row_id DESC) = 1)
"""

VOLUNTEER_TREND_SQL = f"""
WITH {_YEARLY},
reported AS (SELECT ein, org_name, tax_yr, volunteer_tot_ct AS v FROM yearly WHERE coalesce(volunteer_tot_ct, 0) <> 0),
pairs AS (
  SELECT ein, ntee_code_nccs AS code, min(row_id) AS first_row FROM filings
  WHERE coalesce(volunteer_tot_ct, 0) <> 0 AND ntee_code_nccs IS NOT NULL AND ntee_description_nccs IS NOT NULL
  GROUP BY ein, ntee_code_nccs, ntee_description_nccs),
codes AS (SELECT ein, arg_max(code, first_row) AS code FROM pairs GROUP BY ein)
SELECT coalesce(nullif(upper(substr(c.code, 1, 1)), ''), 'Z') AS major_group, r.tax_yr,
       count(*) AS organizations, CAST(sum(r.v) AS BIGINT) AS total_volunteers, count(b.v) AS returning,
       CAST(coalesce(sum(r.v) FILTER (WHERE b.v IS NOT NULL), 0) AS BIGINT) AS returning_volunteers,
       CAST(coalesce(sum(b.v), 0) AS BIGINT) AS returning_before
FROM reported r
LEFT JOIN reported b ON b.ein = r.ein AND b.org_name IS NOT DISTINCT FROM r.org_name AND b.tax_yr = r.tax_yr - 1
LEFT JOIN codes c ON c.ein = r.ein
GROUP BY ALL
"""

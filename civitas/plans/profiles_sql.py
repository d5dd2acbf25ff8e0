"""DuckDB SQL stating what the profile jobs return, over views named like the tables."""

from itertools import combinations

from civitas.plans.filings_sql import CLEAN_FILINGS_SQL

_CLEAN = f"clean AS ({CLEAN_FILINGS_SQL})"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COLS = ["formation_dur", "gross_receipts", "voting_memb_ct", "voting_indepmemb_ct", "employee_tot_ct",
         "rev_tot_curyr", "expense_tot_curyr", "rev_less_expense_curyr", "asset_tot_endyr", "asset_net_endyr",
         "volunteer_tot_ct"]
_FLAGS = ["org_form_association", "org_form_corp", "org_form_other_form", "org_form_trust", "local_chapt"] + [
    f"code_{x}" for x in _LETTERS]
_GROUP = "coalesce(" + ", ".join(f"CASE WHEN code_{x} = 1 THEN '{x}' END" for x in _LETTERS) + ")"


def _union(parts):
    return "\nUNION ALL\n".join(parts)


COLUMN_BOUNDS_SQL = f"WITH {_CLEAN}\n" + _union(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"coalesce(bool_or({c} < 0), false) AS has_negative, coalesce(bool_or({c} = 0), false) AS has_zero FROM clean"
    for c in _COLS)

DESCRIBE_SQL = f"WITH {_CLEAN}\n" + _union(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM clean" for c in _COLS)

SKEWNESS_SQL = f"WITH {_CLEAN}\n" + _union(
    f"SELECT '{c}' AS column_name, CASE WHEN m2 = 0 THEN NULL ELSE m3 / pow(m2, 1.5) END AS skewness FROM ("
    f"SELECT avg(pow({c} - mu, 2)) AS m2, avg(pow({c} - mu, 3)) AS m3 FROM clean, "
    f"(SELECT avg({c}) AS mu FROM clean) WHERE {c} IS NOT NULL)" for c in _COLS)

CORRELATION_SQL = f"WITH {_CLEAN}\n" + _union(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0 "
    f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS corr FROM clean"
    for a in _COLS for b in _COLS)

ZERO_COUNTS_SQL = f"WITH {_CLEAN}\n" + _union(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) AS zeros FROM clean"
    for c in _COLS + [f"code_{x}" for x in _LETTERS])

FLAG_COUNTS_SQL = f"WITH {_CLEAN}\n" + _union(
    f"SELECT '{c}' AS flag, count(*) FILTER (WHERE CAST({c} AS INT) = 1) AS true_count FROM clean" for c in _FLAGS)

FLAG_RATES_SQL = f"WITH {_CLEAN}\n" + _union(
    f"SELECT '{c}' AS flag, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE CAST({c} AS INT) = 1) "
    f"/ count(*) END AS rate_pct FROM clean" for c in _FLAGS)

CATEGORY_COUNTS_SQL = f"WITH {_CLEAN}\nSELECT {_GROUP} AS major_group, count(*) AS organizations FROM clean GROUP BY 1"

_BOUNDS = _union(
    f"SELECT '{c}' AS column_name, CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo, "
    f"CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi FROM clean" for c in _COLS)
_LONG = _union(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM clean" for c in _COLS)

FEATURE_HISTOGRAMS_SQL = f"""
WITH {_CLEAN}, bounds AS ({_BOUNDS}), long AS ({_LONG}),
binned AS (
  SELECT l.column_name, least(greatest(CAST(floor((v - lo) / (hi - lo) * 10) AS INT) + 1, 1), 10) AS bin
  FROM long l JOIN bounds b USING (column_name) WHERE v IS NOT NULL),
counts AS (SELECT column_name, bin, count(*) AS rows FROM binned GROUP BY ALL),
grid AS (SELECT column_name, CAST(i AS INT) AS bin, lo + (hi - lo) * (i - 1) / 10 AS lower, lo + (hi - lo) * i / 10 AS upper
         FROM bounds, range(1, 11) t(i) WHERE lo IS NOT NULL)
SELECT g.column_name, g.bin, g.lower, g.upper, coalesce(c.rows, 0) AS rows
FROM grid g LEFT JOIN counts c USING (column_name, bin)
"""


def _bin(c: str) -> str:
    lo = f"(SELECT lo FROM bounds WHERE column_name = '{c}')"
    hi = f"(SELECT hi FROM bounds WHERE column_name = '{c}')"
    return f"least(greatest(CAST(floor(({c} - {lo}) / ({hi} - {lo}) * 10) AS INT) + 1, 1), 10)"


FEATURE_PAIR_GRID_SQL = f"WITH {_CLEAN}, bounds AS ({_BOUNDS})\n" + _union(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_bin(a)} AS bin_a, {_bin(b)} AS bin_b, count(*) AS rows FROM clean "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2, 3, 4" for a, b in combinations(_COLS, 2))

FACETED_PAIR_GRID_SQL = f"WITH {_CLEAN}, bounds AS ({_BOUNDS})\n" + _union(
    f"SELECT {_GROUP} AS major_group, '{a}' AS feature, {_bin(a)} AS bin_feature, {_bin('volunteer_tot_ct')} AS bin_volunteers, "
    f"count(*) AS rows FROM clean WHERE {a} IS NOT NULL AND volunteer_tot_ct IS NOT NULL GROUP BY 1, 2, 3, 4"
    for a in _COLS[:-1])

GROUP_QUARTILES_SQL = f"""
WITH {_CLEAN}
SELECT {_GROUP} AS major_group, count(*) AS organizations, CAST(min(volunteer_tot_ct) AS DOUBLE) AS min,
  quantile_cont(volunteer_tot_ct, 0.25) AS q25, quantile_cont(volunteer_tot_ct, 0.5) AS median,
  quantile_cont(volunteer_tot_ct, 0.75) AS q75, CAST(max(volunteer_tot_ct) AS DOUBLE) AS max
FROM clean GROUP BY 1
"""

GROUP_VALUES_SQL = f"""
WITH {_CLEAN}
SELECT {_GROUP} AS major_group, volunteer_tot_ct, count(*) AS organizations FROM clean GROUP BY 1, 2
"""

BOX_STATS_SQL = f"""
WITH {_CLEAN}, g AS (SELECT {_GROUP} AS major_group, CAST(volunteer_tot_ct AS DOUBLE) AS v FROM clean),
q AS (SELECT major_group, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM g GROUP BY 1)
SELECT major_group, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM g JOIN q USING (major_group) WHERE v IS NOT NULL GROUP BY major_group, q1, median, q3
"""

EXTREME_ROWS_SQL = f"""
WITH {_CLEAN}
SELECT 'max' AS side, ein, name_org, tax_yr, city, state, volunteer_tot_ct, employee_tot_ct FROM clean
WHERE volunteer_tot_ct = (SELECT max(volunteer_tot_ct) FROM clean)
UNION ALL
SELECT 'min' AS side, ein, name_org, tax_yr, city, state, volunteer_tot_ct, employee_tot_ct FROM clean
WHERE volunteer_tot_ct = (SELECT min(volunteer_tot_ct) FROM clean)
"""

INDICATORS_TO_ROWS_SQL = f"WITH {_CLEAN}\n" + _union(
    f"SELECT ein, '{x}' AS major_group, volunteer_tot_ct FROM clean WHERE code_{x} = 1" for x in _LETTERS)

CAPPED_AGE_SQL = f"""
WITH {_CLEAN}
SELECT ein, tax_yr, CAST(CASE WHEN formation_dur > 800 THEN 2020 - tax_yr ELSE formation_dur END AS DOUBLE) AS formation_dur
FROM clean
"""

TOP_VOLUNTEERS_SQL = f"""
WITH {_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY volunteer_tot_ct DESC, ein) AS INT) AS rank, ein, name_org, volunteer_tot_ct
FROM clean ORDER BY volunteer_tot_ct DESC, ein LIMIT 10
"""

LABEL_GROUPS_SQL = f"""
WITH {_CLEAN}
SELECT c.ein, c.major_group, a.label, a.color
FROM (SELECT ein, {_GROUP} AS major_group FROM clean) c LEFT JOIN activity_groups a ON a.code = c.major_group
"""

VOLUNTEER_STRATA_SQL = f"""
WITH {_CLEAN}
SELECT ein, volunteer_tot_ct,
  CAST(CASE WHEN volunteer_tot_ct > 5000 THEN 5 WHEN volunteer_tot_ct > 100 THEN 4 WHEN volunteer_tot_ct > 50 THEN 3
            WHEN volunteer_tot_ct > 10 THEN 2 WHEN volunteer_tot_ct > 0 THEN 1 END AS INT) AS stratum
FROM clean
"""

SAMPLE_ORGANIZATIONS_SQL = f"""
WITH {_CLEAN}
SELECT ein, name_org, volunteer_tot_ct FROM clean
ORDER BY sha256('42:sample:' || ein), ein LIMIT 15
"""

GROUP_DENSITY_SQL = f"""
WITH {_CLEAN},
kept AS (SELECT {_GROUP} AS major_group, CAST(volunteer_tot_ct AS DOUBLE) AS v FROM clean
         WHERE volunteer_tot_ct < (SELECT quantile_cont(volunteer_tot_ct, 0.99) FROM clean)),
stats AS (SELECT major_group, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
          FROM kept GROUP BY major_group HAVING min(v) < max(v)),
points AS (SELECT *, lo + i * (hi - lo) / 99 AS x FROM stats, (SELECT CAST(unnest(range(100)) AS INT) AS i))
SELECT p.major_group, p.i, p.x, avg(exp(-pow((p.x - k.v) / p.h, 2) / 2)) / (any_value(p.h) * sqrt(2 * pi())) AS density
FROM points p JOIN kept k USING (major_group) GROUP BY p.major_group, p.i, p.x
"""

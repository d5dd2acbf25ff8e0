"""DuckDB SQL stating what the regional and focus-city jobs return."""

_AREA_ROWS = """
area_rows AS (
  SELECT f.*, c.area FROM filings f JOIN area_cities c ON lower(f.city) = c.city AND upper(f.state) = c.state),
dedup AS (
  SELECT * FROM area_rows QUALIFY row_number() OVER (PARTITION BY upper(state), name_org, tax_yr ORDER BY row_id) = 1)
"""

AREA_FILINGS_SQL = f"""
WITH {_AREA_ROWS}
SELECT row_id, area, ein, name_org, tax_yr, city, state, ntee_code_nccs, ntee_description_nccs FROM dedup
"""

UNION_AREA_FILINGS_SQL = f"""
WITH {_AREA_ROWS}
SELECT row_id, ein, name_org, tax_yr, upper(state) AS state, city FROM dedup WHERE upper(state) = 'NJ'
UNION ALL
SELECT row_id, ein, name_org, tax_yr, upper(state) AS state, city FROM dedup WHERE upper(state) = 'NY'
"""

AREA_UNION_PREFER_FIRST_SQL = """
WITH area_rows AS (
  SELECT f.*, c.area FROM filings f JOIN area_cities c ON lower(f.city) = c.city AND upper(f.state) = c.state
  WHERE f.ein IS NOT NULL AND f.tax_yr IS NOT NULL),
latest AS (SELECT * FROM area_rows a WHERE tax_yr = (SELECT max(tax_yr) FROM area_rows b WHERE b.ein = a.ein AND b.area = a.area))
SELECT row_id, ein, area, tax_yr, name_org, city, state FROM latest
QUALIFY row_number() OVER (PARTITION BY ein ORDER BY CASE WHEN area = 'nj_area' THEN 0 ELSE 1 END, row_id) = 1
"""

FOCUS_CITY_CONTACTS_SQL = """
SELECT ein, name_org, tax_yr, phone, address, city, formation_yr FROM filings
WHERE upper(state) = 'NJ' AND lower(city) IN (SELECT city FROM area_cities WHERE focus)
QUALIFY row_number() OVER (PARTITION BY name_org, tax_yr ORDER BY row_id) = 1
"""

REGIONAL_EXTRACT_SQL = f"""
WITH {_AREA_ROWS},
valid AS (SELECT * FROM dedup WHERE ein IS NOT NULL AND tax_yr IS NOT NULL),
latest AS (SELECT * FROM valid a WHERE tax_yr = (SELECT max(tax_yr) FROM valid b WHERE b.ein = a.ein AND b.area = a.area)),
chosen AS (SELECT * FROM latest
           QUALIFY row_number() OVER (PARTITION BY ein ORDER BY CASE WHEN area = 'nj_area' THEN 0 ELSE 1 END, row_id) = 1),
code AS (SELECT ein, arg_min(ntee_code_nccs, row_id) AS code FROM dedup
         WHERE ein IS NOT NULL AND ntee_code_nccs IS NOT NULL AND ntee_description_nccs IS NOT NULL GROUP BY ein),
rows AS (
  SELECT c.ein, c.name_org, c.tax_yr, c.volunteer_tot_ct, upper(c.state) = 'NY' AS is_ny, k.code AS ntee_code_nccs,
         coalesce(nullif(upper(substr(k.code, 1, 1)), ''), 'Z') AS major_group,
         CAST(2018 - CASE WHEN c.formation_yr IS NULL OR c.formation_yr = 0 THEN c.tax_yr ELSE c.formation_yr END AS INT) AS formation_dur
  FROM chosen c LEFT JOIN code k USING (ein))
SELECT ein, name_org, tax_yr, volunteer_tot_ct, is_ny, ntee_code_nccs, major_group,
       CASE WHEN formation_dur = (SELECT max(formation_dur) FROM rows) THEN 24 ELSE formation_dur END AS formation_dur
FROM rows
"""

AREA_OUTREACH_LIST_SQL = f"""
WITH {_AREA_ROWS},
latest AS (SELECT * FROM dedup a WHERE tax_yr = (SELECT max(tax_yr) FROM dedup b WHERE b.ein = a.ein AND b.area = a.area)),
chosen AS (SELECT * FROM latest
           QUALIFY row_number() OVER (PARTITION BY ein ORDER BY CASE WHEN area = 'nj_area' THEN 0 ELSE 1 END, row_id) = 1),
code AS (SELECT ein, arg_min(ntee_description_nccs, row_id) AS description FROM dedup
         WHERE ntee_code_nccs IS NOT NULL AND ntee_description_nccs IS NOT NULL GROUP BY ein)
SELECT c.ein, c.name_org, c.tax_yr, c.phone, c.address, c.city, c.state, k.description AS ntee_description_nccs,
       coalesce(c.employee_tot_ct, 0) AS employee_tot_ct, c.volunteer_tot_ct,
       CASE WHEN isnan(c.rev_tot_prioryr) THEN 0 ELSE coalesce(c.rev_tot_prioryr, 0) END AS rev_tot_prioryr,
       CASE WHEN isnan(c.rev_tot_curyr) THEN 0 ELSE coalesce(c.rev_tot_curyr, 0) END AS rev_tot_curyr
FROM chosen c LEFT JOIN code k USING (ein) WHERE coalesce(c.volunteer_tot_ct, 0) <> 0
"""

REGIONAL_EXTRACT_BY_AREA_SQL = """
WITH cities AS (SELECT DISTINCT area, upper(state) AS st, lower(unnest(cities)) AS ct FROM area_lists),
dedup AS (
  SELECT f.*, c.area FROM filings f JOIN cities c ON lower(f.city) = c.ct AND upper(f.state) = c.st
  QUALIFY row_number() OVER (PARTITION BY c.area, f.name_org, f.tax_yr ORDER BY f.row_id) = 1),
latest AS (SELECT * FROM dedup QUALIFY row_number() OVER (PARTITION BY area, ein ORDER BY tax_yr DESC, row_id) = 1),
code AS (SELECT area, ein, arg_min(ntee_code_nccs, row_id) AS code FROM dedup
         WHERE ntee_code_nccs IS NOT NULL AND ntee_description_nccs IS NOT NULL GROUP BY area, ein),
rows AS (
  SELECT l.*, k.code, CAST(2018 - CASE WHEN formation_yr IS NULL OR formation_yr = 0 THEN tax_yr ELSE formation_yr END AS INT) AS age
  FROM latest l LEFT JOIN code k USING (area, ein))
SELECT area, ein, name_org, tax_yr, upper(state) AS state, volunteer_tot_ct, code AS ntee_code_nccs,
       coalesce(nullif(upper(substr(code, 1, 1)), ''), 'Z') AS major_group,
       CASE WHEN age = max(age) OVER (PARTITION BY area) THEN 24 ELSE age END AS formation_dur
FROM rows
"""

"""DuckDB SQL stating what the contact-map jobs return."""


def title_case_sql(s: str) -> str:
    """Title case in DuckDB: upper-case a character after a non-letter, lower-case the rest."""
    return (f"CASE WHEN {s} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({s}) + 1), lambda i: "
            f"CASE WHEN i = 1 OR NOT regexp_matches(substr({s}, i - 1, 1), '\\p{{L}}') THEN upper(substr({s}, i, 1)) "
            f"ELSE lower(substr({s}, i, 1)) END), '') END")


_STREET = "'^(.*(Street|St|Ave|Avenue|Hudson|Highway|Terrace|Rd|Towers|Rm/St|Chapter|Inc))'"
_ORDINALS = [("First", "1st"), ("Second", "2nd"), ("Third", "3rd"), ("Fourth", "4th"), ("Fifth", "5th"),
             ("Sixth", "6th"), ("Seventh", "7th"), ("Eighth", "8th"), ("Ninth", "9th")]


def _ordinals(s: str) -> str:
    for word, num in _ORDINALS:
        s = f"replace({s}, '{word}', '{num}')"
    return s


_FOCUS = f"focus AS (SELECT {title_case_sql('city')} AS city_title, center_lat, center_lon FROM area_cities WHERE focus)"

_NORMALIZED = f"""
t AS (SELECT c.*, {title_case_sql('trim(address)')} AS t_addr, {title_case_sql('name_org')} AS t_name FROM contacts c),
n AS (SELECT t.*, CASE WHEN contains(t_addr, 'Po Box') THEN t_name ELSE t_addr END AS disp FROM t),
normalized AS (
  SELECT n.*, {_ordinals(f"coalesce(nullif(regexp_extract(disp, {_STREET}, 1), ''), disp) || ', ' || (SELECT city_title FROM focus) || ', Nj'")} AS address_code
  FROM n)
"""

NORMALIZE_ADDRESSES_SQL = f"""
WITH {_FOCUS}, {_NORMALIZED}
SELECT row_id, ein, disp AS address, address_code FROM normalized
"""

GEOCODE_ADDRESSES_SQL = f"""
WITH {_FOCUS}, {_NORMALIZED}, keys AS (SELECT DISTINCT address_code FROM normalized)
SELECT k.address_code, g.latitude, g.longitude, g.address_key IS NOT NULL AS matched
FROM keys k LEFT JOIN gazetteer g ON g.address_key = lower(k.address_code)
"""

_LAST = """
last AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY ein ORDER BY row_id DESC) = 1),
hist AS (SELECT ein, arg_max(ntee_code_nccs, row_id) AS h_code FROM code_history WHERE ein IS NOT NULL GROUP BY ein),
coded AS (SELECT l.* EXCLUDE (ntee_code_nccs), coalesce(l.ntee_code_nccs, h.h_code) AS ntee_code_nccs
          FROM last l LEFT JOIN hist h USING (ein))
"""

CONTACT_CODE_LOOKUP_SQL = f"WITH {_LAST}\nSELECT ein, name_org, address, phone, ntee_code_nccs FROM coded"

LAST_CONTACT_SQL = "SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY ein ORDER BY row_id DESC) = 1"

_MARKERS = f"""
{_FOCUS}, {_LAST},
t AS (SELECT c.*, {title_case_sql('trim(address)')} AS t_addr, {title_case_sql('name_org')} AS t_name FROM coded c),
n AS (SELECT t.*, CASE WHEN contains(t_addr, 'Po Box') THEN t_name ELSE t_addr END AS disp FROM t),
normalized AS (
  SELECT n.*, {_ordinals(f"coalesce(nullif(regexp_extract(disp, {_STREET}, 1), ''), disp) || ', ' || (SELECT city_title FROM focus) || ', Nj'")} AS address_code
  FROM n),
markers AS (
  SELECT m.ein, m.t_name AS name_org, m.disp AS address, m.address_code, coalesce(m.phone, 'N/A') AS phone,
         coalesce(nullif(upper(substr(m.ntee_code_nccs, 1, 1)), ''), 'Z') AS code, a.label, a.color,
         concat_ws('  ', m.t_name, m.disp, coalesce(m.phone, 'N/A')) AS popup,
         coalesce(g.latitude, (SELECT center_lat FROM focus)) AS latitude,
         coalesce(g.longitude, (SELECT center_lon FROM focus)) AS longitude,
         g.address_key IS NOT NULL AS matched
  FROM normalized m
  LEFT JOIN gazetteer g ON g.address_key = lower(m.address_code)
  LEFT JOIN activity_groups a ON a.code = coalesce(nullif(upper(substr(m.ntee_code_nccs, 1, 1)), ''), 'Z'))
"""

CONTACT_MAP_SQL = f"WITH {_MARKERS}\nSELECT * FROM markers"

MAP_LEGEND_SQL = f"WITH {_MARKERS}\nSELECT code, label, color, count(*) AS markers FROM markers GROUP BY ALL"

GEOCODE_COVERAGE_SQL = f"""WITH {_MARKERS}
SELECT code, label, count(*) AS organizations, count(*) FILTER (WHERE matched) AS matched,
       count(*) FILTER (WHERE matched) / count(*) AS share
FROM markers GROUP BY ALL"""

MARKER_CLUSTERS_SQL = f"""WITH {_MARKERS},
tiles AS (SELECT *, CAST(floor((longitude + 180) / 360 * 32768) AS INT) AS tile_x,
  CAST(floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 32768) AS INT) AS tile_y FROM markers)
SELECT tile_x, tile_y, count(*) AS markers, avg(latitude) AS latitude, avg(longitude) AS longitude,
       list_sort(list(ein)) AS eins
FROM tiles GROUP BY tile_x, tile_y"""

CONTACT_MAP_DRAFT_SQL = f"""
WITH {_FOCUS}, {_LAST},
d AS (SELECT c.*, address || ', ' || (SELECT city_title FROM focus) || ', NJ' AS address_code FROM coded c)
SELECT d.ein, {title_case_sql('d.name_org')} AS name_org, {title_case_sql('d.address')} AS address, d.address_code,
       coalesce(d.phone, 'N/A') AS phone, coalesce(nullif(upper(substr(d.ntee_code_nccs, 1, 1)), ''), 'Z') AS code,
       a.label, a.color,
       coalesce(g.latitude, (SELECT center_lat FROM focus)) AS latitude,
       coalesce(g.longitude, (SELECT center_lon FROM focus)) AS longitude
FROM d LEFT JOIN gazetteer g ON g.address_key = lower(d.address_code)
LEFT JOIN activity_groups a ON a.code = coalesce(nullif(upper(substr(d.ntee_code_nccs, 1, 1)), ''), 'Z')
"""

TITLE_CASE_NAMES_SQL = f"""
SELECT row_id, {title_case_sql('name_org')} AS name_title, {title_case_sql('address')} AS address_title FROM filings
"""

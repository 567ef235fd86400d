"""DuckDB reference queries that define the expected job results.

Each job has a `<job>.sql` file next to its code, which implements the same logic as simply as possible without regard
for scale. The tests compare the two results. Queries can reference the source tables by name and the CTEs below.
"""

from pathlib import Path


def _parse_double_sql(expr: str) -> str:
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def _parse_integer_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\s*[+-]?[0-9]+\s*') THEN try_cast({expr} AS INTEGER) END"


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d\d?/\d\d?/\d{4} (0?[1-9]|1[012]):[0-5]?\d:[0-5]?\d [AaPp][Mm]"
    value = f"try_strptime(upper({expr}), '%m/%d/%Y %I:%M:%S %p')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '%/0000 %' THEN {value} END"


def _is_valid_point_sql(lat: str, lon: str) -> str:
    return f"coalesce({lat} <> 0 AND {lon} <> 0 AND abs({lat}) <= 90 AND abs({lon}) <= 180, false)"


def _haversine_m_sql(a: str, b: str) -> str:
    haversine = (
        f"pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude))"
        f" * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"
    )
    return f"2 * 6371000 * atan2(sqrt(abs({haversine})), sqrt(abs(1 - ({haversine}))))"


_IS_CLOSED_SQL = "coalesce(status_desc IN ('Adult Arrest', 'Adult Other', 'Juv Arrest', 'Juv Other'), false)"

SHARED_CTES = f"""
listings AS (
    SELECT 'incidents_2010s' AS extract_name, * FROM incidents_2010s
    UNION ALL BY NAME SELECT 'incidents_2020s' AS extract_name, * FROM incidents_2020s),
parsed AS (
    SELECT *, {_parse_timestamp_sql("date_occ")} AS occurred_at, year(occurred_at)::INTEGER AS year,
        {_parse_timestamp_sql("date_rptd")} AS reported_at,
        {_parse_integer_sql("vict_age")} AS age,
        CASE WHEN age < 18 THEN 'Παιδιά' WHEN age < 25 THEN 'Νεαροί ενήλικοι'
             WHEN age < 65 THEN 'Ενήλικοι' WHEN age >= 65 THEN 'Ηλικιωμένοι' END AS age_group,
        coalesce(contains(lower(crm_cd_desc), 'aggravated assault'), false) AS assault,
        {_IS_CLOSED_SQL} AS closed,
        [code FOR code IN string_split(coalesce(mocodes, ''), ' ') IF code <> ''] AS codes,
        {_parse_double_sql("lat")} AS latitude,
        {_parse_double_sql("lon")} AS longitude,
        {_is_valid_point_sql("latitude", "longitude")} AS located
    FROM listings),
area_years AS (
    SELECT year, area_name, count(*) AS total_cases, count(*) FILTER (closed) AS closed_cases,
        100 * closed_cases / total_cases AS close_rate
    FROM parsed WHERE year IS NOT NULL AND area_name IS NOT NULL GROUP BY year, area_name),
report_codes AS (SELECT DISTINCT dr_no, unnest(codes) AS mo_code FROM parsed),
dictionary AS (
    SELECT split_part(line, ' ', 1) AS mo_code,
        CASE WHEN contains(line, ' ') THEN substr(line, strpos(line, ' ') + 1) END AS description
    FROM mo_code_lines),
with_weapons AS (
    SELECT *, coalesce(list_intersect(codes, (
        SELECT list(mo_code) FROM dictionary WHERE regexp_matches(lower(description), 'gun|weapon'))), []) AS weapons
    FROM parsed),
sites AS (
    SELECT station_id, upper(division) AS division, {_parse_double_sql("y")} AS latitude, {_parse_double_sql("x")} AS longitude,
        {_is_valid_point_sql("latitude", "longitude")} AS located
    FROM stations),
site_distances AS (
    SELECT p.latitude, p.longitude, s.station_id, s.division, s.located, {_haversine_m_sql("p", "s")} AS metres
    FROM (SELECT DISTINCT latitude, longitude FROM parsed) p, sites s),
near_own_station AS (
    SELECT p.*, d.division, d.station_id, d.metres / 1000 AS km
    FROM parsed p JOIN (
        SELECT * FROM site_distances WHERE located
        QUALIFY row_number() OVER (PARTITION BY latitude, longitude, division ORDER BY metres, station_id) = 1
    ) d ON d.latitude = p.latitude AND d.longitude = p.longitude AND d.division = upper(p.area_name)
    WHERE p.located),
burglaries AS (
    SELECT dr_no, occurred_at, latitude, longitude, flatten(list(codes) OVER (PARTITION BY dr_no)) AS codes
    FROM parsed WHERE located AND occurred_at IS NOT NULL AND contains(lower(crm_cd_desc), 'burglary')
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY occurred_at, latitude, longitude) = 1),
close_burglaries AS (
    SELECT a.dr_no, b.dr_no AS other_dr_no, date_diff('second', b.occurred_at, a.occurred_at) AS seconds_later,
        list_has_any(a.codes, b.codes) AS share_code
    FROM burglaries a JOIN burglaries b
        ON b.occurred_at BETWEEN a.occurred_at - INTERVAL 14 DAY AND a.occurred_at + INTERVAL 14 DAY
    WHERE a.dr_no <> b.dr_no AND {_haversine_m_sql("a", "b")} <= 200),
updates AS (SELECT DISTINCT *, {_IS_CLOSED_SQL} AS closed FROM status_updates WHERE status_desc IS NOT NULL),
incomes AS (
    SELECT zip_code, community, {_parse_double_sql("translate(estimated_median_income, '$,', '')")} AS income FROM zip_income),
households AS (
    SELECT zip_code, {_parse_integer_sql("total_population")} AS population, {_parse_double_sql("median_age")} AS age,
        {_parse_double_sql("average_household_size")} AS size
    FROM zip_census),
zones AS (
    SELECT zip_code, min(upper(community)) AS community, max(income) FILTER (income > 0) AS income,
        max(population) FILTER (population > 0)::BIGINT AS population, max(age) FILTER (age > 0) AS age,
        max(size) FILTER (size > 0) AS size
    FROM incomes FULL JOIN households USING (zip_code) WHERE zip_code IS NOT NULL GROUP BY zip_code),
zoned AS (
    SELECT * FROM parsed JOIN (
        SELECT {_parse_double_sql("lat")} AS latitude, {_parse_double_sql("lon")} AS longitude, min(zip_code) AS zip_code
        FROM block_zips GROUP BY ALL
    ) USING (latitude, longitude)
    WHERE located)
"""


def find_sql_files() -> dict[str, Path]:
    """Return the paths of all reference `.sql` files, keyed by job name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_query_with_ctes(path: Path) -> str:
    """Load a reference query and prepend the shared CTEs. The query assumes the job's default parameters."""
    return f"WITH {SHARED_CTES} SELECT * FROM (\n{path.read_text(encoding='utf-8')})"

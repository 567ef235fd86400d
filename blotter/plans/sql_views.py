"""Register the sources as temporary views for ad hoc SQL queries."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, year

from blotter.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_time,
)
from blotter.functions.text import tokens
from blotter.functions.vocabulary import is_closed
from blotter.plans.closure.counts import DEFAULT_RULES, ClosureRules
from blotter.session import run_concurrently
from blotter.sources import catalog
from blotter.sources.readers import (
    conform_to_schema,
    find_source,
    read_dictionary,
    read_raw,
    resolve_headers,
)
from blotter.sources.workspace import resolve_run_dir
from blotter.sources.writers import write_parquet

_LOOKUP_TABLES = (
    catalog.STATIONS,
    catalog.INCOME,
    catalog.CENSUS,
    catalog.BLOCK_ZONES,
    catalog.STATUS_UPDATES,
)

# Default statements for `adhoc_sql`: yearly reports per station for each division.
DIVISION_WORKLOAD_SQL = (
    """
    CREATE OR REPLACE TEMPORARY VIEW division_years AS
    SELECT upper(area_name) AS division, year, count(DISTINCT dr_no) AS reports
    FROM incidents WHERE year IS NOT NULL AND area_name IS NOT NULL GROUP BY ALL
    """,
    """
    CREATE OR REPLACE TEMPORARY VIEW division_stations AS
    SELECT upper(division) AS division, count(*) AS stations FROM stations GROUP BY ALL
    """,
    """
    SELECT division, year, reports, coalesce(stations, 0) AS stations, reports / stations AS reports_per_station
    FROM division_years LEFT JOIN division_stations USING (division)
    """,
)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statements: Sequence[str] = DIVISION_WORKLOAD_SQL,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run SQL statements in order against the source views and write the last result as Parquet.

    Earlier statements usually create views for later ones. Views are evaluated lazily, so Spark optimises the chain
    as one query when the last statement runs. See `create_source_views` for the available views.
    """
    if isinstance(statements, str) or not statements:
        raise ValueError("Pass a list of at least one SQL statement")
    create_source_views(spark, data_dir)
    results = [spark.sql(statement) for statement in statements]
    return write_parquet(
        results[-1], resolve_run_dir(spark, output_dir, "adhoc_sql", run_id)
    )


def create_source_views(spark: SparkSession, data_dir: str) -> None:
    """Register each source in `data_dir` as a temporary view of the same name, with the catalog columns it contains.

    Also creates two convenience views: `incidents` (see `create_incidents_view`) and `method_codes`, the dictionary
    parsed into `mo_code` and `description`. Existing views with the same names are replaced.
    """
    view_builders = [
        partial(_create_table_view, table=table)
        for table in _LOOKUP_TABLES
        if find_source(spark, data_dir, table)
    ]
    if find_source(spark, data_dir, catalog.DICTIONARY):
        view_builders.append(_create_dictionary_views)
    if any(find_source(spark, data_dir, extract) for extract in catalog.EXTRACTS):
        view_builders.append(create_incidents_view)
    run_concurrently(
        spark, [partial(build_view, spark, data_dir) for build_view in view_builders]
    )


def create_incidents_view(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = (),
    rules: ClosureRules = DEFAULT_RULES,
) -> None:
    """Register each extract as a temporary view of the same name, and their union as `incidents`.

    `incidents` has `extract_name`, the raw columns (null where an extract lacks one that isn't `required`) and the
    parsed columns `occurred_at`, `year`, `reported_on`, `victim_age`, `closed`, `codes`, `latitude` and `longitude`.
    Column pruning ensures that a query computes only the ones it uses.
    """
    extract_dfs = []
    for extract in catalog.EXTRACTS:
        df = _create_table_view(spark, data_dir, extract, required)
        missing_cols = {
            name: lit(None).cast("string")
            for name in extract.columns
            if name not in df.columns
        }
        extract_dfs.append(
            df.withColumns(missing_cols).select(
                lit(extract.name).alias("extract_name"), *extract.columns
            )
        )
    parsed_cols = {
        "occurred_at": parse_time("date_occ", rules.time_formats),
        "year": year(parse_date("date_occ", rules.time_formats)),
        "reported_on": parse_date("date_rptd", rules.time_formats),
        "victim_age": parse_integer("vict_age"),
        "closed": is_closed("status_desc", rules.closed_statuses),
        "codes": tokens("mocodes"),
        "latitude": parse_number("lat"),
        "longitude": parse_number("lon"),
    }
    reduce(DataFrame.union, extract_dfs).withColumns(
        parsed_cols
    ).createOrReplaceTempView("incidents")


def _create_table_view(
    spark: SparkSession,
    data_dir: str,
    table: catalog.Table,
    required: Sequence[str] = (),
) -> DataFrame:
    raw_df = read_raw(spark, data_dir, table)
    selected_cols = {*resolve_headers(raw_df, table), *required}
    df = conform_to_schema(
        raw_df, table, [name for name in table.columns if name in selected_cols]
    )
    df.createOrReplaceTempView(table.name)
    return df


def _create_dictionary_views(spark: SparkSession, data_dir: str) -> None:
    dictionary = read_dictionary(spark, data_dir)
    dictionary.createOrReplaceTempView("method_codes")
    lines = dictionary.select(concat_ws(" ", "mo_code", "description").alias("line"))
    lines.createOrReplaceTempView(catalog.DICTIONARY_LINES.name)

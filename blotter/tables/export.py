"""Export incidents as CSV for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lpad

from blotter.functions.parsing import parse_date
from blotter.sources.catalog import (
    EARLIER_EXTRACT,
    INCIDENT_COLUMNS,
    INCIDENT_HEADERS,
    LATER_EXTRACT,
)
from blotter.sources.readers import read_table
from blotter.sources.workspace import resolve_output_dir
from blotter.sources.writers import with_raw_headers, write_csv


def export_incidents_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export both extracts as CSV with raw headers, partitioned by year, and return the exported rows.

    The earlier extract overwrites the export and the later one is appended. Rows without a valid date go to the
    `unknown` partition. All values round-trip unchanged, except that empty strings are read back as null.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/incidents_csv"
    year = coalesce(
        lpad(F.year(parse_date("date_occ")).cast("string"), 4, "0"), lit("unknown")
    )
    for extract, mode in ((EARLIER_EXTRACT, "overwrite"), (LATER_EXTRACT, "append")):
        df = read_table(spark, data_dir, extract).withColumn("export_year", year)
        write_csv(
            with_raw_headers(df, extract), folder, mode, partition_by=["export_year"]
        )
    return read_export(spark, folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export, including `export_year`. Its quoting is well-formed, so Spark's built-in CSV reader is safe."""
    schema = ", ".join(
        f"`{name}` string" for name in (*INCIDENT_HEADERS.values(), "export_year")
    )
    df = spark.read.csv(
        folder,
        schema,
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
    )
    return df.toDF(*INCIDENT_COLUMNS, "export_year").select(
        "export_year", *INCIDENT_COLUMNS
    )

"""Build a chronological register of all reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count

from blotter.functions.parsing import parse_time
from blotter.operators.ranking import number_rows
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import resolve_output_dir
from blotter.sources.writers import write_parquet


def incident_register(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Number all reports by earliest occurrence time, nulls last, and write them as sorted Parquet files.

    The output is written by one task per shuffle partition. Reading the files in name order returns the rows sorted
    by `position`. This holds for up to 100,000 partitions, because Spark pads part numbers to five digits.
    """
    reports = (
        read_incidents(spark, data_dir, "dr_no", "date_occ")
        .groupBy("dr_no")
        .agg(
            F.min(parse_time("date_occ")).alias("occurred_at"),
            count("*").alias("listings"),
        )
    )
    register = number_rows(reports, [asc_nulls_last("occurred_at"), "dr_no"])
    return write_parquet(
        register, f"{resolve_output_dir(spark, output_dir)}/incident_register"
    )

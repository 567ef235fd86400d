"""Data quality checks for the status feed: late-arriving updates and conflicts with the extracts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count_if,
    exists,
    floor,
    forall,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
    trim,
    upper,
    when,
)

from blotter.functions.clock import (
    DAY,
    HOUR,
    truncate_to_month,
    time_bucket,
    to_epoch_seconds,
)
from blotter.functions.vocabulary import is_closed
from blotter.operators import quantiles
from blotter.operators.joins import prepare_lookup
from blotter.operators.ranking import first_per_key
from blotter.plans.cases.progress import latest_update_first, read_updates_with_status
from blotter.sources.catalog import LATER_EXTRACT, STATUS_UPDATES
from blotter.sources.readers import read_incidents, read_table
from blotter.sources.workspace import checkpoint

# Watermark delays, in days, for which to count the updates that would be dropped.
_WATERMARKS = {"lost_at_1_day": 1, "lost_at_7_days": 7, "lost_at_30_days": 30}


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure by month how late status updates arrive, to choose a safe watermark for streams that evict state.

    An update's delay is its arrival time minus its event time. Its lag is how far its event time trails the maximum
    event time received before it; a watermark delay shorter than that would drop it. A redelivered update counts once.
    """
    feed = read_table(
        spark, data_dir, STATUS_UPDATES, "update_id", "changed_at", "received_at"
    )
    updates = checkpoint(feed.distinct()).withColumn(
        "month_start", truncate_to_month("received_at")
    )
    with_delay = updates.withColumn("delay", _seconds_since_change("received_at"))
    delay_histogram = quantiles.histogram(with_delay, ["month_start"], "delay")
    delay_stats = delay_histogram.groupBy("month_start").agg(
        F.sum("frequency").alias("updates"),
        quantiles.percentile(50).alias("median_delay_s"),
        quantiles.percentile(99).alias("p99_delay_s"),
        F.max("value").alias("max_delay_s"),
    )
    lag = greatest(_seconds_since_change("newest_before"), lit(0))
    dropped_counts = [
        count_if(lag > days * DAY).alias(name) for name, days in _WATERMARKS.items()
    ]
    with_prior_max = updates.join(
        prepare_lookup(_max_prior_event_time(updates)), "received_at"
    )
    return delay_stats.join(
        with_prior_max.groupBy("month_start").agg(
            F.max(lag).alias("safe_watermark_s"), *dropped_counts
        ),
        "month_start",
    )


def status_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cases whose latest feed status matches none of their statuses in the latest extract containing them.

    `conflict` is `spelling` if only letter case or surrounding spaces differ, `closed_in_feed` or `open_in_feed` if
    the feed disagrees with every extract record on whether the case is closed, and `other` otherwise.
    """
    statuses = sort_array(collect_set("status_desc")).alias("listed_statuses")
    by_extract = (
        read_incidents(spark, data_dir, "dr_no", "status_desc")
        .groupBy("dr_no", "extract_name")
        .agg(statuses)
    )
    latest_records = first_per_key(
        by_extract, ["dr_no"], [col("extract_name") != LATER_EXTRACT.name]
    )
    latest_updates = first_per_key(
        read_updates_with_status(spark, data_dir), ["dr_no"], latest_update_first()
    )

    extract_statuses = col("listed_statuses")
    feed_status = col("status_desc")
    conflict = (
        when(
            exists(
                extract_statuses,
                lambda status: upper(trim(status)) == upper(trim(feed_status)),
            ),
            "spelling",
        )
        .when(
            is_closed(feed_status)
            & ~exists(extract_statuses, lambda status: is_closed(status)),
            "closed_in_feed",
        )
        .when(
            ~is_closed(feed_status)
            & forall(extract_statuses, lambda status: is_closed(status)),
            "open_in_feed",
        )
        .otherwise("other")
    )
    return (
        latest_records.join(latest_updates, "dr_no")
        .filter(
            (size(extract_statuses) > 0)
            & ~array_contains(extract_statuses, feed_status)
        )
        .select(
            *latest_records.columns,
            feed_status.alias("feed_status"),
            "update_id",
            "changed_at",
            conflict.alias("conflict")
        )
    )


def _max_prior_event_time(updates: DataFrame) -> DataFrame:
    """Return, for each `received_at`, the maximum event time received strictly earlier.

    The running maximum is computed within each hour, then combined with the maximum of all preceding hours.
    """
    arrivals = updates.groupBy("received_at").agg(F.max("changed_at").alias("newest"))
    arrivals = arrivals.withColumn(
        "hour", time_bucket(to_epoch_seconds("received_at"), HOUR)
    )

    def max_preceding(partition_by: Column, order_by: str) -> Column:
        return F.max("newest").over(
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    hourly_max = arrivals.groupBy("hour").agg(F.max("newest").alias("newest"))
    prior_hours_max = hourly_max.select(
        "hour", max_preceding(isnull("hour"), "hour").alias("carried")
    )
    max_event_time = greatest("carried", max_preceding(col("hour"), "received_at"))
    return arrivals.join(prior_hours_max, "hour").select(
        "received_at", max_event_time.alias("newest_before")
    )


def _seconds_since_change(time_col: str) -> Column:
    return floor((col(time_col) - col("changed_at")).cast("decimal(20, 6)")).cast(
        "bigint"
    )

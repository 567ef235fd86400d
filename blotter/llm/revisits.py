"""Deduplicate web archives using WARC revisit records, and resolve revisits back to their payloads.

The original record for each payload is selected by grouping only the headers by digest. With partial aggregation, a
payload with millions of duplicates shuffles one row per task. The payloads themselves are shuffled only if the table
of originals that have duplicates is too large to broadcast.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    format_string,
    isnotnull,
    length,
    lit,
    sequence,
    sha1,
    struct,
    when,
)

from blotter.llm.documents import with_text_join_hint, read_corpus_table
from blotter.llm.warc import (
    RECORD_COLUMNS,
    get_other_field,
    read_archives,
    deterministic_record_id,
    write_archives,
)
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import first_per_key
from blotter.sources.workspace import resolve_output_dir, materialize_to_parquet

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "WARC-Page-ID"


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_bytes: int = 1_000,
) -> DataFrame:
    """Write all pages to deduplicated archives, read them back, and report how each page is stored."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/archives"
    page_id = get_other_field(PAGE_ID_FIELD).try_cast("long")
    responses = pages_as_responses(read_corpus_table(spark, data_dir, "pages"))
    write_archives(
        deduplicate_payloads(responses, min_bytes, preference=page_id), archive_dir
    )

    metadata_cols = {
        "page_id": page_id,
        "payload_bytes": length("payload").cast("long"),
    }
    headers = materialize_to_parquet(
        read_archives(spark, archive_dir)
        .withColumns(metadata_cols)
        .drop("http_head", "payload")
    )
    return with_originals(headers, *metadata_cols).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
        "record_id",
    )


def deduplicated_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_bytes: int = 1_000,
) -> DataFrame:
    """Copy a directory's `*.warc.gz` records with large payloads deduplicated, and return totals per record type."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/archives"
    write_archives(
        deduplicate_payloads(read_archives(spark, data_dir), min_bytes), archive_dir
    )
    totals = count("*").alias("records"), F.sum(length("payload")).alias(
        "payload_bytes"
    )
    return read_archives(spark, archive_dir).groupBy("record_type").agg(*totals)


def pages_as_responses(
    pages: DataFrame, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Convert each (`page_id`, `url`, `html`) row to a WARC response record with `date` as its fetch time.

    A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and a null id omits the page id field.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page_id = col("page_id").cast("string")
    hashed_df = pages.select(
        page_id, "url", payload.alias("payload"), sha1(payload).alias("payload_digest")
    )
    http_head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    columns = {
        "record_type": lit("response"),
        "record_id": deterministic_record_id(
            page_id, col("url"), lit(date), col("payload_digest")
        ),
        "date": lit(date),
        "target_uri": coalesce("url", lit("about:blank")),
        "content_type": lit("application/http; msgtype=response"),
        **dict.fromkeys(
            ["profile", "refers_to", "refers_to_uri", "refers_to_date"],
            lit(None).cast("string"),
        ),
        "other_fields": array(
            struct(lit(PAGE_ID_FIELD).alias("name"), page_id.alias("value"))
        ),
        "http_head": format_string(http_head_template, length("payload")).cast(
            "binary"
        ),
    }
    return hashed_df.withColumns(columns).select(RECORD_COLUMNS)


def deduplicate_payloads(
    records: DataFrame, min_bytes: int = 1_000, preference: Column | None = None
) -> DataFrame:
    """Keep one response per payload of at least `min_bytes` and convert the rest to revisits, preserving row count.

    The original is the response with the highest `preference` (the latest date by default; nulls rank lowest), with
    ties going to the highest id. Both new and existing revisits of its digest are pointed at it. Responses with the
    same id and payload are treated as identical, and all but one get a new id. Smaller responses, revisits without an
    original, and other record types are left unchanged.
    """
    preference = col("date") if preference is None else preference
    is_response = col("record_type").eqNullSafe("response")
    key = struct("record_id", "payload_digest")
    original = struct(preference.alias("preference"), "record_id", "target_uri", "date")
    candidate = when(is_response & (length("payload") >= min_bytes), original).alias(
        "original"
    )
    responses_and_revisits = records.filter(
        col("record_type").isin("response", "revisit")
    )
    headers = materialize_to_parquet(
        responses_and_revisits.select(
            key.alias("key"), "payload_digest", "record_type", candidate
        )
    )

    digests = headers.groupBy("payload_digest").agg(
        F.max("original").alias("original"), count("*").alias("uses")
    )
    originals = materialize_to_parquet(
        digests.filter(isnotnull("original") & (col("uses") > 1)).drop("uses")
    )
    duplicate_keys = materialize_to_parquet(
        headers.filter(is_response).groupBy("key").count().filter(col("count") > 1)
    )
    records = records.select(RECORD_COLUMNS)
    if not duplicate_keys.isEmpty():
        records = _with_distinct_ids(
            records.withColumn("key", when(is_response, key)),
            with_text_join_hint(duplicate_keys),
        )

    is_duplicate = is_response & ~col("record_id").eqNullSafe(col("original.record_id"))
    should_rewrite = isnotnull("original") & (
        is_duplicate | (col("record_type") == "revisit")
    )
    revisit_values = {
        "record_type": lit("revisit"),
        "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": col("original.record_id"),
        "refers_to_uri": col("original.target_uri"),
        "refers_to_date": col("original.date"),
        "payload": lit(b""),
    }
    rewritten_cols = {
        column: when(should_rewrite, value).otherwise(col(column))
        for column, value in revisit_values.items()
    }
    return (
        records.join(with_text_join_hint(originals), "payload_digest", "left")
        .withColumns(rewritten_cols)
        .select(RECORD_COLUMNS)
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct to each revisit, holding `columns` from the response with the same payload digest.

    It is null for other record types and for unmatched revisits. If several responses match, the one with the lowest
    id is used. Include `payload` in `columns` to restore every page's content.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("original")
    revisit_digests = with_text_join_hint(
        materialize_to_parquet(revisits.select("payload_digest").distinct())
    )
    responses = records.filter(col("record_type") == "response").join(
        revisit_digests, "payload_digest", "left_semi"
    )
    candidates = responses.select(
        "payload_digest", "record_id", struct(*columns).alias("original")
    )
    originals = materialize_to_parquet(
        first_per_key(candidates, ["payload_digest"], ["record_id"]).drop("record_id")
    )
    resolved_df = revisits.join(broadcast_if_small(originals), "payload_digest", "left")
    return (
        records.filter(~is_revisit)
        .drop("original")
        .unionByName(resolved_df, allowMissingColumns=True)
    )


def _with_distinct_ids(records: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one row per duplicated `key`, then replicate it to the original count, giving each extra copy a new id."""
    deduplicated_df = first_per_key(
        records.join(duplicate_keys, "key"), ["key"], ["date", "target_uri"]
    )
    replicated_df = deduplicated_df.withColumn(
        "copy", explode(sequence(lit(1), "count"))
    )
    record_id = when(col("copy") == 1, col("record_id")).otherwise(
        deterministic_record_id(col("key"), col("copy"))
    )
    unique_df = records.join(duplicate_keys, "key", "left_anti").select(RECORD_COLUMNS)
    return unique_df.union(
        replicated_df.withColumn("record_id", record_id).select(RECORD_COLUMNS)
    )

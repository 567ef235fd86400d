"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "utf8",
    "kept",
    "repeats",
    "size",
    "origin",
    "copies",
    "fingerprint",
    "count",
    "part",
    "a.b",
]

# Null and empty texts, a null id, a duplicate row, an id with two texts, and non-ASCII text.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "no id at all"),
    (904, "listed twice over"),
    (904, "listed twice over"),
    (905, "one of two"),
    (905, "the other of two"),
    (906, "Ünï cödé \U0001f600 \x00 ΣΑΣ İ"),
]


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    ddl: str = DOCUMENTS_SCHEMA,
    num_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from `rows` with the given number of partitions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text made of `num_words` pseudo-words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "min", "tre", "su", "pha", "an", "dor"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir(folder)}/{table}.parquet").to_pylist()


def run_corpus_sql(data_dir: str, sql: str, table: str = "documents") -> pa.Table:
    """Run a DuckDB query against one table in `data_dir`."""
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(sql).to_arrow_table()

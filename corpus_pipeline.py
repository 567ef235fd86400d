"""A pipeline of five sequential stages that turns raw documents into a packing layout for training sequences.

Every stage but the last returns input rows unmodified, including any extra columns. All stages process full texts of
any length, treat null text as empty and a null id as a valid id, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import exact_dedup, mixing, packing, quality, simhash
from blotter.llm.documents import read_corpus_table
from blotter.sources import files
from blotter.sources.workspace import resolve_output_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or don't resemble the trusted set in `sf_dir`. Duplicates are retained."""
    return quality.drop_low_quality(docs, quality.read_trusted_documents(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id even if that row is itself duplicated."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row with the smallest id per near-duplicate cluster. Blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Null is treated as its own source."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and assign each of its chunks a position in a sequence."""
    return packing.packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each output is written as Parquet under its stage's name. Pass the `output_dir` of an interrupted run to resume
    it, skipping completed stages.
    """
    folder = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, f"{folder}/{name}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}", "overwrite")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

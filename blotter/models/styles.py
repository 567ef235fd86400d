"""Discover offending styles by topic modelling on MO codes alone.

A report has about three codes, too few for document-level topic models. The biterm topic model is trained on
corpus-wide co-occurrence counts of code pairs instead. Rare codes are not pruned from the vocabulary.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    sort_array,
    struct,
)

from blotter.models.biterms import fit_topics
from blotter.operators.itemsets import frequent_itemsets
from blotter.operators.joins import prepare_lookup
from blotter.operators.ranking import number_rows, top_per_group
from blotter.plans.methods.combinations import as_code_pairs, collect_report_codes
from blotter.plans.methods.dictionary import read_definitions
from blotter.sources.readers import read_incidents
from blotter.sources.workspace import checkpoint, resolve_output_dir
from blotter.sources.writers import write_parquet

_CODES_IN_NAME = 3

# Prior strength (in pseudo-counts) of the global style shares in a report's mixture, and the convergence tolerance.
_MIX_PRIOR, _MIX_TOLERANCE = 0.5, 1e-3


class StyleModel(NamedTuple):
    """A fitted topic model: global style shares, and per-style code probabilities with shape (codes, styles)."""

    codes: pa.Array
    shares: np.ndarray
    code_weights: np.ndarray


def method_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    styles: int = 24,
    seed: int = 1,
    max_weights: int = 20_000_000,
) -> DataFrame:
    """Fit a topic model on the MO codes and infer the style mixture of each report that has codes.

    Styles are numbered from 1, most common first. `style_mix` has one share per style and sums to 1. `main_style` has
    the largest share, `main_share`, and `style_name` describes its most representative codes. Saves the code-by-style
    weights. Each task holds them in memory, so more than `max_weights` raises a ValueError before fitting.
    """
    report_codes = checkpoint(
        collect_report_codes(read_incidents(spark, data_dir, "dr_no", "mocodes"))
    )
    model = _fit_style_model(report_codes, styles, seed, max_weights)
    weights = _model_to_dataframe(spark, model).join(
        read_definitions(spark, data_dir), "mo_code", "left"
    )
    saved_df = write_parquet(
        weights.drop("dictionary_lines"),
        f"{resolve_output_dir(spark, output_dir)}/method_styles",
    )
    return (
        report_codes.withColumn("style_mix", _infer_style_mixture(model))
        .withColumn("main_share", array_max("style_mix"))
        .withColumn(
            "main_style", array_position("style_mix", col("main_share")).cast("int")
        )
        .join(broadcast(_label_styles(saved_df)), "main_style", "left")
        .select("dr_no", "main_style", "style_name", "main_share", "style_mix")
    )


def _fit_style_model(
    report_codes: DataFrame, styles: int, seed: int, max_weights: int
) -> StyleModel:
    singletons, pairs = frequent_itemsets(report_codes, min_count=1, max_size=2)
    if not (vocab_size := singletons.count()):
        raise ValueError("The extracts have no method code to learn from")
    if vocab_size * styles > max_weights:
        raise ValueError(
            f"{vocab_size} codes in {styles} styles are too many; tidy the codes or raise max_weights"
        )
    vocab = prepare_lookup(
        number_rows(singletons, ["itemset"]).select(
            "itemset", (col("position") - 1).alias("number")
        )
    )
    biterms = as_code_pairs(pairs)
    for side in "ab":
        biterms = biterms.join(vocab.toDF(f"code_{side}", side), f"code_{side}")
    shares, weights = fit_topics(biterms, vocab_size, styles, seed)
    codes = vocab.toArrow().sort_by("number")["itemset"].combine_chunks()
    style_order = np.argsort(-shares, kind="stable")
    return StyleModel(codes, shares[style_order], weights[:, style_order])


def _infer_style_mixture(model: StyleModel) -> Column:
    """Infer each report's style mixture by expectation-maximisation, holding the code weights fixed."""

    @arrow_udf("array<double>")
    def infer_mixture(items: pa.Array) -> pa.Array:
        lengths = items.value_lengths().to_numpy()
        likelihoods = model.code_weights[pc.index_in(items.flatten(), model.codes)]
        mixture = np.tile(model.shares, (len(items), 1))
        active_idx = np.arange(len(items))
        while len(active_idx):
            responsibilities = likelihoods * np.repeat(
                mixture[active_idx], lengths, axis=0
            )
            responsibilities /= responsibilities.sum(axis=1, keepdims=True)
            new_mixture = (
                np.add.reduceat(responsibilities, lengths.cumsum() - lengths)
                + _MIX_PRIOR * model.shares
            )
            new_mixture /= new_mixture.sum(axis=1, keepdims=True)
            changed = (
                np.abs(new_mixture - mixture[active_idx]).max(axis=1) > _MIX_TOLERANCE
            )
            mixture[active_idx] = new_mixture
            active_idx = active_idx[changed]
            likelihoods = likelihoods[np.repeat(changed, lengths)]
            lengths = lengths[changed]
        return pa.ListArray.from_arrays(
            np.arange(0, mixture.size + 1, len(model.shares)), mixture.ravel()
        )

    return infer_mixture("items")


def _model_to_dataframe(spark: SparkSession, model: StyleModel) -> DataFrame:
    code_idx, style_idx = np.indices(model.code_weights.shape, dtype=np.int32).reshape(
        2, -1
    )
    columns = {
        "style": style_idx + 1,
        "style_share": model.shares[style_idx],
        "mo_code": model.codes.take(code_idx),
    }
    return spark.createDataFrame(
        pa.table({**columns, "weight": model.code_weights[code_idx, style_idx]})
    )


def _label_styles(weights: DataFrame) -> DataFrame:
    """Label each style with codes that are both frequent in it and specific to it, rather than globally frequent."""
    joint_prob = col("weight") * col("style_share")
    scored_df = weights.withColumn(
        "typicality",
        col("weight")
        * joint_prob
        / F.sum(joint_prob).over(Window.partitionBy("mo_code")),
    )
    ranked_labels = sort_array(
        collect_list(struct("rank", coalesce("description", "mo_code").alias("text")))
    )
    return (
        top_per_group(
            scored_df, ["style"], [desc("typicality"), "mo_code"], _CODES_IN_NAME
        )
        .groupBy(col("style").alias("main_style"))
        .agg(array_join(ranked_labels["text"], " / ").alias("style_name"))
    )

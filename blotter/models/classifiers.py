"""Classifiers that train on the earlier extract and score the reports that are new in the later one.

Each listing is represented by its MO codes and by feature tokens such as `hour is 23`, hashed into a fixed-size
vector. Invalid and missing values are tokenized like any other and unseen values are safe, so no row is ever dropped.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    date_diff,
    floor,
    hour,
    isnotnull,
    lit,
    log2,
    upper,
)

from blotter.functions.numeric import bucketize
from blotter.functions.parsing import parse_date, parse_integer, parse_time
from blotter.functions.text import canonical, null_if_empty, tokens
from blotter.functions.vocabulary import is_closed
from blotter.operators.joins import prepare_lookup
from blotter.sources.catalog import EARLIER_EXTRACT, LATER_EXTRACT
from blotter.sources.readers import read_table
from blotter.sources.workspace import checkpoint, resolve_output_dir
from blotter.sources.writers import write_metrics

_INPUT_COLUMNS = (
    "dr_no",
    "date_occ",
    "area_name",
    "crm_cd_desc",
    "mocodes",
    "vict_age",
    "premis_desc",
)
_NUM_HASH_FEATURES = 2**14
_AGE_EDGES = (0, 1, 13, 18, 25, 35, 45, 55, 65, 80, 110)

# L2 penalty over the whole training set. It halves the coefficient of a feature present in only about 20 rows.
_L2_PENALTY = 5

# Logistic regression stops only when the relative change in loss falls below this tolerance.
_TOLERANCE, _UNLIMITED = 1e-6, 2**31 - 1


def predict_case_closure(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression model of case closure and score the later extract's new reports.

    Features are limited to what is known at filing time: offence, MO codes, circumstances and reporting delay. Saves
    the model and its area under the ROC curve on the scored rows.
    """
    model_dir = f"{resolve_output_dir(spark, output_dir)}/closure_model"
    delay_days = date_diff(parse_date("date_rptd"), parse_date("date_occ"))
    filing_features = {
        "offence": canonical("crm_cd_desc"),
        "delay": floor(log2(delay_days + 1)),
    }
    train_df, scoring_df = (
        _with_feature_tokens(df, **filing_features).select(
            "dr_no", is_closed().alias("closed"), "facts"
        )
        for df in _read_train_and_scoring_sets(
            spark, data_dir, "date_rptd", "status_desc"
        )
    )
    labelled_df = checkpoint(
        train_df.select(col("closed").cast("double").alias("label"), "facts")
    )
    if not (num_examples := labelled_df.count()):
        raise ValueError(f"{EARLIER_EXTRACT.name} has no listing to learn from")
    regression = LogisticRegression(
        regParam=_L2_PENALTY / num_examples, standardization=False
    )
    regression.setTol(_TOLERANCE).setMaxIter(_UNLIMITED)
    model = _save_and_reload(
        Pipeline(stages=[_build_hashing_tf(), regression]).fit(labelled_df), model_dir
    )

    probability = vector_to_array(col("probability"))[1].alias("probability")
    scored_df = checkpoint(
        model.transform(scoring_df).select("dr_no", "closed", probability)
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    area_under_roc = evaluator.evaluate(
        scored_df.withColumn("label", col("closed").cast("double"))
    )
    metrics_df = scored_df.agg(
        count("*").alias("scored_rows"), lit(area_under_roc).alias("area_under_roc")
    )
    write_metrics(metrics_df, f"{model_dir}/metrics")
    return scored_df


def suggest_offence(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_offences: int = 1_000,
) -> DataFrame:
    """Train a naive Bayes model on MO codes and circumstances, and predict an offence for each new report's listings.

    A prediction can impute a null `offence`, and indicates possible miscoding where it differs. Saves the model and
    its accuracy. The model takes 128 KiB per offence, so more than `max_offences` distinct offences raise ValueError.
    """
    model_dir = f"{resolve_output_dir(spark, output_dir)}/offence_model"
    train_df, scoring_df = (
        _with_feature_tokens(df).select(
            "dr_no", null_if_empty(upper("crm_cd_desc")).alias("offence"), "facts"
        )
        for df in _read_train_and_scoring_sets(spark, data_dir)
    )
    train_df = train_df.filter(isnotnull("offence"))
    if not (num_offences := train_df.select("offence").distinct().count()):
        raise ValueError(f"{EARLIER_EXTRACT.name} has no offence to learn from")
    if num_offences > max_offences:
        raise ValueError(
            f"{EARLIER_EXTRACT.name} has {num_offences} different offences; tidy them or raise max_offences"
        )
    label_indexer = StringIndexer(inputCol="offence", outputCol="label").fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="suggested_offence",
        labels=label_indexer.labels,
    )
    pipeline = Pipeline(
        stages=[_build_hashing_tf(), NaiveBayes(smoothing=0.1), label_decoder]
    )
    model = _save_and_reload(pipeline.fit(label_indexer.transform(train_df)), model_dir)

    scored_df = checkpoint(
        model.transform(scoring_df).select("dr_no", "offence", "suggested_offence")
    )
    accuracy = avg((col("offence") == col("suggested_offence")).cast("int"))
    write_metrics(
        scored_df.agg(count("*").alias("scored_rows"), accuracy.alias("share_right")),
        f"{model_dir}/metrics",
    )
    return scored_df


def _read_train_and_scoring_sets(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the earlier and later extracts, removing shared reports from the later one to avoid data leakage."""
    earlier_df = read_table(
        spark, data_dir, EARLIER_EXTRACT, *_INPUT_COLUMNS, *more_columns
    )
    later_df = read_table(
        spark, data_dir, LATER_EXTRACT, *_INPUT_COLUMNS, *more_columns
    )
    shared_keys_df = (
        later_df.select("dr_no")
        .distinct()
        .join(earlier_df.select("dr_no").distinct(), "dr_no")
    )
    return earlier_df, later_df.join(
        prepare_lookup(shared_keys_df), "dr_no", "left_anti"
    )


def _with_feature_tokens(listings: DataFrame, **more: Column) -> DataFrame:
    features = {
        "area": canonical("area_name"),
        "premises": canonical("premis_desc"),
        "age": bucketize("age", _AGE_EDGES, range(len(_AGE_EDGES) + 1)),
        "hour": hour(parse_time("date_occ")),
        **more,
    }
    named_tokens = array(
        *[concat_ws(" ", lit(f"{name} is"), value) for name, value in features.items()]
    )
    feature_tokens = concat(named_tokens, tokens("mocodes"))
    return listings.withColumn("age", parse_integer("vict_age")).withColumn(
        "facts", feature_tokens
    )


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="facts",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )


def _save_and_reload(model: PipelineModel, model_dir: str) -> PipelineModel:
    """Save and reload the model so that the published metrics reflect the persisted model that others will load."""
    model.write().overwrite().save(f"{model_dir}/pipeline")
    return PipelineModel.load(f"{model_dir}/pipeline")

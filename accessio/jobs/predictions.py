"""Predictions for newly staged specimens, from models trained only on stored specimens.

Both models use feature hashing, so model size does not grow with the collection and scoring is
a simple scan.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
)

from accessio.functions.conversions import plain_number
from accessio.model.specimens import GATHERING, RANKS, SPECIMEN, STAGING, TAXON
from accessio.operators.frames import repartition_small_input
from accessio.operators.integrity import TableReader
from accessio.operators.keys import filter_new_keys
from accessio.runtime.scratch import kept_briefly, new_folder
from accessio.sources.inputs import open_tables

NUM_HASH_FEATURES = 2**15

# Bucket widths, in years, for the cost model's date features.
PERIODS = (1, 5, 20)
# Estimates are clamped to the range of positive values that ``plain_number`` can parse.
COST_RANGE = (1e-6, 1e12)


def predict_kingdom(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the kingdom of each new record with a description, for routing to a specialist.

    Trains a naive Bayes classifier on the description tokens and saves it to ``output_dir``.
    """
    read = open_tables(spark, data_dir).read
    has_description = length("specimen_description") > 0
    train_df = (
        repartition_small_input(read(SPECIMEN))
        .filter(has_description)
        .join(read(TAXON).filter(isnotnull("kingdom_name")), TAXON.id)
        .select(_words().alias("terms"), col("kingdom_name").alias("known_kingdom"))
    )
    indexer = StringIndexer(inputCol="known_kingdom", outputCol="label")
    model = _train_and_save(train_df, output_dir, indexer, NaiveBayes(smoothing=0.01))

    _, indexer_model, _ = model.stages
    predicted = lit(list(indexer_model.labels))[col("prediction").cast("int")]
    scored = model.transform(
        _get_new_records(read).filter(has_description).withColumn("terms", _words())
    )
    return scored.select(
        SPECIMEN.id, "kingdom_name", predicted.alias("predicted_kingdom")
    )


def predict_cost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each new record's cost, for imputing missing costs and reviewing outliers.

    Trains a ridge regression of log cost on the description tokens, taxonomic ranks and
    collection period, and saves it to ``output_dir``.
    """
    read = open_tables(spark, data_dir).read
    cost = plain_number("specimen_cost")
    train_df = (
        repartition_small_input(read(SPECIMEN))
        .filter(cost > 0)
        .join(read(GATHERING), GATHERING.id)
        .join(read(TAXON), TAXON.id)
        .select(_build_cost_terms().alias("terms"), log(cost).alias("label"))
    )
    regression = LinearRegression(
        regParam=1e-4, standardization=False, maxIter=40, tol=1e-3
    )
    model = _train_and_save(train_df, output_dir, regression)

    min_cost, max_cost = map(lit, COST_RANGE)
    estimate = least(greatest(exp("prediction"), min_cost), max_cost).alias(
        "estimated_cost"
    )
    scored = model.transform(
        _get_new_records(read).withColumn("terms", _build_cost_terms())
    )
    return scored.select(SPECIMEN.id, "specimen_cost", estimate)


def _get_new_records(read: TableReader) -> DataFrame:
    records_with_id = read(STAGING).filter(isnotnull(SPECIMEN.id))
    return repartition_small_input(
        filter_new_keys(records_with_id, read(SPECIMEN), SPECIMEN.key)
    )


def _words() -> Column:
    """Tokenize the description into words and symbols.

    Numbers are dropped because they are mostly tags with no predictive value.
    """
    text = lower(coalesce("specimen_description", lit("")))
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}]+|\p{So}"), 0)


def _build_cost_terms() -> Column:
    """Build the cost model's terms from description tokens, ranks and year buckets.

    The buckets are categorical so that placeholder dates cannot skew a trend.
    """
    year = F.year("gathering_date")
    features = {name: col(name) for name in RANKS}
    features |= {
        f"{period} years": floor(year / period).cast("string") for period in PERIODS
    }
    feature_terms = (
        concat_ws("=", lit(name), value) for name, value in features.items()
    )
    return concat(_words(), array(*feature_terms))


def _train_and_save(
    train_df: DataFrame, path: str | None, *stages: Estimator
) -> PipelineModel:
    """Fit the stages on hashed ``terms``, save the model and reload it as later runs would."""
    spark = train_df.sparkSession
    path = path or new_folder(spark, "model")
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    hasher.setBinary(True)
    # Fitting takes several passes, so cache the features to avoid re-tokenizing and re-hashing.
    with kept_briefly(hasher.transform(train_df).drop("terms")) as features_df:
        if features_df.isEmpty():
            raise ValueError("there is no stored specimen to learn from")
        PipelineModel(
            [hasher, *Pipeline(stages=list(stages)).fit(features_df).stages]
        ).save(path)
    return PipelineModel.load(path)

"""Estimate total cooking time from recipe text, for the many records where it is missing."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stockpot.logs import stage
from stockpot.operators.preprocess import with_difficulty
from stockpot.plans.models.features import tokenize_recipe
from stockpot.sources.scratch import store
from stockpot.sources.tables import read_table

N_FEATURES = 2**17
# Ridge regularization halves the coefficient of a word that occurs in about this many records.
RIDGE_RECORDS = 3
# Errors beyond a factor of e, mostly typos, are penalized linearly instead of quadratically.
HUBER_DELTA = 1.0
MAX_ITERATIONS = 15
PRIOR_MINUTES = 45


def fit_time_model(records: DataFrame) -> PipelineModel:
    """Fit a robust ridge regression of log ``total_cook_time`` on hashed ``words`` features.

    Huber loss is approximated by reweighting: records are down-weighted by their residual, first against
    the median and then against an initial fit. ``PRIOR_MINUTES`` is added as a pseudo-observation and is
    the fallback prediction when there is no training data.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    prior = records.sparkSession.sql(
        f"SELECT array('-') AS words, ln({PRIOR_MINUTES}) AS label"
    )
    training_data = hashing_tf.transform(
        records.selectExpr("words", "ln(total_cook_time) AS label").union(prior)
    )
    weight = expr(
        f"{HUBER_DELTA}D / greatest({HUBER_DELTA}D, abs(label - prediction)) AS weight"
    )
    with stage("fitting the cooking time model"):
        n_records, median = training_data.selectExpr(
            "count(1)", "percentile_approx(label, 0.5)"
        ).first()
        regression = LinearRegression(
            solver="l-bfgs", weightCol="weight", standardization=False
        )
        regression.setRegParam(RIDGE_RECORDS / n_records).setMaxIter(MAX_ITERATIONS)
        initial_model = regression.fit(
            training_data.withColumn("prediction", lit(median)).select(
                "features", "label", weight
            )
        )
        return PipelineModel(
            [
                hashing_tf,
                regression.fit(
                    initial_model.transform(training_data).select(
                        "features", "label", weight
                    )
                ),
            ]
        )


def estimate_missing_times(
    spark: SparkSession, data_dir: str, learn_before: date = date.max
) -> DataFrame:
    """Train on timed records that arrived before ``learn_before`` (default: all) and predict minutes for the rest.

    ``record_kind`` is "missing" for records without a time, and "held_out" for timed records that
    arrived on or after the cutoff, which can be used to evaluate the predictions.
    """
    archive = with_difficulty(read_table(spark, data_dir, "recipe_archive"))
    is_training_record = expr(
        f"arrival_date < DATE '{learn_before}' AND total_cook_time > 0 AS learned"
    )
    tokenized = archive.select(
        "record_id",
        "total_cook_time",
        is_training_record,
        tokenize_recipe().alias("words"),
    )
    records = store(tokenized, "recipe-words")
    return (
        fit_time_model(records.filter("learned"))
        .transform(records.filter("NOT learned"))
        .selectExpr(
            "record_id",
            "IF(total_cook_time = 0, 'missing', 'held_out') AS record_kind",
            "total_cook_time",
            "exp(prediction) AS estimated_minutes",
        )
    )

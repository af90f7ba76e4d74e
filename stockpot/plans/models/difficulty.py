"""Classify recipe difficulty from text alone."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, expr

from stockpot.functions.durations import KNOWN_DIFFICULTIES
from stockpot.logs import stage
from stockpot.operators.preprocess import filter_timed_records, with_difficulty
from stockpot.plans.models.features import tokenize_recipe
from stockpot.sources.scratch import new_scratch_path, store
from stockpot.sources.tables import read_table

N_FEATURES = 2**14
RIDGE_PENALTY = 0.01
MAX_ITERATIONS = 15

_DIFFICULTY_LEVELS_SQL = f"array{KNOWN_DIFFICULTIES}"


def train_difficulty_model(archive: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the tokenized records with a known difficulty and save it to ``model_path``.

    One empty example is added per difficulty, so the model has all three classes even if the archive does not.
    """
    label = expr(
        f"double(array_position({_DIFFICULTY_LEVELS_SQL}, difficulty) - 1) AS label"
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS
    )
    class_ids = archive.sparkSession.range(len(KNOWN_DIFFICULTIES), numPartitions=1)
    prior = class_ids.selectExpr(
        "double(id) AS label", "CAST(array() AS array<string>) AS words"
    )
    with stage("training the difficulty model"):
        tokenized = (
            filter_timed_records(archive)
            .select(label, tokenize_recipe().alias("words"))
            .union(prior)
        )
        training_data = store(
            hashing_tf.transform(tokenized).drop("words"), "difficulty-examples"
        )
        PipelineModel([hashing_tf, regression.fit(training_data)]).save(model_path)


def label_recipes(raw_records: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``predicted_difficulty`` and its probability, ``confidence``, to raw records."""
    predictions = PipelineModel.load(model_path).transform(
        raw_records.withColumn("words", tokenize_recipe())
    )
    return predictions.select(
        *raw_records.columns,
        expr(f"{_DIFFICULTY_LEVELS_SQL}[int(prediction)] AS predicted_difficulty"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def predict_difficulty(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on the archive, save the model to a new path, and predict the difficulty for each change event."""
    model_path = model_path or new_scratch_path(spark, "difficulty-model")
    train_difficulty_model(read_table(spark, data_dir, "recipe_archive"), model_path)
    changes = with_difficulty(read_table(spark, data_dir, "recipe_changes"))
    events = changes.selectExpr(
        "event_id", "difficulty AS stated_difficulty", "name", "ingredients"
    )
    return label_recipes(events, model_path).drop("name", "ingredients").distinct()

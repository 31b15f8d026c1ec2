"""Model training, evaluation and scoring. Each query fits the models it needs at full settings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadflow.functions.levels import level_name
from roadflow.models.registry import load_model
from roadflow.operators.features import LABEL, MATRIX_KEYS
from roadflow.plans import (
    end_to_end,
    maintenance,
    retraining,
    scoring,
    training,
    tuning,
)
from roadflow.queries.inputs import (
    RUN_TIME,
    create_default_model_dir,
    create_features_dir,
    create_feed_dir,
    create_models_dir,
    create_processed_dir,
    shallow_clone_store,
)
from roadflow.schemas import PREDICTIONS, RECORDS, ROADS
from roadflow.sources.scratch import new_path
from roadflow.sources.store import Store
from roadflow.sources.tables import table_path

OUTLOOK_START = datetime(2025, 3, 3)


def _requests_and_routes(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "scoring_requests"), table_path(
        data_dir, "alternate_routes"
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    """Fit and save one classifier, then score the test set with the reloaded model."""
    features_dir = create_features_dir(spark, data_dir)
    split = training.read_split(spark, features_dir)
    model = load_model(
        Store(spark, create_models_dir(spark, features_dir, [model_name], split)),
        model_name,
    )
    return training.select_evaluation_columns(model.predict(split.test))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on standardised features and return test set predictions."""
    return _train_and_predict(spark, data_dir, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return test set predictions."""
    return _train_and_predict(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return test set predictions."""
    return _train_and_predict(spark, data_dir, "boosted_trees")


def train_subsampled_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with row and feature subsampling and return test set predictions."""
    return _train_and_predict(spark, data_dir, "subsampled_boosting")


def train_sparse_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with one-hot encoded weather, event and road, then score the latest readings."""
    readings_dir = create_processed_dir(spark, data_dir)
    output_dir = new_path(spark, "models")
    return training.train_sparse_classifier(spark, readings_dir, output_dir).read(
        "sparse_predictions"
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate forest depths 4, 8 and 12 on three folds and test the best model."""
    features_dir = create_features_dir(spark, data_dir)
    output_dir = new_path(spark, "models")
    return tuning.tune_classifier(spark, features_dir, output_dir).read("tuning_report")


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload all four classifiers and return the training summary."""
    features_dir = create_features_dir(spark, data_dir)
    output_dir = new_path(spark, "models")
    return training.train_models(spark, features_dir, output_dir).read(
        "training_summary"
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four saved classifiers on the test set."""
    features_dir = create_features_dir(spark, data_dir)
    models_dir = create_models_dir(spark, features_dir, training.MODEL_NAMES)
    report = training.evaluate_models(
        spark, features_dir, models_dir, new_path(spark, "evaluation")
    )
    return report.read("comparison")


def raw_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the CSV feed to scored requests and return its report."""
    feed_dir = create_feed_dir(spark, data_dir)
    output_dir = new_path(spark, "run")
    input_paths = _requests_and_routes(data_dir)
    run = end_to_end.raw_to_predictions(
        spark, feed_dir, *input_paths, output_dir, multiline=True
    )
    return run.read("report")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's 20 most important features."""
    models_dir = create_default_model_dir(spark, data_dir)
    return load_model(Store(spark, models_dir)).top_features()


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted congestion level for each row of the feature matrix."""
    features_dir = create_features_dir(spark, data_dir)
    models_dir = create_models_dir(spark, features_dir)
    output_dir = new_path(spark, "scored")
    scored = scoring.batch_predict(spark, features_dir, models_dir, output_dir).read(
        "scored"
    )
    actual_level = level_name(col(LABEL)).alias("actual_level")
    return scored.select(
        *MATRIX_KEYS,
        "vehicle_count",
        "average_speed",
        actual_level,
        "predicted_congestion"
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted level, class probabilities and route advice for each request."""
    models_dir = create_default_model_dir(spark, data_dir)
    input_paths = _requests_and_routes(data_dir)
    output_dir = new_path(spark, "answers")
    return scoring.score_requests(spark, *input_paths, models_dir, output_dir).read(
        "answers"
    )


def predict_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests and return the appended prediction log rows with their request IDs."""
    models_dir = create_default_model_dir(spark, data_dir)
    store_dir = shallow_clone_store(spark, data_dir, ROADS, PREDICTIONS)
    input_paths = _requests_and_routes(data_dir)
    store = scoring.predict_and_log(
        spark, *input_paths, models_dir, store_dir, RUN_TIME
    )
    logged = store.read("logged_requests").join(store.read(PREDICTIONS.name), "id")
    return logged.select("request_id", *PREDICTIONS.columns)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions to the probability of each request's predicted level."""
    models_dir = create_default_model_dir(spark, data_dir)
    requests_path = table_path(data_dir, "scoring_requests")
    output_dir = new_path(spark, "explanations")
    return scoring.explain_predictions(
        spark, requests_path, models_dir, output_dir
    ).read("contributions")


def forecast_next_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead congestion level forecasts for the latest 20% of readings."""
    features_dir = create_features_dir(spark, data_dir)
    output_dir = new_path(spark, "level-forecast")
    return training.forecast_next_level(spark, features_dir, output_dir).read(
        "forecasts"
    )


def forecast_vehicle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead vehicle count forecasts for the latest 20% of readings."""
    features_dir = create_features_dir(spark, data_dir)
    output_dir = new_path(spark, "count-forecast")
    return training.forecast_vehicle_count(spark, features_dir, output_dir).read(
        "forecasts"
    )


def train_recurrent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict levels for the latest 20% of readings, each from its six preceding readings."""
    features_dir = create_features_dir(spark, data_dir)
    output_dir = new_path(spark, "recurrent")
    return training.train_recurrent_classifier(spark, features_dir, output_dir).read(
        "forecasts"
    )


def retrain_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a forest on corrected stored readings and compare it with the feed-trained model."""
    store_dir = shallow_clone_store(spark, data_dir, RECORDS)
    maintenance.apply_record_edits(
        spark, table_path(data_dir, "record_edits"), store_dir
    )
    models_dir = create_default_model_dir(spark, data_dir)
    return retraining.retrain_from_store(spark, store_dir, models_dir).read(
        "retraining_report"
    )


def week_ahead_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each road's vehicle count and level at 30-minute intervals for one week."""
    input_paths = create_processed_dir(spark, data_dir), table_path(
        data_dir, "holidays"
    )
    output = training.week_ahead_outlook(
        spark, *input_paths, new_path(spark, "outlook"), OUTLOOK_START
    )
    return output.read("outlook")

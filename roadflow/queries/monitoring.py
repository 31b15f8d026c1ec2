"""Queries for model baselines and for monitoring logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import evaluation, features, monitoring, outcomes
from roadflow.operators.splits import train_test_split
from roadflow.plans import reports
from roadflow.queries.inputs import create_features_dir, materialize_processed_readings
from roadflow.sources.scratch import materialize, new_path
from roadflow.sources.tables import load, table_path


def _count_logged_outcomes(
    spark: SparkSession, data_dir: str, by_day: bool = False
) -> DataFrame:
    predictions = load(spark, data_dir, "predictions")
    records = load(spark, data_dir, "traffic_records")
    return outcomes.count_matched_predictions(predictions, records, by_day)


def logged_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of logged predictions against recorded levels."""
    return evaluation.confusion_matrix(_count_logged_outcomes(spark, data_dir))


def logged_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class and average precision, recall, F1 and support for logged predictions."""
    return evaluation.class_report(_count_logged_outcomes(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, precision, recall and F1 for the whole prediction log."""
    return evaluation.classification_metrics(
        _count_logged_outcomes(spark, data_dir), "prediction_count"
    )


def daily_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily classification metrics to show when the model needs retraining."""
    daily_counts = _count_logged_outcomes(spark, data_dir, by_day=True)
    return evaluation.classification_metrics(daily_counts, "prediction_count")


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three threshold baselines on the models' test set."""
    readings = materialize_processed_readings(spark, data_dir)
    matrix = features.summarise_history(features.with_full_history(readings))
    baseline_inputs = matrix.select(
        "road_id", "seq", features.LABEL, *monitoring.BASELINE_INPUTS.values()
    )
    return monitoring.baseline_comparison(
        train_test_split(materialize(baseline_inputs, "baseline-inputs")).test
    )


def count_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for last-value and rolling mean forecasts of vehicle counts."""
    return monitoring.count_forecast_errors(
        materialize_processed_readings(spark, data_dir)
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between the training and serving feature formulas."""
    return monitoring.training_serving_skew(
        materialize_processed_readings(spark, data_dir)
    )


def arrival_delays(
    spark: SparkSession, data_dir: str, time_column: str = "created_at"
) -> DataFrame:
    """Summarise ingestion volume and delay by weekday and hour."""
    return monitoring.arrival_delays(
        load(spark, data_dir, "traffic_records"), time_column
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training set and pending scoring requests."""
    input_paths = create_features_dir(spark, data_dir), table_path(
        data_dir, "scoring_requests"
    )
    return reports.feature_drift(spark, *input_paths, new_path(spark, "drift")).read(
        "feature_drift"
    )

"""Jobs that fit and evaluate models on the saved readings and their feature matrix."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import cache, partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, monotonically_increasing_id

from roadflow.functions.levels import PROBABILITY_COLUMNS
from roadflow.models import classifiers, forecasting, registry
from roadflow.models.outlook import forecast_traffic
from roadflow.models.recurrent import RecurrentModel, fit_recurrent
from roadflow.models.sparse import SparseIndicators
from roadflow.operators import evaluation
from roadflow.operators.categories import (
    INDICATOR_PREFIXES,
    Vocabulary,
    learn_road_codes,
)
from roadflow.operators.cleaning import encode_level
from roadflow.operators.features import (
    LABEL,
    aligned_features,
    feature_matrix,
    feature_names,
    lag_name,
    sequence_windows,
)
from roadflow.operators.splits import TEST_SHARE, Split, SplitOrder, train_test_split
from roadflow.session import run_concurrently
from roadflow.sources.datasets import read_dataset
from roadflow.sources.scratch import materialize
from roadflow.sources.store import Store
from roadflow.sources.tables import read_parquet, create_literal_df

log = logging.getLogger(__name__)

MODEL_NAMES = ("logistic", "random_forest", "boosted_trees", "subsampled_boosting")
SPARSE_MODEL = "sparse_logistic"

_SUMMARY_SCHEMA = (
    "model string, is_default boolean, train_rows long, feature_count long, "
    "train_accuracy double, reload_mismatches long"
)


def read_split(
    spark: SparkSession,
    features_dir: str,
    by: SplitOrder = "road",
    test_share: float = TEST_SHARE,
    label_column: str = LABEL,
) -> Split:
    """Read a feature matrix from a store or plain files and hold out its last rows for testing.

    The label column may contain level codes or names. Plain files without the matrix key columns
    are split in read order.
    """
    matrix = read_dataset(spark, features_dir, "matrix")
    if label_column != LABEL:
        matrix = matrix.withColumn(LABEL, col(label_column)).drop(label_column)
    if dict(matrix.dtypes).get(LABEL) == "string":
        matrix = encode_level(matrix)
    default_keys = {"road_id": lit(""), "seq": monotonically_increasing_id()}
    missing_keys = {
        name: expr for name, expr in default_keys.items() if name not in matrix.columns
    }
    keyed_df = (
        materialize(matrix.withColumns(missing_keys), "matrix")
        if missing_keys
        else matrix
    )
    return train_test_split(keyed_df, by, test_share)


def read_road_codes(
    spark: SparkSession, features_dir: str, matrix: DataFrame
) -> DataFrame:
    """Read the road codes saved with a matrix, or derive them from its rows if none were saved."""
    store = Store(spark, features_dir)
    if "road_codes" in store:
        return store.read("road_codes")
    code = col("road_id_enc") if "road_id_enc" in matrix.columns else lit(None)
    return (
        matrix.groupBy("road_id")
        .agg(F.min(code.cast("long")).alias("road_id_enc"))
        .dropna()
    )


def select_evaluation_columns(scored_df: DataFrame) -> DataFrame:
    """Select the keys, actual and predicted classes, and class probabilities."""
    actual = col(LABEL).alias("actual_class")
    return scored_df.select(
        "road_id", "seq", actual, "predicted_class", *PROBABILITY_COLUMNS
    )


def fit_models(
    split: Split, names: Sequence[str], make_classifiers: classifiers.ClassifierFactory
) -> dict[str, PipelineModel]:
    """Fit the named classifiers (all if ``names`` is empty) on the training set."""
    feature_cols = feature_names(split.matrix)
    label = classifiers.level_label()
    estimators = classifiers.select_classifiers(
        make_classifiers, split.train_rows, names
    )
    train_args = (split.train, split.train_rows)
    ordered = classifiers.depends_on_row_order(estimators.values())
    cached = classifiers.needs_cached_rows(estimators.values())
    with classifiers.training_examples(
        *train_args, feature_cols, label, ordered, cached=cached
    ) as examples:
        return classifiers.fit_classifiers(examples, estimators)


def fit_and_save(
    output: Store,
    split: Split,
    road_codes: DataFrame,
    names: Sequence[str] = (),
    make_classifiers: classifiers.ClassifierFactory = classifiers.standard_classifiers,
) -> dict[str, PipelineModel]:
    """Fit the named classifiers (default: all) on the training set and stage them in ``output``."""
    fitted = fit_models(split, names, make_classifiers)
    registry.save_models(
        output, fitted, feature_names(split.matrix), road_codes, split.train_rows
    )
    return fitted


def _summarise_model(
    output: Store, split: Split, name: str, fitted: PipelineModel
) -> tuple:
    """Score the training set with the in-memory and reloaded models and return a summary row."""
    reloaded = registry.load_model(output, name)
    scored_df = classifiers.with_predictions(
        split.train, fitted, reloaded.feature_names
    )
    comparison_df = reloaded.predict(
        scored_df.select(
            *split.matrix.columns, col("predicted_class").alias("before_saving")
        )
    )
    predicted = col("predicted_class")
    accuracy, mismatches = comparison_df.agg(
        avg((predicted == col(LABEL)).cast("int")),
        count_if(predicted != col("before_saving")),
    ).first()
    is_default = name == registry.get_default_name(output)
    return (
        name,
        is_default,
        split.train_rows,
        len(reloaded.feature_names),
        accuracy,
        mismatches,
    )


def train_models(
    spark: SparkSession,
    features_dir: str,
    models_dir: str,
    names: Sequence[str] = (),
    test_share: float = TEST_SHARE,
    label_column: str = LABEL,
    *,
    make_classifiers: classifiers.ClassifierFactory = classifiers.standard_classifiers,
) -> Store:
    """Fit the named congestion classifiers (default: all) and save them with a default alias.

    Unknown names are ignored. Each model is reloaded, and the published ``training_summary``
    reports its training accuracy and the number of predictions that changed after saving. The
    matrix may also be plain CSV or Parquet files. Its last ``test_share`` is held out for testing.
    """
    output = Store(spark, models_dir)
    split_options = {"test_share": test_share, "label_column": label_column}
    split = read_split(spark, features_dir, **split_options)
    road_codes = read_road_codes(spark, features_dir, split.matrix)
    fitted = fit_and_save(output, split, road_codes, names, make_classifiers)
    registry.save_split(output, fitted, **split_options)
    tasks = [
        partial(_summarise_model, output, split, *entry) for entry in fitted.items()
    ]
    output.replace(
        "training_summary",
        create_literal_df(spark, run_concurrently(spark, *tasks), _SUMMARY_SCHEMA),
    )
    return output.publish()


def _aggregate_confusion_counts(scored_df: DataFrame, name: str) -> DataFrame:
    counts = evaluation.confusion_cells(col("actual_class"), col("predicted_class"))
    return scored_df.agg(lit(name).alias("model"), counts)


def evaluate_models(
    spark: SparkSession,
    features_dir: str,
    models_dir: str,
    report_dir: str,
    names: Sequence[str] = MODEL_NAMES,
) -> Store:
    """Evaluate the saved classifiers on the test set, logging and skipping missing models.

    Each model is evaluated with the split options it was trained with. The job fails if the matrix
    has since shrunk so that the test set overlaps the model's training rows.
    Publishes ``comparison``, ``confusion_matrices``, ``class_reports`` and the default model's
    ``top_features``.
    """
    model_store = Store(spark, models_dir)
    get_split = cache(partial(read_split, spark, features_dir))

    def evaluate_model(name: str, model: registry.SavedModel) -> DataFrame:
        split = get_split(**registry.get_split_options(model_store, name))
        if split.train_rows < model.train_rows:
            raise ValueError(
                f"{name} was fitted on rows that are now test rows: train it again"
            )
        return _aggregate_confusion_counts(
            select_evaluation_columns(model.predict(split.test)), name
        )

    saved_names = [name for name in names if registry.has_model(model_store, name)]
    missing_names = [name for name in names if name not in saved_names]
    if not saved_names:
        raise FileNotFoundError(
            f"none of the models {missing_names} found in {models_dir}"
        )
    if missing_names:
        log.warning("skipping models that %s lacks: %s", models_dir, missing_names)
    loaders = [
        partial(registry.load_model, model_store, name)
        for name in (registry.DEFAULT_ALIAS, *saved_names)
    ]
    default_model, *models = run_concurrently(spark, *loaders)
    confusion_df = materialize(
        reduce(DataFrame.union, map(evaluate_model, saved_names, models)), "tallies"
    )
    output = Store(spark, report_dir)
    output.replace_all(
        {
            "comparison": evaluation.classification_metrics(
                confusion_df, "test_rows", with_support=True
            ),
            "confusion_matrices": evaluation.confusion_matrix(confusion_df),
            "class_reports": evaluation.class_report(confusion_df),
            "top_features": default_model.top_features(),
        }
    )
    output.marks["skipped_models"] = missing_names
    return output.publish()


def train_sparse_classifier(
    spark: SparkSession,
    processed_dir: str,
    models_dir: str,
    categories: Sequence[str] = (*INDICATOR_PREFIXES, "road_id"),
    test_share: float = TEST_SHARE,
) -> Store:
    """Fit a linear classifier with sparse one-hot weather, event and road features.

    Reads the processed readings because cardinality is unbounded, so the feature matrix cannot hold
    a column per value. The model and its vocabulary are saved as ``sparse_logistic``, the name that
    scoring jobs load it by. Publishes ``sparse_predictions`` and ``sparse_metrics`` for the latest
    ``test_share`` of the readings, which is excluded from both training and the vocabulary.
    Categorical columns missing from the readings are skipped.
    """
    readings = read_dataset(spark, processed_dir, "readings")
    categories = [name for name in categories if name in readings.columns]
    road_codes = materialize(learn_road_codes(readings), "road-codes")
    matrix = feature_matrix(
        readings, Vocabulary({}), road_codes, text_columns=categories
    )
    split = train_test_split(materialize(matrix, "matrix"), "time", test_share)
    if split.train_rows == 0:
        raise ValueError("there are no training rows: no road has enough readings")
    feature_cols = feature_names(matrix.drop(*categories, "road_id_enc"))
    indicators = SparseIndicators.learn(split.train, categories)
    vectors = indicators.with_vectors(
        split.train, aligned_features(matrix, feature_cols)
    )
    examples = materialize(
        vectors.select("features", classifiers.level_label()), "examples"
    )
    estimators = {SPARSE_MODEL: classifiers.linear_classifier(split.train_rows)}

    output = Store(spark, models_dir)
    fitted = classifiers.fit_classifiers(examples, estimators)
    registry.save_models(output, fitted, feature_cols, road_codes, split.train_rows)
    registry.save_indicators(output, SPARSE_MODEL, indicators)
    registry.save_split(output, fitted, by="time", test_share=test_share)
    scored_df = registry.load_model(output, SPARSE_MODEL).predict(split.test)
    confusion_df = _aggregate_confusion_counts(
        output.replace("sparse_predictions", select_evaluation_columns(scored_df)),
        SPARSE_MODEL,
    )
    output.replace(
        "sparse_metrics", evaluation.classification_metrics(confusion_df, "test_rows")
    )
    return output.publish()


def _publish_level_forecasts(output: Store, scored_df: DataFrame, name: str) -> Store:
    forecasts = output.replace("forecasts", select_evaluation_columns(scored_df))
    metrics = evaluation.classification_metrics(
        _aggregate_confusion_counts(forecasts, name), "test_rows"
    )
    output.replace("metrics", metrics)
    return output.publish()


def forecast_next_level(
    spark: SparkSession, features_dir: str, output_dir: str
) -> Store:
    """Forecast the congestion level of the latest 20% of readings, using only data prior to each.

    Publishes the ``forecasts`` and their ``metrics``.
    """
    scored_df = forecasting.forecast_level(read_split(spark, features_dir, by="time"))
    return _publish_level_forecasts(Store(spark, output_dir), scored_df, "next_level")


def forecast_vehicle_count(
    spark: SparkSession, features_dir: str, output_dir: str
) -> Store:
    """Forecast the vehicle count of the latest 20% of readings, using only data prior to each.

    Publishes ``forecasts`` and error ``metrics`` for both the model and a previous-count baseline.
    """
    scored_df = forecasting.forecast_count(read_split(spark, features_dir, by="time"))
    column_mapping = {"vehicle_count": "actual_count", lag_name(1): "previous_count"}
    forecasts = scored_df.select("road_id", "seq", *column_mapping, "predicted_count")
    output = Store(spark, output_dir)
    staged_df = output.replace(
        "forecasts", forecasts.withColumnsRenamed(column_mapping)
    )
    prediction_cols = ["predicted_count", "previous_count"]
    output.replace(
        "metrics",
        evaluation.regression_metrics(staged_df, "actual_count", prediction_cols),
    )
    return output.publish()


def week_ahead_outlook(
    spark: SparkSession,
    processed_dir: str,
    holidays_path: str,
    output_dir: str,
    start: datetime,
    days: int = 7,
) -> Store:
    """Forecast each road's half-hourly vehicle count and level for the next ``days`` days.

    Trains on the processed readings before ``start`` and publishes ``outlook``, overwriting any
    previous version.
    """
    readings = read_dataset(spark, processed_dir, "readings", once=True)
    holidays = read_parquet(spark, holidays_path, "holidays")
    output = Store(spark, output_dir)
    output.replace(
        "outlook", forecast_traffic(encode_level(readings), holidays, start, days)
    )
    return output.publish()


def train_recurrent_classifier(
    spark: SparkSession,
    features_dir: str,
    output_dir: str,
    steps: int = 6,
    epochs: int = 10,
    replicas: int = 8,
) -> Store:
    """Fit the recurrent network to predict a road's next level from its most recent readings.

    Publishes the ``network``, its ``forecasts`` for the held-out latest 20% of readings, and their
    ``metrics``. Training is distributed across ``replicas`` tasks or one task per 250,000
    sequences, whichever is greater.
    """
    split = read_split(spark, features_dir, by="time")
    feature_cols = feature_names(split.matrix)
    sequences = sequence_windows(split.matrix, steps)
    output = Store(spark, output_dir)
    model_dir = output.new_folder("network")
    train_df = sequences.where(~split.is_test)
    fitted = fit_recurrent(
        train_df, len(feature_cols), split.train_rows, epochs, replicas
    )
    fitted.save(spark, model_dir)
    registry.save_feature_list(spark, model_dir, feature_cols)
    scored_df = RecurrentModel.load(spark, model_dir).predict(
        sequences.where(split.is_test)
    )
    return _publish_level_forecasts(output, scored_df, "recurrent")

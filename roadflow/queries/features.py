"""Feature engineering queries for readings and scoring requests, and train/test splits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, weekday

from roadflow.functions.times import calendar_columns, cyclical_columns, day_name
from roadflow.functions.traffic import Formulas
from roadflow.models.registry import load_feature_list, save_feature_list
from roadflow.operators import categories, features, requests, splits
from roadflow.operators.features import LABEL, MATRIX_KEYS
from roadflow.plans import preparation
from roadflow.queries.inputs import (
    create_counter_files_dir,
    create_features_dir,
    processed,
    create_processed_dir,
    materialize_processed_readings,
    shallow_clone_store,
)
from roadflow.schemas import RECORDS
from roadflow.sources.scratch import materialize, new_path
from roadflow.sources.store import Store
from roadflow.sources.tables import load

LAST_REFRESH = datetime(2025, 3, 1)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "traffic_records")


def _load_scorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.scorable_requests(load(spark, data_dir, "scoring_requests"))


def _standard_feature_names() -> list[str]:
    return features.full_feature_list(categories.STANDARD_VOCABULARY)


def _save_and_reload(name: str, df: DataFrame) -> DataFrame:
    """Save an encoding table and read it back, as a downstream scoring job would."""
    store = Store(df.sparkSession, new_path(df.sparkSession, "encodings"))
    store.replace(name, df)
    return store.publish().read(name)


def _select_standard_columns(matrix: DataFrame, *extra_columns: str) -> DataFrame:
    """Align the one-hot columns with the standard vocabulary, zero-filling missing ones."""
    defaults = {
        name: lit(0) for name in _standard_feature_names() if name not in matrix.columns
    }
    output_columns = [*MATRIX_KEYS, LABEL, *_standard_feature_names(), *extra_columns]
    return matrix.withColumns(defaults).select(output_columns)


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix and read it back from CSV with the standard one-hot columns."""
    processed_dir = create_processed_dir(spark, data_dir)
    bucketed_dir = new_path(spark, "bucketed")
    preparation.bucket_readings(spark, processed_dir, bucketed_dir)
    store = preparation.build_feature_matrix(
        spark, bucketed_dir, new_path(spark, "features")
    )
    return _select_standard_columns(store.read("matrix"))


def counter_files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix from portable counter files, with battery level as a feature."""
    store = preparation.counter_files_to_features(
        spark,
        create_counter_files_dir(spark, data_dir),
        new_path(spark, "processed"),
        new_path(spark, "features"),
        time_formats=["dd/MM/yyyy HH:mm"],
        extra_columns=["battery_pct"],
    )
    return _select_standard_columns(store.read("matrix"), "battery_pct")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar and cyclical features for each stored reading."""
    ts = col("ts")
    weekday_columns = {"day_of_week": weekday(ts), "day_name": day_name(weekday(ts))}
    columns = weekday_columns | calendar_columns(ts) | cyclical_columns(ts)
    return _records(spark, data_dir).select("id", "ts").withColumns(columns)


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-road lag, rolling window and growth rate features for each stored reading."""
    return features.lag_rolling_features(_records(spark, data_dir))


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows affected by readings stored since the last refresh."""
    store_dir = shallow_clone_store(spark, data_dir, RECORDS)
    output_dir = new_path(spark, "record-features")
    preparation.refresh_features(spark, store_dir, output_dir, as_of=LAST_REFRESH)
    return preparation.refresh_features(
        spark, store_dir, output_dir, as_of=datetime.max
    ).read("changes")


def capacity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored reading's speed drop and standard and per-road volume/capacity ratios."""
    records = features.with_own_capacity(
        _records(spark, data_dir), load(spark, data_dir, "roads")
    )
    columns = [
        "volume_capacity_ratio",
        "capacity_used",
        "own_capacity_ratio",
        "speed_drop_rate",
    ]
    return features.with_ratios(records).select("id", "road_id", *columns)


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive holiday flags from the calendar and mark readings whose stored flag differs."""
    records = _records(spark, data_dir).withColumnRenamed("holiday_flag", "stored_flag")
    flagged = features.with_holiday_flag(records, load(spark, data_dir, "holidays"))
    is_mismatch = (~col("holiday_flag").eqNullSafe(col("stored_flag"))).alias("differs")
    return flagged.select(
        "id", "road_id", "ts", "holiday_flag", "stored_flag", is_mismatch
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each stored reading's weather and event over all observed values."""
    records = _records(spark, data_dir)
    category_values = _save_and_reload(
        "categories", categories.rank_category_values(records)
    )
    return categories.with_flag_arrays(records, category_values).select(
        "id", "weather_flags", "event_flags"
    )


def road_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode roads seen in training and assign fallback codes to unseen requested roads."""
    codes = _save_and_reload(
        "road_codes", categories.learn_road_codes(processed(spark, data_dir))
    )
    requested_roads = (
        load(spark, data_dir, "scoring_requests").select("road_id").dropna()
    )
    return categories.with_road_codes(
        codes.select("road_id").union(requested_roads).distinct(), codes
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 standard features for each request."""
    codes = categories.learn_road_codes(processed(spark, data_dir))
    features_df = requests.request_features(
        _load_scorable_requests(spark, data_dir), codes
    )
    return features_df.select("request_id", *_standard_feature_names())


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request history features with training formulas to avoid training-serving skew."""
    requests_df = requests.with_defaults(_load_scorable_requests(spark, data_dir))
    history_df = requests.with_history_features(requests_df, Formulas.TRAINING)
    features_df = features.with_ratios(history_df, Formulas.TRAINING)
    return features_df.select(
        "request_id", *features.HISTORY_FEATURES, "speed_drop_rate"
    )


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each request's feature vector in the order of the saved training feature list."""
    vocabulary, codes, _ = categories.learn_encodings(processed(spark, data_dir))
    folder = new_path(spark, "feature-list")
    save_feature_list(spark, folder, features.full_feature_list(vocabulary))
    features_df = requests.request_features(
        _load_scorable_requests(spark, data_dir), codes
    )
    vector = array(
        features.aligned_features(features_df, load_feature_list(spark, folder))
    )
    return features_df.select("request_id", vector.alias("features"))


def attach_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the road's last 12 stored vehicle counts before each request's timestamp."""
    return requests.attach_stored_history(
        _load_scorable_requests(spark, data_dir), _records(spark, data_dir)
    )


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the matrix rows in road and time order and assign each to the train or test set."""
    features_dir = create_features_dir(spark, data_dir)
    output_dir = new_path(spark, "split")
    split_store = preparation.ordered_split(spark, features_dir, output_dir)
    train = split_store.read("train_labels").withColumn("split", lit("train"))
    return train.union(split_store.read("test_labels").withColumn("split", lit("test")))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign matrix rows to the train or test set, holding out the latest 20% across all roads."""
    keys = materialize(
        features.matrix_keys(materialize_processed_readings(spark, data_dir)),
        "matrix-keys",
    )
    return splits.train_test_split(keys, by="time").labelled


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build six-step windows of standard features per road, labelled with the next step's level."""
    readings = materialize_processed_readings(spark, data_dir)
    codes = categories.learn_road_codes(readings)
    matrix = features.feature_matrix(
        readings, categories.STANDARD_VOCABULARY, codes, overlap=6
    )
    return features.sequence_windows(matrix, steps=6, overlap=6).drop("ts")

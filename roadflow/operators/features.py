"""Feature engineering for readings: calendar, lag, rolling, ratio and categorical features.

Lags and windows are row-based, not time-based, so they span gaps in a road's readings.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StructType

from roadflow.functions.numbers import ratio_or_zero, sum_columns
from roadflow.functions.times import calendar_columns, cyclical_columns
from roadflow.functions.traffic import (
    Formulas,
    growth_rate,
    speed_drop_rate,
    volume_capacity_ratio,
)
from roadflow.operators.categories import Vocabulary, code_or_fallback
from roadflow.operators.joins import join_by_road
from roadflow.operators.ordered import OrderedRows
from roadflow.operators.partitions import repartition_by_keys
from roadflow.operators.ranking import RECORD_ORDER, latest_n_per_group
from roadflow.schemas import RAW_READINGS, STANDARD_CAPACITY
from roadflow.sources.scratch import materialize

LAGS = (1, 2, 3, 6, 12)
WINDOWS = (3, 6, 12)
HISTORY_LENGTH = max(LAGS + WINDOWS)

# Non-feature columns of the feature matrix.
MATRIX_KEYS = ("road_id", "seq", "ts")
LABEL = "congestion_level"

BLOCK_KEY = ("road_id", "block")

_SEQUENCE_BLOCK_ROWS = 4_000


def lag_name(steps: int, value: str = "vehicle_count") -> str:
    return f"{value}_lag_{steps}"


HISTORY_FEATURES = (
    *[lag_name(steps) for steps in LAGS],
    *[
        f"rolling_{statistic}_{length}"
        for length in WINDOWS
        for statistic in ("avg", "std")
    ],
    "traffic_growth_rate",
)

# The features that precede the indicators and the road code, in the order that models expect.
NUMERIC_FEATURES = (
    "vehicle_count",
    "average_speed",
    "day_of_week",
    "holiday_flag",
    "hour_of_day",
    "minute_of_hour",
    "day_of_month",
    "month",
    "week_of_year",
    "weekend_flag",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    *HISTORY_FEATURES,
    "speed_drop_rate",
    "volume_capacity_ratio",
)


def full_feature_list(vocabulary: Vocabulary) -> list[str]:
    """Return the ordered feature names for a feed with no missing columns."""
    return [*NUMERIC_FEATURES, *vocabulary.indicators(), "road_id_enc"]


def feature_names(matrix: DataFrame) -> list[str]:
    """Return the model input columns of a feature matrix, excluding the keys and label."""
    return [name for name in matrix.columns if name not in (*MATRIX_KEYS, LABEL)]


def with_calendar(df: DataFrame, time_column: str = "ts") -> DataFrame:
    """Add calendar and cyclical features, overwriting any existing ``day_of_week`` column."""
    ts = col(time_column)
    return df.withColumns(calendar_columns(ts) | cyclical_columns(ts))


def with_ratios(df: DataFrame, formulas: Formulas = Formulas.TRAINING) -> DataFrame:
    """Add the ratio of volume to standard capacity and, if speed is present, its drop rate."""
    count = col("vehicle_count")
    ratios = {"volume_capacity_ratio": volume_capacity_ratio(count)}
    if "average_speed" in df.columns:
        ratios["speed_drop_rate"] = speed_drop_rate(
            col("average_speed"), count, formulas
        )
    return df.withColumns(ratios)


def with_own_capacity(df: DataFrame, roads: DataFrame) -> DataFrame:
    """Add the ratio of volume to road capacity, using the standard one if missing or invalid."""
    capacities = roads.where(col("capacity") > 0).select("road_id", "capacity")
    capacity = coalesce("capacity", lit(STANDARD_CAPACITY))
    return join_by_road(df, capacities).select(
        *df.columns,
        capacity.alias("capacity_used"),
        volume_capacity_ratio(col("vehicle_count"), capacity).alias(
            "own_capacity_ratio"
        ),
    )


def with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Set ``holiday_flag`` from a calendar, in which a date may be listed more than once."""
    dates = holidays.select("holiday_date").distinct()
    joined = df.join(dates, col("ts").cast("date") == col("holiday_date"), "left")
    flag = col("holiday_date").isNotNull().cast("int")
    return joined.withColumn("holiday_flag", flag).drop("holiday_date")


def earlier_values(
    window: WindowSpec, depth: int = HISTORY_LENGTH, value: str = "vehicle_count"
) -> dict[str, Column]:
    """Return lags 1 to ``depth`` of a column; null where the road has too little history."""
    return {lag_name(n, value): lag(value, n).over(window) for n in range(1, depth + 1)}


def summarise_history(
    df: DataFrame,
    formulas: Formulas = Formulas.TRAINING,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    value: str = "vehicle_count",
) -> DataFrame:
    """Reduce :func:`earlier_values` to the requested lags, rolling statistics and growth rate.

    Arithmetic on lag columns works for both training and serving, and takes half the time of
    sliding window aggregates. Nulls are ignored, and the standard deviation of fewer than two
    values is 0.
    """
    lag_names = [lag_name(n, value) for n in range(1, max([1, *lags, *windows]) + 1)]
    # Summing offsets from the latest value keeps the variance of large, similar values accurate.
    latest = coalesce(*lag_names).cast("double")
    offsets = [coalesce(col(name) - col("_latest"), lit(0.0)) for name in lag_names]
    terms = {
        "_size": [col(name).isNotNull().cast("double") for name in lag_names],
        "_offsets": offsets,
        "_squares": [offset * offset for offset in offsets],
    }
    sums = {
        f"{name}_{n}": sum_columns(exprs[:n])
        for name, exprs in terms.items()
        for n in windows
    }
    statistics = []
    for length in dict.fromkeys(windows):
        count, offset_sum, square_sum = (col(f"{name}_{length}") for name in terms)
        dof = count if formulas is Formulas.SERVING else count - 1
        variance = ratio_or_zero(
            count * square_sum - offset_sum * offset_sum, count * dof
        )
        statistics += [
            try_divide(count * col("_latest") + offset_sum, count).alias(
                f"rolling_avg_{length}"
            ),
            sqrt(variance).alias(f"rolling_std_{length}"),
        ]
    with_sums = df.withColumn("_latest", latest).withColumns(sums)
    return with_sums.select(
        *[name for name in df.columns if name not in lag_names],
        *[lag_name(steps, value) for steps in dict.fromkeys(lags)],
        *statistics,
        growth_rate(col(value), col(lag_names[0]), formulas).alias(
            "traffic_growth_rate"
        ),
    )


def lag_rolling_features(
    records: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    value: str = "vehicle_count",
    key: str = "road_id",
) -> DataFrame:
    """Compute lags, growth rate and rolling statistics of preceding rows for each record."""
    if min([*lags, *windows], default=1) < 1:
        raise ValueError("lags and window lengths must be at least 1")
    ordered = OrderedRows.of(records.select("id", key, "ts", value), RECORD_ORDER, key)
    depth = max([1, *lags, *windows])
    lagged = ordered.look_back(
        depth, partial(earlier_values, depth=depth, value=value)
    ).rows
    return summarise_history(lagged, lags=lags, windows=windows, value=value)


def affected_features(records: DataFrame, is_new: Column) -> DataFrame:
    """Compute :func:`lag_rolling_features` for new records and those with one in their lookback.

    For each road, only the rows from its earliest new record onwards are shuffled, along with the
    lookback rows that precede them.
    """
    first_new = (
        records.where(is_new).groupBy("road_id").agg(F.min("ts").alias("first_new"))
    )
    counts = records.select(
        "id", "road_id", "ts", "vehicle_count", is_new.alias("is_new")
    )
    joined = join_by_road(counts, materialize(first_new, "first-new"), "inner")
    is_recent = col("ts") >= col("first_new")
    lookback = latest_n_per_group(
        joined.where(~is_recent), "road_id", RECORD_ORDER, HISTORY_LENGTH
    )
    candidates = (
        joined.where(is_recent).union(lookback.select(joined.columns)).drop("first_new")
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-HISTORY_LENGTH, Window.currentRow)
        return earlier_values(window) | {"is_affected": F.max("is_new").over(frame)}

    ordered = OrderedRows.of(
        materialize(candidates, "stretch"), RECORD_ORDER, key="road_id"
    )
    lagged = ordered.look_back(HISTORY_LENGTH, build_window_columns).rows
    affected = summarise_history(lagged.where("is_affected"))
    change_type = when(col("is_new"), "inserted").otherwise("updated")
    feature_columns = affected.drop("id", "is_new", "is_affected").columns
    return affected.select("id", change_type.alias("change_type"), *feature_columns)


def apply_corrections(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Update existing :func:`lag_rolling_features` after records are corrected or deleted.

    A row is stale if its id and count no longer match any record. Each road is recomputed from its
    earliest stale row onwards; all other rows are unchanged.
    """
    stale = existing.join(
        records.select("id", "vehicle_count"), ["id", "vehicle_count"], "left_anti"
    )
    first_stale = materialize(
        stale.groupBy("road_id").agg(F.min("ts").alias("since")), "first-stale"
    )
    needs_recompute = coalesce(col("ts") >= col("since"), lit(False))
    recomputed = affected_features(
        join_by_road(records, first_stale, "inner"), needs_recompute
    )
    unchanged = join_by_road(existing, first_stale).where(~needs_recompute)
    return unchanged.select(existing.columns).unionByName(
        recomputed.drop("change_type")
    )


def reading_order(readings: DataFrame) -> list[str]:
    """Return the sort columns for a road's processed readings.

    Processed readings have no id, so the remaining columns break timestamp ties: first the feed's
    columns in schema order, regardless of their order in the file, then any extra columns.
    """
    columns = dict.fromkeys([*RAW_READINGS.names, *readings.columns])
    return [
        "ts",
        *[n for n in columns if n in readings.columns and n not in ("road_id", "ts")],
    ]


def _in_road_order(readings: DataFrame, row_count: int | None = None) -> OrderedRows:
    return OrderedRows.of(readings, reading_order(readings), "road_id", row_count)


def matrix_keys(readings: DataFrame) -> DataFrame:
    """Return the feature matrix's keys and label; ``seq`` is the row number within each road."""
    numbered = _in_road_order(readings).numbered("seq").rows
    return numbered.where(col("seq") > HISTORY_LENGTH).select(*MATRIX_KEYS, LABEL)


def with_full_history(
    readings: DataFrame,
    numbered: bool = True,
    row_count: int | None = None,
    per_road: DataFrame | None = None,
) -> DataFrame:
    """Add :func:`earlier_values` and drop readings with incomplete history.

    Also adds ``seq`` if ``numbered``, and joins ``per_road`` without reshuffling the readings.
    """
    row_count = readings.count() if row_count is None else row_count
    ordered = _in_road_order(readings, row_count)
    ordered = ordered.look_back(HISTORY_LENGTH, earlier_values, row_count=row_count)
    ordered = ordered.numbered("seq") if numbered else ordered
    return _filter_complete_histories(
        (ordered if per_road is None else ordered.joined(per_road)).rows
    )


def _filter_complete_histories(lagged: DataFrame) -> DataFrame:
    lag_names = [lag_name(n) for n in range(1, HISTORY_LENGTH + 1)]
    # No nulls remain, but making the lags non-nullable keeps generated code small enough to compile.
    return lagged.where(col(lag_names[-1]).isNotNull()).fillna(0, lag_names)


def feature_matrix(
    readings: DataFrame,
    vocabulary: Vocabulary,
    road_codes: DataFrame,
    row_count: int | None = None,
    text_columns: Sequence[str] = (),
    overlap: int = 0,
) -> DataFrame:
    """Build the keys, label and features for every processed reading with a full history.

    Extra numeric columns are included as features, and ``text_columns`` pass through unchanged.
    Passing the readings' ``row_count`` saves a scan. A non-zero ``overlap`` returns the rows in
    overlapping blocks; see :func:`feature_matrix_from_blocks`.
    """
    if overlap:
        row_count = readings.count() if row_count is None else row_count
        blocks = history_blocks(
            readings, road_codes, row_count, HISTORY_LENGTH + overlap
        )
        return feature_matrix_from_blocks(
            blocks, vocabulary, text_columns, overlapping=True
        )
    lagged = with_full_history(readings, row_count=row_count, per_road=road_codes)
    encoded = lagged.withColumn("road_id_enc", code_or_fallback())
    return _select_matrix_columns(encoded, readings.schema, vocabulary, text_columns)


def history_blocks(
    readings: DataFrame,
    road_codes: DataFrame,
    row_count: int,
    depth: int = HISTORY_LENGTH,
) -> DataFrame:
    """Split processed readings into blocks that include their lookback rows, and add road codes.

    Blocks are identified by ``BLOCK_KEY``. Most roads fit in one block; a trunk road spans many.
    """
    ordered = _in_road_order(readings, row_count)
    blocks = repartition_by_keys(ordered.self_contained(depth), BLOCK_KEY, row_count)
    encoded = blocks.join(
        ordered.per_block(road_codes, "block"), list(BLOCK_KEY), "left"
    )
    return encoded.select(*blocks.columns, code_or_fallback().alias("road_id_enc"))


def feature_matrix_from_blocks(
    blocks: DataFrame,
    vocabulary: Vocabulary,
    text_columns: Sequence[str] = (),
    overlapping: bool = False,
) -> DataFrame:
    """Build the :func:`feature_matrix` from :func:`history_blocks` in a single window pass.

    If the blocks are bucketed by their key, this needs one scan and no shuffle. If ``overlapping``,
    the output includes ``block`` and ``place`` (the row number within the block), and lookback rows
    that have a full history are retained with a null ``seq``.
    """
    readings = blocks.drop("block", "rows_before", "is_lead_in", "road_id_enc")
    window = Window.partitionBy(*BLOCK_KEY).orderBy(*reading_order(readings))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_original = ~col("is_lead_in")
    seq = col("rows_before") + count_if(is_original).over(cumulative_window)
    positions = {"seq": when(is_original, seq), "place": row_number().over(window)}
    lagged = blocks.withColumns(
        earlier_values(window) | (positions if overlapping else {"seq": seq})
    )
    df = _filter_complete_histories(
        lagged if overlapping else lagged.where(is_original)
    )
    passthrough_columns = (
        (*text_columns, "block", "place") if overlapping else text_columns
    )
    return _select_matrix_columns(df, readings.schema, vocabulary, passthrough_columns)


def _select_matrix_columns(
    encoded: DataFrame,
    schema: StructType,
    vocabulary: Vocabulary,
    text_columns: Sequence[str] = (),
) -> DataFrame:
    base_columns = (*MATRIX_KEYS, LABEL, *NUMERIC_FEATURES)
    numeric_columns = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    df = with_ratios(with_calendar(summarise_history(encoded)))
    return df.select(
        *[name for name in base_columns if name in df.columns],
        *[
            name
            for name in (*numeric_columns, *text_columns)
            if name not in base_columns
        ],
        *[column.alias(name) for name, column in vocabulary.indicators().items()],
        "road_id_enc",
    )


def aligned_features(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the named features in order as doubles, using 0 for columns missing from ``df``."""
    present = set(df.columns)
    return [
        (col(n).cast("double") if n in present else lit(0.0)).alias(n) for n in names
    ]


def sequence_windows(matrix: DataFrame, steps: int = 6, overlap: int = 0) -> DataFrame:
    """Collect the feature vectors of the ``steps`` rows before each matrix row, oldest first.

    Sequences never span roads. A :func:`feature_matrix` built with an ``overlap`` is already
    partitioned into the required blocks, so its wide rows are not shuffled.
    """
    if 0 < overlap < steps:
        raise ValueError(
            "the blocks must overlap by at least as many rows as a sequence has"
        )
    block_columns = ("block", "place") if overlap else ()
    vector = array(aligned_features(matrix, feature_names(matrix.drop(*block_columns))))
    vectors = matrix.select(*MATRIX_KEYS, LABEL, *block_columns, vector.alias("vector"))
    vectors = vectors if overlap else _split_into_overlapping_blocks(vectors, steps)
    window = Window.partitionBy(*BLOCK_KEY).orderBy("place")
    lagged_vectors = [
        lag("vector", offset).over(window) for offset in range(steps, 0, -1)
    ]
    return (
        vectors.withColumn("time_steps", array(lagged_vectors))
        .where(col("seq").isNotNull() & col("time_steps")[0].isNotNull())
        .select(*MATRIX_KEYS, LABEL, "time_steps")
    )


def _split_into_overlapping_blocks(df: DataFrame, overlap: int) -> DataFrame:
    """Split each road into overlapping blocks by integer division of ``seq``, which has no gaps."""
    block_size = max(_SEQUENCE_BLOCK_ROWS, overlap)
    primary_block = expr(f"seq div {block_size}")
    block = explode(
        sequence(primary_block, expr(f"(seq + {overlap}) div {block_size}"))
    )
    blocks = df.withColumns({"place": col("seq"), "block": block}).repartition(
        *BLOCK_KEY
    )
    return blocks.withColumn("seq", when(col("block") == primary_block, col("seq")))

"""Model training and scoring on external CSV files with arbitrary column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from roadflow.functions.levels import LEVELS, level_code, level_name
from roadflow.functions.names import quoted
from roadflow.functions.numbers import is_finite, parse_integer
from roadflow.models import classifiers, registry
from roadflow.operators import evaluation
from roadflow.operators.features import LABEL
from roadflow.operators.splits import TEST_SHARE, split_by_order
from roadflow.schemas import INT
from roadflow.sources.csv_files import read_csv_as_strings
from roadflow.sources.scratch import materialize
from roadflow.sources.store import Store
from roadflow.sources.tables import create_literal_df

# Numbers sort by value, anything else as text, and ties keep the order in which they were read.
_ORDER_COLUMNS = ("order_number", "order_text", "place")


def _positional_names(feature_names: Sequence[str]) -> list[str]:
    """Return positional feature aliases, as input names may collide with columns used in training."""
    return [f"feature_{position}" for position in range(len(feature_names))]


def _parse_number(column: str) -> Column:
    value = col(quoted(column)).try_cast("double")
    return when(is_finite(value), value)


def _parse_level(column: str) -> Column:
    raw_value = col(quoted(column))
    code = parse_integer(raw_value, INT)
    return coalesce(level_code(raw_value), when(code.between(0, len(LEVELS) - 1), code))


def _parse_training_rows(
    raw_df: DataFrame, feature_names: Sequence[str], order_col: str, target_col: str
) -> DataFrame:
    """Parse raw training rows. Missing or invalid values raise an error that names their columns."""
    order_text = col(quoted(order_col))
    exprs = {
        order_col: order_text,
        target_col: _parse_level(target_col),
        **{name: _parse_number(name) for name in feature_names},
    }
    aliases = dict(
        zip(
            exprs, ["order_text", LABEL, *_positional_names(feature_names)], strict=True
        )
    )
    parsed = raw_df.select(
        *[expr.alias(aliases[column]) for column, expr in exprs.items()],
        coalesce(order_text.try_cast("decimal(38,12)"), lit(0)).alias("order_number"),
        monotonically_increasing_id().alias("place"),
    )
    rows = materialize(parsed, "examples")
    null_counts = rows.agg(
        *[count_if(col(name).isNull()) for name in aliases.values()]
    ).first()
    invalid_counts = {
        column: count
        for column, count in zip(aliases, null_counts, strict=True)
        if count
    }
    if invalid_counts:
        raise ValueError(
            f"the training file has empty or unreadable cells, by column: {invalid_counts}"
        )
    return rows


def score_cells(raw_df: DataFrame, model: registry.SavedModel) -> DataFrame:
    """Add or overwrite ``predicted_congestion``, leaving the other string columns unchanged.

    Features are matched by name. Missing columns and empty or unparseable values default to 0.
    """
    feature_names = model.feature_names
    aliases = _positional_names(model.feature_names)
    features = [
        coalesce(_parse_number(name), lit(0.0)).alias(alias)
        for name, alias in zip(feature_names, aliases, strict=True)
        if name in raw_df.columns
    ]
    inputs = raw_df.select(struct("*").alias("cells"), *features)
    scored = classifiers.with_predictions(inputs, model.pipeline, aliases)
    row = col("cells").withField(
        "predicted_congestion", level_name(col("predicted_class"))
    )
    return scored.select(row.alias("row")).select("row.*")


def train_and_score_files(
    spark: SparkSession,
    train_path: str,
    score_path: str,
    output_dir: str,
    order_column: str,
    target_column: str = LABEL,
    test_share: float = TEST_SHARE,
    kind: str = "random_forest",
    multiline: bool = False,
    *,
    make_classifiers: classifiers.ClassifierFactory = classifiers.standard_classifiers,
) -> Store:
    """Fit a classifier on one plain CSV file or folder, save it, and score another with it.

    ``target_column`` holds level codes or names, and every other column except ``order_column`` is
    a numeric feature. The last ``test_share`` of the rows by ``order_column`` is held out for
    testing. Publishes the model with its feature list, its test-set ``metrics``, and the
    ``scored`` table as CSV. Set ``multiline`` if quoted fields may contain line breaks.
    """
    raw_df = read_csv_as_strings(spark, train_path, "training file", multiline)
    unscored = read_csv_as_strings(spark, score_path, "file to score", multiline)
    feature_names = [
        name for name in raw_df.columns if name not in (order_column, target_column)
    ]
    if not feature_names or len(feature_names) != len(raw_df.columns) - 2:
        required = f"{order_column}, {target_column} and at least one feature"
        raise ValueError(
            f"the training file needs the columns {required}, but has {raw_df.columns}"
        )

    rows = _parse_training_rows(raw_df, feature_names, order_column, target_column)
    aliases = _positional_names(feature_names)
    split = split_by_order(rows, _ORDER_COLUMNS, test_share)
    estimators = classifiers.select_classifiers(
        make_classifiers, split.train_rows, [kind]
    )
    label = classifiers.level_label()
    needs_cache = classifiers.needs_cached_rows(estimators.values())
    # The random forest samples rows by key, so duplicate rows need distinct keys.
    key = ["order_text", *aliases, *([] if needs_cache else ["place"])]
    with classifiers.training_examples(
        split.train,
        split.train_rows,
        aliases,
        label,
        in_order=needs_cache,
        key=key,
        cached=needs_cache,
    ) as examples:
        fitted = classifiers.fit_classifiers(examples, estimators)
    output = Store(spark, output_dir)
    empty_road_encoding = create_literal_df(
        spark, [], "road_id string, road_id_enc long"
    )
    registry.save_models(
        output, fitted, feature_names, empty_road_encoding, split.train_rows
    )

    model = registry.load_model(output, kind)
    test_predictions = classifiers.with_predictions(split.test, model.pipeline, aliases)
    confusion_counts = test_predictions.agg(
        evaluation.confusion_cells(col(LABEL), col("predicted_class"))
    )
    output.replace(
        "metrics", evaluation.classification_metrics(confusion_counts, "test_rows")
    )
    output.replace_as("scored", score_cells(unscored, model), "csv")
    return output.publish()

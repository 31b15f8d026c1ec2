"""Tests for retraining on stored readings and training on user-supplied files."""

from functools import partial

import pytest

from roadflow.models import registry
from roadflow.plans import plain_files, training
from roadflow.queries.inputs import create_features_dir
from tests.builders import at, raw_reading, write_table
from tests.compare import assert_rows
from tests.test_models import small_classifiers

train_and_score = partial(
    plain_files.train_and_score_files, make_classifiers=small_classifiers
)


def make_reading(index, road_id, busy_level):
    count, level = (900, busy_level) if index % 2 else (100, "Low")
    return raw_reading(
        index, road_id=road_id, vehicle_count=count, congestion_level=level
    )


def write_input_files(base_dir, training_lines, lines_to_score=("load", "1")):
    paths = base_dir / "train.csv", base_dir / "score.csv"
    for path, lines in zip(paths, (training_lines, lines_to_score), strict=True):
        path.write_text("\n".join(lines))
    return *map(str, paths), str(base_dir / "out")


def test_trains_on_earliest_rows_and_matches_arbitrary_features_by_name(
    spark, tmp_path
):
    # "Medium" occurs only in the held-out last quarter, so predicting it would indicate leakage.
    levels = {n: "Medium" if n >= 90 else ("0", "2.0")[n % 2] for n in range(120)}
    lines = [f"{n % 2 * 900},{n // 4},7,{level}" for n, level in levels.items()]
    lines_to_score = ["predicted_class,veh. per h", "007,900", '"a,b",', ",unreadable"]
    paths = write_input_files(
        tmp_path, ["veh. per h,day,label,jam", *lines], lines_to_score
    )
    output = train_and_score(spark, *paths, "day", "jam", 0.25)
    model = registry.load_model(output)
    assert (model.feature_names, model.train_rows) == (["veh. per h", "label"], 90)
    assert_rows(output.read("metrics")["test_rows", "accuracy"], [(30, 0.0)])
    scored_df = spark.read.csv(f"{paths[2]}/scored", header=True)
    assert scored_df.columns == [
        "predicted_class",
        "veh. per h",
        "predicted_congestion",
    ]
    assert_rows(
        scored_df,
        [("007", "900", "High"), ("a,b", None, "Low"), (None, "unreadable", "Low")],
    )


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (["id,load", "1,1"], "needs the columns id, jam"),
        (["id,jam", "1,1"], "at least one feature"),
        (["id,load,jam", "1,NaN,3", "2,x,1"], "'jam': 1, 'load': 2"),
        (["id,load,jam"], "no training rows"),
    ],
)
def test_invalid_training_file_raises_descriptive_error(
    spark, tmp_path, lines, message
):
    with pytest.raises(ValueError, match=message):
        train_and_score(spark, *write_input_files(tmp_path, lines), "id", "jam")


def test_missing_scoring_file_raises_before_training(spark, tmp_path):
    train_path, _, output_dir = write_input_files(tmp_path, ["id,load,jam"])
    with pytest.raises(FileNotFoundError, match="file to score"):
        train_and_score(
            spark, train_path, str(tmp_path / "nowhere"), output_dir, "id", "jam"
        )

"""Registry of saved classifiers with the ordered feature lists and road codes used in training."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from roadflow.models.boosting import get_boosters
from roadflow.models.classifiers import with_predictions
from roadflow.models.forest_tables import LazyForestModel
from roadflow.models.sparse import SparseIndicators
from roadflow.models.tree_scoring import cache_flat_trees
from roadflow.session import run_concurrently
from roadflow.sources import files
from roadflow.sources.scratch import materialize
from roadflow.sources.store import Store
from roadflow.sources.tables import create_literal_df

# Alias used to look up the model for scoring.
DEFAULT_ALIAS = "default"

# Priority order for choosing the default among saved models, regardless of evaluation results.
_PREFERRED_MODELS = ("subsampled_boosting", "random_forest")

_MODELS_PREFIX = "models/"
_ROAD_CODES = "road_codes"
_VOCABULARIES = "vocabularies"
_TRAIN_ROWS = "train_rows"
_SPLIT = "split"


@dataclass(frozen=True)
class SavedModel:
    """A classifier loaded from a models folder, with the artifacts needed for inference."""

    pipeline: PipelineModel
    feature_names: list[str]
    road_codes: DataFrame
    folder: str
    train_rows: int | None
    indicators: SparseIndicators | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add class and probabilities. Missing features default to 0; other columns are kept."""
        return with_predictions(df, self.pipeline, self.feature_names, self.indicators)

    def detached(self) -> Self:
        """Return a copy that remains usable after retraining replaces the saved files."""
        road_codes = materialize(self.road_codes, "road-codes")
        indicators = self.indicators
        if indicators is not None:
            vocabulary = materialize(indicators.vocabulary, "vocabulary")
            indicators = replace(indicators, vocabulary=vocabulary)
        return replace(self, road_codes=road_codes, indicators=indicators)

    def top_features(self, limit: int = 20) -> DataFrame:
        """Return the top features by importance, then name. Empty for a linear model."""
        classifier = self.pipeline.stages[-1]
        models = get_boosters(classifier) or [classifier]
        importances = [
            m.featureImportances.toArray()
            for m in models
            if hasattr(m, "featureImportances")
        ]
        features = (
            zip(self.feature_names, sum(importances) / len(importances), strict=True)
            if importances
            else []
        )
        ranked = sorted(features, key=lambda feature: (-feature[1], feature[0]))
        rows = [
            (rank, *feature) for rank, feature in enumerate(ranked[:limit], start=1)
        ]
        schema = "row_no int, feature_name string, importance double"
        return create_literal_df(self.road_codes.sparkSession, rows, schema)


def save_feature_list(
    spark: SparkSession, folder: str, feature_names: Sequence[str]
) -> None:
    files.publish_text(
        spark, f"{folder}/features.json", json.dumps(list(feature_names), indent=1)
    )


def load_feature_list(spark: SparkSession, folder: str) -> list[str]:
    files.require_exists(spark, f"{folder}/features.json", "feature list")
    return json.loads(files.read_text(spark, f"{folder}/features.json"))


def save_models(
    store: Store,
    models: Mapping[str, PipelineModel],
    feature_names: Sequence[str],
    road_codes: DataFrame,
    train_rows: int,
) -> None:
    """Stage models, replacing existing ones with the same name.

    The default is reselected only if none is set or ``models`` includes a preferred model.
    """

    def save_model(model: PipelineModel, folder: str) -> None:
        if len(model.stages) == 1 and isinstance(model.stages[0], LazyForestModel):
            model.stages[0].save_pipeline(f"{folder}/pipeline", model.uid)
        else:
            stages = [
                s.as_mllib() if isinstance(s, LazyForestModel) else s
                for s in model.stages
            ]
            PipelineModel(stages).save(f"{folder}/pipeline")
        save_feature_list(store.spark, folder, feature_names)

    tasks = [
        partial(save_model, model, store.new_folder(_MODELS_PREFIX + n))
        for n, model in models.items()
    ]
    code_tables = {f"{_ROAD_CODES}/{name}": road_codes for name in models}
    run_concurrently(store.spark, partial(store.replace_all, code_tables), *tasks)
    store.marks.update({f"{_TRAIN_ROWS}/{name}": train_rows for name in models})
    if "default_model" not in store.marks or models.keys() & _PREFERRED_MODELS:
        set_default(
            store,
            next(
                name for name in (*_PREFERRED_MODELS, *models) if has_model(store, name)
            ),
        )


def save_indicators(store: Store, name: str, indicators: SparseIndicators) -> None:
    """Stage the vocabulary of a model that was fitted on sparse vectors."""
    store.replace(f"{_VOCABULARIES}/{name}", indicators.vocabulary)


def save_split(store: Store, model_names: Iterable[str], **options: object) -> None:
    """Stage the train/test split options so that each model is evaluated on held-out rows."""
    store.marks.update({f"{_SPLIT}/{name}": options for name in model_names})


def get_split_options(store: Store, name: str) -> dict[str, object]:
    return store.marks.get(f"{_SPLIT}/{name}", {})


def set_default(store: Store, name: str) -> None:
    """Stage an update of the default alias, which also switches the feature list and road codes."""
    store.marks["default_model"] = name


def get_default_name(store: Store) -> str:
    """Return the name of the model that the default alias points to."""
    return store.marks["default_model"]


def has_model(store: Store, name: str) -> bool:
    return _MODELS_PREFIX + name in store


def _load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load a pipeline and collect ensemble nodes for scoring (bounded by tree count and depth)."""
    if forest := LazyForestModel.of_pipeline(spark, folder):
        return PipelineModel([forest])
    pipeline = PipelineModel.load(folder)
    classifier = pipeline.stages[-1]
    stages_glob = f"{folder}/stages/*"
    if len(pipeline.stages) > 1:
        return pipeline
    for i, booster in enumerate(get_boosters(classifier)):
        cache_flat_trees(
            booster, spark.read.parquet(f"{stages_glob}/stages/{i}_*/data").toArrow()
        )
    return pipeline


def load_model(store: Store, name: str = DEFAULT_ALIAS) -> SavedModel:
    name = store.marks.get("default_model", name) if name == DEFAULT_ALIAS else name
    if not has_model(store, name):
        raise FileNotFoundError(
            f"model {name} not found in {store.root}: run train_models first"
        )
    folder = store.path(_MODELS_PREFIX + name)
    vocab_table = f"{_VOCABULARIES}/{name}"
    return SavedModel(
        pipeline=_load_pipeline(store.spark, f"{folder}/pipeline"),
        feature_names=load_feature_list(store.spark, folder),
        road_codes=store.read(f"{_ROAD_CODES}/{name}"),
        folder=folder,
        train_rows=store.marks.get(f"{_TRAIN_ROWS}/{name}"),
        indicators=(
            SparseIndicators.of(store.read(vocab_table))
            if vocab_table in store
            else None
        ),
    )

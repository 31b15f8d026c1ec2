"""CLI for ``python -m roadflow <job> ...``. Jobs map to subcommands, parameters to options."""

import argparse
import inspect
import logging
import os
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from roadflow.plans import (
    end_to_end,
    maintenance,
    plain_files,
    preparation,
    reports,
    retraining,
    scoring,
    training,
    tuning,
    upkeep,
)
from roadflow.session import local_settings, get_or_create_session
from roadflow.sources.store import Store
from roadflow.streaming import predictions, readings
from roadflow.streaming.runner import StreamOutput

JOBS: tuple[Callable[..., Store | StreamOutput], ...] = (
    end_to_end.raw_to_predictions,
    preparation.import_counter_files,
    preparation.prepare_readings,
    preparation.bucket_readings,
    preparation.build_feature_matrix,
    preparation.counter_files_to_features,
    preparation.resample_readings,
    preparation.ordered_split,
    preparation.refresh_features,
    training.train_models,
    training.evaluate_models,
    training.train_sparse_classifier,
    tuning.tune_classifier,
    training.forecast_next_level,
    training.forecast_vehicle_count,
    training.week_ahead_outlook,
    training.train_recurrent_classifier,
    retraining.retrain_from_store,
    plain_files.train_and_score_files,
    scoring.score_requests,
    scoring.predict_and_log,
    scoring.batch_predict,
    scoring.explain_predictions,
    reports.exploration_report,
    reports.dashboard_refresh,
    reports.export_records,
    reports.read_records,
    reports.arrival_delays,
    reports.feature_drift,
    maintenance.initialize_store,
    maintenance.validate_uploads,
    maintenance.bulk_load_records,
    maintenance.apply_record_edits,
    maintenance.apply_road_edits,
    maintenance.retire_roads,
    maintenance.delete_predictions,
    maintenance.purge_predictions,
    upkeep.maintain_store,
    upkeep.reorganize_records,
    readings.stream_prepare_readings,
    readings.stream_hourly_profile,
    readings.stream_road_state,
    readings.stream_history,
    readings.stream_record_edits,
    predictions.stream_scoring,
    predictions.stream_live_predictions,
    predictions.stream_prediction_outcomes,
)


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` keyword arguments."""
    origin = typing.get_origin(annotation)
    if origin is typing.Literal:
        return {"choices": typing.get_args(annotation)}
    if origin is Sequence:
        return {"nargs": "+", **_argparse_options(*typing.get_args(annotation))}
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": {int: int, float: float, datetime: datetime.fromisoformat}.get(
            annotation, str
        )
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "roadflow", description="Road-traffic jobs on Apache Spark."
    )
    parser.add_argument(
        "--local", action="store_true", help="use settings for a single machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.kind is parameter.KEYWORD_ONLY:
                continue
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_argparse_options(parameter.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then print its outputs and any superseded directories that can be deleted."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    is_local = options.pop("local")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadflow").setLevel(logging.INFO)
    output = job(
        get_or_create_session(local_settings(os.cpu_count()) if is_local else None),
        **options,
    )
    for name in output.names():
        print(name, *output.folders(name), sep="\t")
    for folder, size in (
        output.superseded() if isinstance(output, Store) else {}
    ).items():
        print("may be removed", folder, f"{size} bytes", sep="\t")

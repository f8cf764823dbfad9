"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from typing import Literal, get_args, get_origin

from careloom.plans import (
    cohorts,
    ingest,
    mortality,
    phenotypes,
    samples,
    seizures,
    sequences,
    updates,
)
from careloom.session import build_session

JOBS = (
    ingest.ingest_events,
    ingest.ingest_clinical,
    ingest.ingest_signals,
    ingest.ingest_samples,
    cohorts.cohort_report,
    samples.count_samples_etl,
    samples.domain_samples_etl,
    samples.export_unlabelled_samples,
    mortality.classifier_report,
    mortality.cross_validation_report,
    mortality.tune_model,
    mortality.model_leaderboard,
    mortality.best_model_predictions,
    mortality.predict_unlabelled,
    mortality.predict_delivery,
    mortality.predict_from_events,
    mortality.sgd_train,
    mortality.sgd_evaluate,
    mortality.mortality_scores,
    phenotypes.phenotype_clustering,
    phenotypes.tuple_clustering,
    phenotypes.cluster_sweep,
    sequences.visit_sequence_etl,
    sequences.visit_training_report,
    sequences.visit_mortality,
    seizures.seizure_classifier,
    seizures.seizure_network_report,
    updates.merge_delivery,
    updates.run_stream,
)


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` keyword arguments for a job parameter."""
    annotation = parameter.annotation
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    elif get_origin(annotation) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    elif annotation in (int, int | None):
        kwargs = {"type": int}
    else:
        kwargs = {"type": float} if annotation is float else {"metavar": "URI"}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "careloom", description="Patient-record analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "'")
        name = job.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    job(build_session(f"careloom {job.__name__}"), **options)

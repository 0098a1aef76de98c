"""Command-line interface: ``python -m lapsewatch <job> [options]``.

Each job in ``lapsewatch.plans`` is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from lapsewatch.features.blocks import FEATURE_BLOCKS
from lapsewatch.models.presets import PRESETS, Preset
from lapsewatch.plans import streams
from lapsewatch.plans.features import backfills, blocks, families
from lapsewatch.plans.ingest import deliveries, extracts
from lapsewatch.plans.insights import churn, payments
from lapsewatch.plans.modelling import (
    baselines,
    from_files,
    labels,
    predictions,
    samples,
    scoring,
    selection,
    studies,
)
from lapsewatch.plans.profiling import estimates, histories, members, rows, tables
from lapsewatch.session import get_or_create_session
from lapsewatch.snapshots import Cycle

_JOB_MODULES = (
    *(deliveries, extracts),
    *(tables, members, rows, histories, estimates),
    *(blocks, families, backfills),
    *(payments, churn),
    *(labels, selection, samples, baselines, scoring, from_files, studies, predictions),
    streams,
)

_CHOICES = {"block": FEATURE_BLOCKS, "population": ("prior", "train", "score")}

_HELP = {
    "data_dir": "the folder of the input tables",
    "out_dir": "where results are saved, and are reused from on a later run",
    "preset": f"{', '.join(PRESETS)} or quick, then any changes, as in default,rounds=80,"
    "history.depth=6 (default: %(default)s)",
    "inbox": "the folder in which new Parquet files arrive",
    "every": "keep running, with a batch at this interval, such as '5 minutes'",
    "delivery_dir": "read the files in DELIVERY_DIR/<feed>/ instead of the csv_lines table",
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    run_command(discover_jobs(), "lapsewatch", "Churn analytics on Spark.", argv)


def run_command(
    jobs: dict[str, Callable[..., DataFrame]],
    prog: str,
    description: str,
    argv: Sequence[str] | None = None,
) -> None:
    """Parse the arguments, run the selected job, and print or save its result."""
    options = vars(_build_parser(jobs, prog, description).parse_args(argv))
    job_name, master, save_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    result_df = jobs[job_name](get_or_create_session(master), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser(
    jobs: dict[str, Callable[..., DataFrame]], prog: str, description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        _, *parameters = inspect.signature(job).parameters.values()
        text = inspect.getdoc(job)
        for parameter in parameters:
            text = text.replace(f"``{parameter.name}``", _flag_name(parameter))
        text = text.replace("``", "")
        summary = text.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=text)
        for parameter in parameters:
            subparser.add_argument(
                _flag_name(parameter),
                dest=parameter.name,
                **_argparse_options(parameter),
            )
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
    return parser


def _flag_name(parameter: inspect.Parameter) -> str:
    return (
        "--cutoff"
        if parameter.annotation is Cycle
        else f"--{parameter.name.replace('_', '-')}"
    )


def _argparse_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Derive ``add_argument`` options from a job parameter's annotation and default."""
    annotation = parameter.annotation
    default = parameter.default
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is Cycle:
        text = f"the scoring cutoff (default: {default.score.cutoff})"
        return {
            "type": cutoff,
            "default": default,
            "metavar": "YYYY-MM-DD",
            "help": text,
        }
    arg_type = (
        preset
        if parameter.name.startswith("preset")
        else next(iter(get_args(annotation)), annotation)
    )
    required = default is parameter.empty
    default_help = None if required or not default else "default: %(default)s"
    return {
        "type": date.fromisoformat if arg_type is date else arg_type,
        "nargs": "+" if get_origin(annotation) is tuple else None,
        "choices": _CHOICES.get(parameter.name),
        "required": required,
        "default": default,
        "help": _HELP.get(parameter.name, default_help),
    }


def preset(text: str) -> str:
    Preset.parse(text)
    return text


def cutoff(text: str) -> Cycle:
    return Cycle.ending(date.fromisoformat(text))

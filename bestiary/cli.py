"""CLI entry point: ``python -m bestiary <job> <data folder>`` or ``python -m bestiary sql <warehouse> <query>``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence
from typing import get_args

from bestiary.jobs import all_jobs
from bestiary.plans.warehouse import query_warehouse
from bestiary.session import build_session

_HELP = {
    "data_dir": "folder that holds the input tables",
    "day": "check only this day (YYYY-MM-DD)",
    "every": "keep running and take in new input on this schedule, such as '5 minutes'",
    "landing": "folder of landed files to watch, in place of the landed_files table",
    "output": "folder for the job's tables; give the same one again to resume or refresh them",
    "statement": "a Spark SQL query over the staging, storage and mart views",
    "table": "replay only this storage table's quarantine",
    "warehouse": "output folder of build_warehouse",
}
_MAX_DISPLAY_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="bestiary", description="Run one job of the warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted({**all_jobs(), "sql": query_warehouse}.items()):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job, eval_str=True).parameters.values())[
            1:
        ]:
            _add_parameter(subparser, param)
        subparser.add_argument(
            "--master", help="Spark master URL, if not run under spark-submit"
        )
        subparser.add_argument(
            "--report",
            help="new folder to write the whole result to, in place of showing its top",
        )
    return parser


def _add_parameter(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    help_text = _HELP.get(param.name, "default: %(default)s")
    if param.default is param.empty:
        parser.add_argument(param.name, help=help_text)
        return
    param_type = (get_args(param.annotation) or (param.annotation,))[0]
    converter = dt.date.fromisoformat if param_type is dt.date else param_type
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        type=converter,
        default=param.default,
        help=help_text,
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    master = args.pop("master")
    report_path = args.pop("report")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bestiary").setLevel(logging.INFO)
    result_df = job(build_session(master), **args)
    if report_path:
        result_df.write.parquet(report_path)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)

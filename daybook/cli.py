"""Command-line interface: ``python -m daybook JOB --source FOLDER [--output FOLDER] ...``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from daybook.catalogue import Job, discover_jobs
from daybook.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the clinic or marketplace job specified on the command line."""
    run(discover_jobs(), "Run a clinic or marketplace job.", argv)


def run(jobs: Mapping[str, Job], description: str, argv: Sequence[str] | None) -> None:
    """Parse the arguments, run the selected job, and show or save its result."""
    options = vars(_build_parser(jobs, description).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    result_path = options.pop("result")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    result_df = job(start_session(master, spark_conf), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)


def _build_parser(jobs: Mapping[str, Job], description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("daybook", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_source_argument(subparser, job)
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--result", help="save the result here as Parquet; else show its top"
        )
        subparser.add_argument(
            "--master", help="Spark's master URL, if spark-submit sets none"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def _add_source_argument(parser: argparse.ArgumentParser, job: Job) -> None:
    if inspect.signature(job).parameters["source"].annotation is str:
        parser.add_argument("--source", required=True, help="the folder of tables")
    else:
        help_text = "the folder of stored tables, then any outputs of earlier jobs to lay over it"
        parser.add_argument("--source", nargs="+", required=True, help=help_text)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each job-specific parameter, inferring its type from the default."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        default = parameter.default
        if isinstance(default, bool):
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            option_kwargs = {"type": str if default is None else type(default)}
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, help=f"default: {default}", **option_kwargs
        )

"""Command-line interface: ``python -m daybook.llm JOB --source FOLDER [--result FOLDER] ...``."""

from collections.abc import Sequence

from daybook import cli
from daybook.catalogue import find_jobs_in_modules
from daybook.llm import jobs

JOBS = find_jobs_in_modules(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job specified on the command line, and show or save its result."""
    cli.run(JOBS, "Run a job on a text corpus.", argv)


if __name__ == "__main__":
    main()

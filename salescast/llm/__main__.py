"""Command-line interface: ``python -m salescast.llm JOB --input DIR [--output DIR]``."""

import argparse
from collections.abc import Sequence

from salescast.cli import discover_jobs, run_command
from salescast.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Apply one operator to a directory of tables."""
    parser = argparse.ArgumentParser(
        prog="salescast.llm", description="Corpus jobs on Spark."
    )
    jobs = {
        name: job
        for name, job in discover_jobs([queries]).items()
        if job is not queries.read_table
    }
    run_command(parser, jobs, argv)


if __name__ == "__main__":
    main()

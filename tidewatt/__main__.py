"""Run one job: ``python -m tidewatt JOB INPUT_DIR OUTPUT_DIR``, or pass this file to ``spark-submit``."""

from collections.abc import Sequence

from tidewatt.command_line import run_named_job
from tidewatt.jobs import all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the forecasting job specified on the command line."""
    run_named_job("tidewatt", all_jobs(), argv)


if __name__ == "__main__":
    main()

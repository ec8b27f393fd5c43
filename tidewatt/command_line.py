"""Command-line interface shared by all job entry points: ``JOB INPUT_DIR OUTPUT_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tidewatt.jobs import saves_outputs
from tidewatt.session import build_session
from tidewatt.sources.workspace import Workspace


def run_named_job(
    program: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the selected job, write its result to ``results/<job>`` in the output directory, and print the path."""
    summaries = [
        f"  {name:<28} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    ]
    parser = argparse.ArgumentParser(
        prog=program,
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("input_dir", help="folder with the job's input")
    parser.add_argument(
        "output_dir",
        help="folder for the result, and for the tables and models that the job saves",
    )
    parser.add_argument(
        "--skip-result",
        action="store_true",
        help="keep only the tables that the job saves itself",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidewatt").setLevel(logging.INFO)

    spark, job = build_session(), jobs[args.job]
    job_dirs = (
        [args.input_dir, args.output_dir] if saves_outputs(job) else [args.input_dir]
    )
    result_df = job(spark, *job_dirs)
    if not args.skip_result:
        result_table = Workspace(spark, args.output_dir).table(f"results/{args.job}")
        result_table.write(result_df)
        print(result_table.current())

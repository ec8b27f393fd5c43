"""Run one corpus job: ``python -m tidewatt.llm JOB INPUT_DIR OUTPUT_DIR``, or pass this file to ``spark-submit``."""

from collections.abc import Sequence

from tidewatt.command_line import run_named_job
from tidewatt.llm import queries
from tidewatt.llm.archives import derive_archives

JOBS = (
    derive_archives,
    queries.archive_derivatives,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.licence_report,
    queries.minhash_groups,
    queries.repeated_passage_report,
    queries.embedding_duplicate_groups,
    queries.source_mix_report,
    queries.packing_report,
    queries.hard_negative_triples,
    queries.toxicity_scores,
    queries.filter_interactions,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job specified on the command line."""
    run_named_job("tidewatt.llm", {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()

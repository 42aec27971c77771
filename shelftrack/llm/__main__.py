"""Run one corpus job on a data directory, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from shelftrack.llm import queries
from shelftrack.session import build_session

_JOBS = (
    queries.toxicity_scores,
    queries.secret_findings,
    queries.repeated_passages,
    queries.languages,
    queries.quality_verdicts,
    queries.model_scores,
    queries.benchmark_overlap,
    queries.packed_sequences,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.vector_codes,
    queries.near_duplicate_vectors,
    queries.repaired_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m shelftrack.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()

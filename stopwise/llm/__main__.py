"""Run a corpus job from the command line."""

from __future__ import annotations

from collections.abc import Sequence

from stopwise import cli
from stopwise.llm import queries

JOBS = (
    queries.toxic_spans,
    queries.personal_data,
    queries.licence_scan,
    queries.exact_copies,
    queries.repeated_lines,
    queries.near_copies,
    queries.benchmark_overlap,
    queries.ranked_documents,
    queries.text_likelihood,
    queries.conversation_repairs,
    queries.bpe_round_trip,
    queries.balanced_shards,
    queries.packed_token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, "stopwise.llm", {job.__name__: job for job in JOBS})


if __name__ == "__main__":
    main()

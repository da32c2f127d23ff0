"""Run an operator on a data directory and save its report: ``python -m talentlens.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from talentlens.llm import queries
from talentlens.session import build_session

_QUERIES = (
    queries.score_toxicity,
    queries.dedup_lines,
    queries.dedup_exact,
    queries.dedup_near,
    queries.dedup_embeddings,
    queries.mix_sources,
    queries.pack_sequences,
    queries.write_token_files,
    queries.shard_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="talentlens.llm", description="Prepare training data."
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(query.__name__, help=summary)
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="folder with the input tables")
        command.add_argument("report_dir", help="new folder for the report")
        if query in (queries.write_token_files, queries.shard_documents):
            command.add_argument("output_dir", help="new folder for the files")

    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    report_dir = options.pop("report_dir")
    query(build_session(), **options).write.parquet(report_dir)


if __name__ == "__main__":
    main()

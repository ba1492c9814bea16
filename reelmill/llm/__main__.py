"""Run one corpus operator on a directory of input tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reelmill.llm import queries
from reelmill.session import create_session_builder

_QUERY_FUNCTIONS = (
    queries.curriculum_mix,
    queries.document_sketches,
    queries.exact_duplicate_groups,
    queries.packed_pieces,
    queries.page_main_texts,
    queries.pages_without_boilerplate,
    queries.personal_data_spans,
    queries.quality_scores,
    queries.simhash_groups,
    queries.toxicity_scores,
)
QUERIES = {query.__name__: query for query in _QUERY_FUNCTIONS}


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "reelmill.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="name")
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and the other tables",
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](create_session_builder().getOrCreate(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

"""Run one corpus query over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from starmart.llm import queries
from starmart.session import build_session

_QUERIES = (
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.page_main_text,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.secret_findings,
    queries.nearest_neighbours,
    queries.url_verdicts,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser("starmart.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="folder of the Parquet tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

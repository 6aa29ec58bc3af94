"""Run a predefined corpus query on a data directory and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from storecast.llm import queries
from storecast.session import build_session
from storecast.sources.tables import write_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.collapsed_runs,
        queries.rule_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.repeated_line_chunks,
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.document_fingerprints,
        queries.benchmark_overlap,
        queries.benchmark_search,
        queries.token_counts,
        queries.source_mix,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected query's result to ``<output>/<query>``, overwriting existing output."""
    parser = ArgumentParser(prog="python -m storecast.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="a folder of tables named <name>.parquet"
    )
    parser.add_argument("--output", required=True, help="the folder to write to")
    options = parser.parse_args(argv)
    result_df = QUERIES[options.query](
        build_session(inputs=[options.data]), options.data
    )
    write_table(result_df, f"{options.output}/{options.query}")


if __name__ == "__main__":
    main()

"""Apply one corpus operator to a folder of tables and save the result as Parquet."""

import argparse
from collections.abc import Sequence

from fundspark.llm import queries
from fundspark.session import build_session, pin_scope


def main(argv: Sequence[str] | None = None) -> None:
    query_registry = {query.__name__: query for query in queries.ALL_QUERIES}
    parser = argparse.ArgumentParser(prog="fundspark.llm", description=__doc__)
    parser.add_argument("query", choices=query_registry)
    parser.add_argument("--tables", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = build_session()
    with pin_scope(spark):
        query_registry[options.query](spark, options.tables).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()

"""Run a corpus query from the command line and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from motionlake.llm import queries
from motionlake.plans.catalogue import queries_in
from motionlake.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = queries_in(queries)
    parser = argparse.ArgumentParser("motionlake.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = get_session(f"motionlake {args.query}")
    queries_by_name[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

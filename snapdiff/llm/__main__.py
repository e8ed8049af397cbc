"""Run one of the corpus queries on a dataset and write its result."""

import argparse
from collections.abc import Sequence

from snapdiff.llm.queries import QUERIES
from snapdiff.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="snapdiff.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:28}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=list(queries_by_name),
        metavar="QUERY",
        help="one of those below",
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds the dataset's tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder to write the result to, as Parquet"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

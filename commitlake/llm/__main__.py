"""Run a predefined corpus query: ``python -m commitlake.llm NAME --data-dir FOLDER``."""

import argparse
from collections.abc import Sequence

from commitlake.llm.queries import QUERIES
from commitlake.scratch import temporary_scratch
from commitlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query's result as Parquet, or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m commitlake.llm",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", metavar="PATH", help="write all rows to a new Parquet folder"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    with temporary_scratch(spark):
        result = QUERIES[args.name](spark, args.data_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=60)


if __name__ == "__main__":
    main()

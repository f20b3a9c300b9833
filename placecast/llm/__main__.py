"""Run a corpus query on a directory of Parquet tables and write the result under the query's name."""

import argparse
import inspect
from collections.abc import Sequence

from placecast.llm import queries
from placecast.session import session_builder
from placecast.sources.tables import write_table

QUERIES = {
    name: func
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query on the cluster configured by ``spark-submit`` or the Spark defaults."""
    parser = argparse.ArgumentParser(
        prog="python -m placecast.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", metavar="NAME", choices=QUERIES)
    parser.add_argument("data_dir", metavar="DATA_DIR")
    parser.add_argument("output_dir", metavar="OUTPUT_DIR")
    args = parser.parse_args(argv)
    spark = session_builder(args.name).getOrCreate()
    write_table(QUERIES[args.name](spark, args.data_dir), args.output_dir, args.name)


if __name__ == "__main__":
    main()

"""Command-line entry point: ``python -m playmart.llm QUERY DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from playmart.llm import queries
from playmart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query on a data folder, and store its whole result."""
    query_names = [
        name
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    ]
    parser = argparse.ArgumentParser(prog="playmart.llm", description=main.__doc__)
    parser.add_argument("query", choices=query_names)
    parser.add_argument("data_dir", help="folder with the corpus tables as Parquet")
    parser.add_argument("output", help="new folder that takes the result as Parquet")
    args = parser.parse_args(argv)
    getattr(queries, args.query)(build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

"""Run a corpus query over a data folder and write its result as <output>/<query>.parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from tapemill.catalog import get_module_queries
from tapemill.llm import queries
from tapemill.session import build_session
from tapemill.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = get_module_queries(queries)
    epilog = "\n".join(
        f"{name:25}{query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = ArgumentParser(
        "tapemill.llm",
        None,
        __doc__,
        epilog,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=list(queries_by_name),
        metavar="query",
        help="one of those below",
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    write_table(
        queries_by_name[args.query](build_session(), args.data_dir),
        args.output,
        args.query,
    )


if __name__ == "__main__":
    main()

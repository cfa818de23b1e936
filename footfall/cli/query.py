"""``footfall query``: run a built-in query against a folder of tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from footfall.catalog import get_all_queries, get_doc_summary


def configure(parser: ArgumentParser) -> None:
    """Register the arguments and list the available queries in the help text."""
    queries = get_all_queries()
    help_lines = (
        f"  {name:28} {get_doc_summary(query)}" for name, query in queries.items()
    )
    parser.epilog = "queries:\n" + "\n".join(help_lines)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.add_argument("name", choices=queries, metavar="QUERY")
    parser.add_argument(
        "--data", required=True, help="folder with the <table>.parquet files"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    parser.set_defaults(action=_run)


def _run(spark: SparkSession, args: Namespace) -> None:
    result = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)

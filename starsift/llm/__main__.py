"""Run a corpus query over a folder of tables, and write it as the table ``result``."""

import argparse
import inspect
from collections.abc import Sequence

from starsift.llm import plans
from starsift.session import build_session
from starsift.sources.sinks import write_results


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and show the first rows of its result."""
    parser = argparse.ArgumentParser("python -m starsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, plan in inspect.getmembers(plans, inspect.isfunction):
        is_public_plan = plan.__module__ == plans.__name__ and not name.startswith("_")
        if is_public_plan and "data_dir" in inspect.signature(plan).parameters:
            description = inspect.getdoc(plan).replace("``", "")
            subparser = subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            subparser.add_argument("data_dir", help="the folder of Parquet tables")
            subparser.add_argument(
                "--output", required=True, help="the folder for the result"
            )
            subparser.add_argument(
                "--master", help="Spark master, unless spark-submit gives it"
            )
            subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    spark = build_session(f"starsift {args.plan.__name__}", args.master)
    is_stateful = "output" in inspect.signature(args.plan).parameters
    result = args.plan(spark, args.data_dir, *([args.output] if is_stateful else []))
    write_results(result, args.output, "result").show(truncate=60)


if __name__ == "__main__":
    main()

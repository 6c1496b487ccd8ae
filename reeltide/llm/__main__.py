"""Run one text query over a data folder: `python -m reeltide.llm QUERY DATA_DIR TARGET`."""

import argparse
import inspect

from reeltide.llm.queries import QUERIES
from reeltide.session import build_session
from reeltide.sources.tables import write_table

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m reeltide.llm")
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = commands.add_parser(query.__name__, help=inspect.getdoc(query))
        command.add_argument("data_dir")
        command.add_argument("target", help="the table that the result replaces")
        command.set_defaults(query=query)
    options = parser.parse_args()
    spark = build_session(f"reeltide {options.query.__name__}")
    write_table(options.query(spark, options.data_dir), options.target)

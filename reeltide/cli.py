"""Command-line interface. Each command maps to a job function and its parameters to options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltide.jobs import explore, ingest, recommend, store, trending
from reeltide.plans.registry import QUERIES
from reeltide.reporting import preview
from reeltide.session import build_session
from reeltide.sources.tables import write_table
from reeltide.streaming import clicks, freshness, lookups, ratings
from reeltide.streaming import trending as live


def run_query(
    spark: SparkSession, name: str, data: str, target: str | None = None
) -> DataFrame:
    """Run a named query on a data directory and write the result if a target is given."""
    result = QUERIES[name](spark, data)
    return write_table(result, target) if target else result


STREAM_RESULTS = {
    "trending": live.read_latest_snapshot,
    "upsert-windows": live.read_current_windows,
    "closed-windows": live.read_closed_windows,
    "category-windows": live.read_category_windows,
    "live-board": clicks.read_live_board,
    "archive-clicks": clicks.read_archive,
    "track-spells": clicks.read_hot_spells,
    "heavy-hitters": clicks.read_heavy_hitters,
    "reputation": ratings.read_reputation,
    "refresh-lists": ratings.read_refreshed_lists,
    "lookup-outcomes": lookups.read_lookup_outcomes,
}


def stream_results(spark: SparkSession, of: str, source: str) -> DataFrame:
    """Read a streaming command's current output. Pass that command's target as `source`."""
    return STREAM_RESULTS[of](spark, source)


COMMANDS: dict[str, Callable[..., DataFrame | StreamingQuery]] = {
    "load-ratings": ingest.load_ratings,
    "load-catalog": ingest.load_catalog,
    "load-by-header": ingest.load_by_header,
    "load-click-log": ingest.load_click_log,
    "merge-ratings": ingest.merge_rating_delivery,
    "merge-catalog": ingest.merge_catalog_delivery,
    "publish-clicks": ingest.publish_click_log,
    "quarantine-clicks": ingest.quarantine_clicks,
    "trending": live.start_trending,
    "trending-monitored": freshness.run_monitored_trending,
    "trending-from-logs": trending.run_trending_path,
    "watch": live.start_watching,
    "upsert-windows": live.start_window_upsert,
    "closed-windows": live.start_closed_windows,
    "category-windows": live.start_category_windows,
    "live-board": clicks.start_live_board,
    "archive-clicks": clicks.start_archive,
    "track-spells": clicks.start_spell_tracking,
    "heavy-hitters": clicks.start_heavy_hitters,
    "leaderboard": trending.serve_leaderboard,
    "explain-board": trending.explain_leaderboard,
    "compact-ranking": trending.compact_ranking_table,
    "backfill": trending.backfill_clicks,
    "explore": explore.explore_ratings,
    "reputation": ratings.start_reputation,
    "recommend": recommend.run_recommender,
    "answer-from-files": recommend.answer_from_deliveries,
    "train": recommend.train_model,
    "fold-in": recommend.fold_in_new_users,
    "refresh-lists": ratings.start_recommendation_refresh,
    "publish-run": store.publish_run,
    "typed-store": store.build_typed_store,
    "import-store": store.import_store,
    "repair-store": store.repair_store,
    "lookup": store.look_up,
    "get": store.get_cells,
    "put": store.put_cells,
    "expire-users": store.expire_users,
    "lookup-outcomes": lookups.start_lookup_outcomes,
    "users": store.list_users,
    "results": stream_results,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="reeltide",
        description="Trending movies, recommendations and rating analytics on Spark.",
        epilog="@FILE reads arguments from FILE, one per line; use it to keep passwords private.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    parser.add_argument("--conf", help="a Spark setting", **_KEY_VALUE_OPTIONS)
    parser.add_argument(
        "--rows", type=int, default=20, help="result rows to print (default: 20)"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        command = commands.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        _add_options(command, job)
    commands.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then await termination (streaming) or print a result preview (batch)."""
    options = build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:32}{_get_doc_summary(query)}")
        return
    spark = build_session(
        f"reeltide {options.command}", options.master, dict(options.conf)
    )
    job = COMMANDS[options.command]
    result = job(spark, **_build_arguments(job, options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif options.rows:
        print(preview(result, options.rows))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_KEY_VALUE_OPTIONS = {
    "action": "append",
    "type": _parse_key_value,
    "default": [],
    "metavar": "KEY=VALUE",
}
_CHOICES = {"name": QUERIES, "of": STREAM_RESULTS}
_MAPPING_TYPES = (dict[str, str], dict[str, str] | None)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _iter_parameters(function: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield (name, type, default) for each parameter except the SparkSession."""
    type_hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if type_hints[name] is not SparkSession:
            yield name, type_hints[name], parameter.default


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    for name, param_type, default in _iter_parameters(function):
        flag = "--" + name.replace("_", "-")
        if is_dataclass(param_type):
            _add_options(command, param_type)
        elif param_type in _MAPPING_TYPES:
            command.add_argument(flag, **_KEY_VALUE_OPTIONS)
        elif param_type is bool:
            command.add_argument(flag, action="store_true")
        elif default is inspect.Parameter.empty:
            command.add_argument(flag, required=True, choices=_CHOICES.get(name))
        else:
            converter = param_type if param_type in (int, float) else str
            command.add_argument(
                flag, type=converter, default=default, help=f"default: {default}"
            )


def _build_arguments(function: Callable, options: argparse.Namespace) -> dict[str, Any]:
    arguments = {}
    for name, param_type, _ in _iter_parameters(function):
        if is_dataclass(param_type):
            arguments[name] = param_type(**_build_arguments(param_type, options))
        else:
            value = getattr(options, name)
            arguments[name] = dict(value) if param_type in _MAPPING_TYPES else value
    return arguments

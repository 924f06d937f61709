"""Fetches football squads, builds the Bronze, Silver and Gold tables, and reports on them."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.analytics import queries as analytics
from squadlake.incremental import compaction, scheduled, star
from squadlake.incremental import queries as incremental
from squadlake.models import queries as models
from squadlake.monitoring import queries as monitoring
from squadlake.operators.members import MemberField
from squadlake.plans import ingestion, medallion, reports
from squadlake.plans import queries as plans
from squadlake.quality import queries as quality
from squadlake.session import build_session
from squadlake.sources import catalog, landing, tables
from squadlake.sources.service import Service
from squadlake.workspace import scratch_scope

# Read from the environment, because command-line arguments are visible to other users of the host.
ACCESS_KEY_ENV_VAR = "SQUADLAKE_ACCESS_KEY"
DATABASE = "football_db"
QUERY_MODULES = (plans, incremental, quality, monitoring, analytics, models)

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("squadlake").setLevel(logging.INFO)
    args.command(args)


def discover_queries(modules: Sequence[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Returns the public functions defined in ``modules``, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(args: argparse.Namespace) -> None:
    """Fetch squads into the landing folder (api mode), or validate landed files (test mode)."""
    if args.mode == "test":
        report = ingestion.ingest(
            build_session(), "test", args.landing, layout=args.layout
        )
        print(reports.render(report.groupBy("is_valid", "reason").count()))
        return
    if not args.url or not (args.teams or args.team_id):
        raise SystemExit("Mode api needs --url, and --teams or --team-id")
    if args.resume and not args.call_log:
        raise SystemExit("--resume needs --call-log")

    service = Service(args.url, os.environ.get(ACCESS_KEY_ENV_VAR), tasks=args.tasks)
    spark = build_session()
    if args.teams:
        teams = tables.read_table(spark, args.teams).select("team_id")
    else:
        teams = spark.createDataFrame(
            [(team_id,) for team_id in args.team_id], "team_id long"
        )
    if args.resume:
        report = ingestion.resume(teams, service, args.landing, args.call_log)
    else:
        report = ingestion.ingest(
            spark,
            "api",
            args.landing,
            teams=teams,
            service=service,
            call_log=args.call_log,
            strict=args.strict,
        )
    print(reports.render(report.groupBy("outcome").count()))


def _run(args: argparse.Namespace) -> None:
    """Build the three layers from a landing folder, register them, and show the leaderboard."""
    spark = build_session()
    table_names = medallion.TableNames(*args.names)
    medallion.run(
        spark,
        args.landing,
        medallion.Layers.under(args.root),
        args.database,
        names=table_names,
        layout=args.layout,
        carry=args.carry,
        fields=[MemberField(*field) for field in args.field],
        constraints=_build_constraints(args.require),
        run_id=args.run_id,
    )
    gold_table = catalog.qualified_table_name(args.database, table_names.gold)
    print(reports.render(reports.sql_leaderboard(spark, gold_table)))


def _build_constraints(requirements: Sequence[Sequence[str]]) -> dict[str, Column]:
    constraints: dict[str, Column] = {}
    for layer, condition in requirements:
        predicate = F.expr(condition)
        constraints[layer] = (
            constraints[layer] & predicate if layer in constraints else predicate
        )
    return constraints


def _refresh(args: argparse.Namespace) -> None:
    """Incrementally load new landing files, and publish each team's latest squad as Gold."""
    spark = build_session()
    layer_paths = medallion.Layers.under(args.root)
    result = scheduled.refresh(spark, args.landing, layer_paths, args.database)
    print(reports.render(reports.sql_leaderboard(spark, result.gold_table)))


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in past monthly partitions of a Silver history table."""
    target_bytes = args.target_mib * 1024 * 1024
    months = compaction.compact(
        build_session(), args.history, args.before, target_bytes
    )
    print(f"Compacted {len(months)} months")


def _star(args: argparse.Namespace) -> None:
    """Publish a Silver history as a star schema with player, team and date dimensions."""
    spark = build_session()
    history, teams = (
        tables.read_table(spark, path) for path in (args.history, args.teams)
    )
    print(*star.publish_star_schema(history, teams, args.root, args.database), sep="\n")


def _query(args: argparse.Namespace) -> None:
    """Run a named query on the tables in a data folder."""
    spark = build_session()
    with scratch_scope(spark):
        result = discover_queries()[args.name](spark, args.data)
        if args.output:
            result = tables.replace_table(result, args.output).rows
        print(reports.render(result))


def _list(args: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="squadlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("landing", help="the landing folder")
    ingest.add_argument("--mode", choices=ingestion.MODES, default="test")
    ingest.add_argument(
        "--layout", choices=landing.TEXT_READERS, help="how the documents lie"
    )
    ingest.add_argument(
        "--url", help=f"the service; its key is read from {ACCESS_KEY_ENV_VAR}"
    )
    ingest.add_argument(
        "--teams", help="a table with the team_id of each team to fetch"
    )
    ingest.add_argument("--team-id", type=int, nargs="+", help="the teams to fetch")
    ingest.add_argument(
        "--tasks", type=int, help="how many tasks call the service at once"
    )
    ingest.add_argument("--call-log", help="the table in which to record every call")
    fetch_mode = ingest.add_mutually_exclusive_group()
    fetch_mode.add_argument(
        "--resume", action="store_true", help="fetch only teams not yet landed"
    )
    fetch_mode.add_argument(
        "--strict", action="store_true", help="land nothing if any request fails"
    )

    run = add_command("run", _run)
    run.add_argument("landing", help="the landing folder, or a single file")
    run.add_argument("root", help="the folder for the tables bronze, silver and gold")
    run.add_argument(
        "--database", default=DATABASE, help="where to register the tables"
    )
    run.add_argument(
        "--names", nargs=3, default=medallion.TABLE_NAMES, help="their three names"
    )
    run.add_argument("--layout", choices=landing.READERS, help="how the documents lie")
    run.add_argument(
        "--carry", nargs="+", default=(), help="Bronze columns to keep up to Gold"
    )
    run.add_argument(
        "--field",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "PATH", "TYPE"),
        help="a further value of each member for Silver and Gold",
    )
    run.add_argument(
        "--require",
        nargs=2,
        action="append",
        default=[],
        metavar=("LAYER", "CONDITION"),
        help="SQL that every row of a layer must meet, or its last table stays",
    )
    run.add_argument(
        "--run-id", help="repeat it after a failure to skip the finished layers"
    )

    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "landing", help="the landing folder, with one stamped document per file"
    )
    refresh.add_argument(
        "root", help="the folder for the tables bronze, silver and gold"
    )
    refresh.add_argument(
        "--database", default=DATABASE, help="where to register the tables"
    )

    compact = add_command("compact", _compact)
    compact.add_argument("history", help="a table with a folder per month_start")
    compact.add_argument(
        "before", type=date.fromisoformat, help="take months over by this day"
    )
    compact.add_argument(
        "--target-mib", type=int, default=128, help="the wanted size of a file"
    )

    star_schema = add_command("star", _star)
    star_schema.add_argument("history", help="a table like player_snapshots")
    star_schema.add_argument(
        "teams", help="a table with team_id and each team's labels"
    )
    star_schema.add_argument("root", help="the folder for the four tables")
    star_schema.add_argument(
        "--database", default=DATABASE, help="where to register the tables"
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data", help="the data folder")
    query.add_argument("--output", help="a table to replace with the whole result")

    add_command("list", _list)
    return parser

"""The command line: build the ledger tables, look up or audit accounts, and run any job."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import findings, lookups
from ledgersift.plans import incremental, layers
from ledgersift.plans.catalog import all_jobs
from ledgersift.session import get_session
from ledgersift.sources.inputs import SCHEMAS, read_input
from ledgersift.sources.layout import BRONZE, GOLD, SILVER
from ledgersift.sources.warehouse import Warehouse


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(spark, args.namespace, args.location, args.format)


def _print_first_value(df: DataFrame, column: str) -> None:
    print(df.first()[column])


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _refresh(args: argparse.Namespace) -> None:
    if args.start == BRONZE and not args.csv:
        raise SystemExit("--csv is needed unless --start names a later layer")
    warehouse = _open_warehouse(get_session(args.master), args)
    if args.start == BRONZE:
        layers.store_bronze(warehouse, args.csv)
    store_silver = (
        incremental.store_mergeable_silver if args.mergeable else layers.store_silver
    )
    store_gold = (
        incremental.store_mergeable_gold if args.mergeable else layers.store_gold
    )
    if args.start != GOLD:
        store_silver(warehouse, warehouse.table(BRONZE))
    print(f"{store_gold(warehouse).count()} profiles in {warehouse.qualified(GOLD)}")


def _merge(args: argparse.Namespace) -> None:
    spark = get_session(args.master)
    warehouse = _open_warehouse(spark, args)
    feed = read_input(spark, args.data, "ledger_feed")
    incremental.merge_deliveries(warehouse, feed)
    print(
        f"{incremental.update_profiles(warehouse, feed).count()} profiles are new or changed"
    )


def _look_up(args: argparse.Namespace) -> None:
    spark = get_session(args.master)
    warehouse = _open_warehouse(spark, args)
    request = spark.createDataFrame(
        [(1, args.account, args.limit, args.tool, None)], SCHEMAS["lookup_requests"]
    )
    silver = lookups.get_transactions(warehouse.table(SILVER), args.account)
    gold = lookups.get_profile(warehouse.table(GOLD), args.account)
    _print_first_value(lookups.answer_lookups(request, silver, gold), "payload")


def _ask(args: argparse.Namespace) -> None:
    spark = get_session(args.master)
    warehouse = _open_warehouse(spark, args)
    request = spark.createDataFrame([(1, args.text)], "request_id bigint, text string")
    terms = read_input(spark, args.data, "redaction_terms")
    _print_first_value(
        findings.answer_requests(
            request, warehouse.table(SILVER), warehouse.table(GOLD), terms
        ),
        "response",
    )


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run(args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    settings = dict(args.set)
    if args.namespace and "warehouse" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} takes no namespace")
    spark = get_session(args.master)
    if args.namespace:
        settings["warehouse"] = _open_warehouse(spark, args)
    result = job(spark, args.data, **settings)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersift", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(handle=_list_jobs)

    def add_command(
        name: str, help_text: str, namespace: str | None = "ledger", **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--namespace", default=namespace, help="the namespace of the stored tables"
        )
        subparser.add_argument(
            "--location",
            help="the namespace's folder; by default the catalog chooses it",
        )
        subparser.add_argument("--format", default="parquet", help="the table format")
        subparser.set_defaults(**defaults)
        return subparser

    refresh = add_command("refresh", "rebuild bronze, silver and gold", handle=_refresh)
    refresh.add_argument("--csv", help="a ledger CSV file, glob or folder")
    refresh.add_argument(
        "--start",
        choices=[BRONZE, SILVER, GOLD],
        default=BRONZE,
        help="the first layer to rebuild",
    )
    refresh.add_argument(
        "--mergeable",
        action="store_true",
        help="build silver and gold for the merge command",
    )

    merge = add_command("merge", "apply deliveries to silver and gold", handle=_merge)
    merge.add_argument(
        "--data", required=True, help="the folder that holds ledger_feed.parquet"
    )

    profile = add_command(
        "profile",
        "print an account's profile",
        handle=_look_up,
        tool=lookups.PROFILE_TOOL,
        limit=None,
    )
    profile.add_argument("account")

    transactions = add_command(
        "transactions",
        "print its latest transactions",
        handle=_look_up,
        tool=lookups.TRANSACTIONS_TOOL,
    )
    transactions.add_argument("account")
    transactions.add_argument("--limit", help="10 by default, 50 at most")

    ask = add_command(
        "ask", "print the redacted answer to a free-text request", handle=_ask
    )
    ask.add_argument("text")
    ask.add_argument(
        "--data", required=True, help="the folder that holds redaction_terms.parquet"
    )

    run = add_command(
        "run", "run a job over a folder of input tables", namespace=None, handle=_run
    )
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--output",
        help="a new folder for the result; by default its first rows are shown",
    )
    run.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.handle(args)

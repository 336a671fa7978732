"""Generate input data, refresh or update a lake, query its serving layer, or run a predefined job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from tillhouse.analytics import dashboard, serving
from tillhouse.errors import DataQualityError, IncompleteTableError
from tillhouse.plans import accounting, incremental, publish, silver
from tillhouse.plans.load_test import run_load_test
from tillhouse.plans.refresh import STAGES, Refresh, get_unfinished_as_of
from tillhouse.queries.catalog import JOBS
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.session import ObjectStorage, build_session
from tillhouse.sources import documents, generators
from tillhouse.sources.lake import Lake
from tillhouse.sources.target import Target

# Maps each query name to its function, the collections it reads, and its CLI parameters with their types.
SERVING_QUERIES = {
    "clients": (
        serving.search_clients,
        ["clients"],
        {"--country": str, "--min-total": float, "--limit": int, "--skip": int},
    ),
    "client": (partial(serving.look_up, key="client_id"), ["clients"], {"value": int}),
    "client-details": (
        dashboard.client_details,
        ["clients"],
        {"--min-ca": float, "--country": str},
    ),
    "client-kpis": (dashboard.client_kpis, ["clients"], {}),
    "top-clients": (dashboard.top_clients, ["clients"], {"--count": int}),
    "spend-histogram": (dashboard.spend_histogram, ["clients"], {"--bins": int}),
    "countries": (dashboard.distinct_countries, ["clients"], {}),
    "country-stats": (dashboard.country_stats, ["clients"], {}),
    "country-share": (dashboard.country_share, ["clients"], {}),
    "top-countries": (dashboard.top_countries, ["clients"], {"--count": int}),
    "products": (serving.list_products, ["products"], {}),
    "product": (partial(serving.look_up, key="product"), ["products"], {"value": str}),
    "product-kpis": (dashboard.product_kpis, ["products"], {}),
    "product-share": (dashboard.product_share, ["products"], {}),
    "products-by-price": (dashboard.products_by_price, ["products"], {}),
    "months": (serving.list_months, ["monthly_sales"], {}),
    "month": (partial(serving.look_up, key="mois"), ["monthly_sales"], {"value": str}),
    "sales-summary": (dashboard.sales_summary, ["monthly_sales"], {}),
    "reports": (dashboard.report_tables, ["clients", "monthly_sales", "products"], {}),
    "last-refresh": (publish.refresh_details, [publish.REFRESH_RECORD_TABLE], {}),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    settings = (
        ObjectStorage(args.s3_endpoint, use_tls=not args.s3_plain_http).settings()
        if args.s3_endpoint
        else {}
    )
    try:
        args.run(build_session({**settings, **dict(args.conf)}), args)
    except (DataQualityError, IncompleteTableError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    generators.write_delivery(
        spark, args.folder, args.clients, args.purchases, args.seed
    )


def _load_test(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        json.dumps(
            run_load_test(
                Lake(spark, args.root),
                args.folder,
                args.clients,
                args.purchases,
                args.seed,
            )
        )
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.root)
    as_of = args.as_of or (args.resume and get_unfinished_as_of(lake)) or datetime.now()
    refresh = Refresh(
        args.source, lake, as_of, _resolve_target(lake, args), args.approximate
    )
    if args.only:
        refresh.run_stage(args.only)
    else:
        refresh.run(args.resume, args.stop_after)


def _quality(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_result(
        Lake(spark, args.root).read(silver.QUALITY_PATHS[args.dataset]), args.output
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    accounting.store_quarantine(Lake(spark, args.root))


def _report_files(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_result(accounting.build_file_report(Lake(spark, args.root)), args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.root)
    deliveries = spark.read.schema(TABLE_SCHEMAS["purchase_deliveries"]).parquet(
        args.deliveries
    )
    incremental.apply_deliveries(
        lake, deliveries, args.as_of or datetime.now(), _resolve_target(lake, args)
    )


def _resubmit(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.root)
    changes = incremental.apply_corrections(
        lake, spark.read.parquet(args.clients), spark.read.parquet(args.purchases)
    )
    publish.publish(lake, _resolve_target(lake, args))
    _write_result(changes, args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query_fn, collections, parameters = SERVING_QUERIES[args.question]
    target = _resolve_target(Lake(spark, args.root), args)
    param_names = [flag.removeprefix("--").replace("-", "_") for flag in parameters]
    kwargs = {
        name: getattr(args, name)
        for name in param_names
        if getattr(args, name) is not None
    }
    _write_result(
        query_fn(
            *[target.read(spark, collection) for collection in collections], **kwargs
        ),
        args.output,
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = {"root": args.root} if "root" in args else {}
    _write_result(JOBS[args.job](spark, args.folder, **job_kwargs), args.output)


def _write_result(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
        return
    for (line,) in result.select(
        to_json(struct("*"), documents.JSON_OPTIONS)
    ).toLocalIterator():
        print(line)


def _resolve_target(lake: Lake, args: argparse.Namespace) -> Target:
    if args.target_name_option:
        return Target(
            None, args.target_format, dict(args.target_option), args.target_name_option
        )
    return Target(
        args.target or publish.default_target(lake).location,
        args.target_format,
        dict(args.target_option),
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _get_help_text(function) -> str:
    return getattr(function, "func", function).__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    parser.add_argument(
        "--s3-endpoint", help="the S3-compatible store behind s3a:// paths"
    )
    parser.add_argument(
        "--s3-plain-http", action="store_true", help="reach that store without TLS"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    root, sizes, as_of, target, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    root.add_argument("root", help="the lake's storage root")
    sizes.add_argument(
        "folder",
        help="the delivery folder, whose clients.csv and purchases.csv are replaced",
    )
    sizes.add_argument("--clients", type=int, default=1_500)
    sizes.add_argument("--purchases", type=int, default=1_000_000)
    sizes.add_argument("--seed", type=int, default=generators.DEFAULT_SEED)
    as_of.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="later dates are in the future (default: now)",
    )
    target.add_argument(
        "--target", help="the folder of the served collections (default: ROOT/served)"
    )
    target.add_argument(
        "--target-format", default="parquet", help="their Spark data source"
    )
    target.add_argument(
        "--target-option", help="an option of that source", **key_value_kwargs
    )
    target.add_argument(
        "--target-name-option",
        help="for a connector: its option that names a collection",
    )
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )

    def add_command(
        name: str, handler, parents: list, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "generate",
        _generate,
        [sizes],
        "write a delivery of made-up clients and purchases",
    )
    add_command(
        "load-test",
        _load_test,
        [sizes, root],
        "generate a delivery, refresh from it and time every stage",
    )

    refresh_parser = add_command(
        "refresh", _refresh, [as_of, target], "take a delivery through every layer"
    )
    refresh_parser.add_argument("source", help="the folder of delivered CSV files")
    refresh_parser.add_argument("root", help="the lake's storage root")
    refresh_parser.add_argument(
        "--approximate", action="store_true", help="use approximate outlier quartiles"
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="go on with a refresh that stopped"
    )
    refresh_parser.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    refresh_parser.add_argument("--only", choices=STAGES, help="run this stage alone")

    merge_parser = add_command(
        "merge",
        _merge,
        [root, as_of, target],
        "add purchase deliveries without a full refresh",
    )
    merge_parser.add_argument("deliveries", help="a Parquet table of typed deliveries")

    quality_parser = add_command(
        "quality",
        _quality,
        [root, output],
        "show what the last cleaning found and removed",
    )
    quality_parser.add_argument("dataset", choices=silver.QUALITY_PATHS)
    add_command(
        "files",
        _report_files,
        [root, output],
        "show what became of the lines of each landed file",
    )
    add_command(
        "quarantine",
        _quarantine,
        [root],
        "store the records that the last refresh removed",
    )

    resubmit_parser = add_command(
        "resubmit",
        _resubmit,
        [root, target, output],
        "take mended quarantined records back",
    )
    resubmit_parser.add_argument(
        "clients",
        help="a Parquet table of mended clients: mend_id, seq and the five values",
    )
    resubmit_parser.add_argument(
        "purchases", help="a Parquet table of mended purchases"
    )

    ask_parser = add_command(
        "ask", _query, [root, target], "answer a question from the served collections"
    )
    query_subparsers = ask_parser.add_subparsers(
        dest="question", required=True, metavar="QUESTION"
    )
    for name, (query_fn, _, parameters) in SERVING_QUERIES.items():
        query_parser = query_subparsers.add_parser(
            name, parents=[output], help=_get_help_text(query_fn)
        )
        for flag, arg_type in parameters.items():
            query_parser.add_argument(flag, type=arg_type)

    run_parser = add_command(
        "run", _run_job, [], "run a ready-made job over a folder of input tables"
    )
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(
            name, parents=[output], help=_get_help_text(job)
        )
        job_parser.add_argument("folder")
        if "root" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--root",
                help="keep the job's tables here, so that a later run goes on from them",
            )
    return parser

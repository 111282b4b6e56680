"""Build, validate, export and analyse clickstream datasets."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql.functions import col, desc

from navflow.arguments import ArgumentError, check_edition
from navflow.audits.month import audit_month
from navflow.audits.releases import release_checks
from navflow.plans.archive import consolidate_archive
from navflow.plans.backlog import run_backlog
from navflow.plans.editions import combine_edition_dumps
from navflow.plans.job import run_job
from navflow.plans.publish import publish_archive, publish_month
from navflow.plans.reissue import reissue_month
from navflow.plans.retention import expire_request_log
from navflow.plans.snapshots import (
    TABLES,
    build_load_report,
    load_snapshots,
    rebucket_snapshots,
    read_snapshot,
)
from navflow.registry import discover_queries
from navflow.schemas import IntegrityError, SchemaError
from navflow.session import build_session
from navflow.sources.commit_log import ConflictError
from navflow.sources.exports import (
    list_export_files,
    export_tables,
    roll_back_results,
    verify_exports,
)
from navflow.sources.inputs import Inputs
from navflow.sources.request_log import store_requests
from navflow.sources.text_tables import read_tsv_tables
from navflow.sources.warehouse import TABLE_NAME, Warehouse
from navflow.streaming.monitors import HourlySources, TrendingTitles
from navflow.streaming.pairs import (
    MonthToDateTransitions,
    PairCounts,
    ThresholdCrossings,
)
from navflow.streaming.requests import UniqueRequests
from navflow.vocabulary import DEFAULT_MIN_COUNT, DEFAULT_SITE, Site

_LIVE_JOBS = {
    "pair-counts": PairCounts,
    "transitions": MonthToDateTransitions,
    "threshold-crossings": ThresholdCrossings,
    "unique-requests": UniqueRequests,
    "hourly-sources": HourlySources,
    "trending-titles": TrendingTitles,
}

_MAX_SHOWN_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 for a failed check and 2 for bad arguments or input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return args.command(args) or 0
    except (ArgumentError, ConflictError, IntegrityError, SchemaError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _run(args: argparse.Namespace) -> None:
    """Build one edition's transitions and write them to a text table."""
    run_job(
        _build_inputs(args),
        _build_warehouse(args),
        args.table,
        args.lang,
        args.start,
        args.stop,
        args.min_count,
        args.refresh_etl,
    )


def _load_snapshots(args: argparse.Namespace) -> None:
    """Import the raw dumps into per-edition tables."""
    langs = [check_edition(lang) for lang in args.langs]
    dumps = _build_inputs(args).dumps
    warehouse = _build_warehouse(args)
    load_snapshots(dumps, warehouse, langs, args.tables, args.buckets)
    build_load_report(dumps, warehouse, langs, args.tables).sort(TABLE_NAME).show(
        _MAX_SHOWN_ROWS, False
    )


def _rebucket(args: argparse.Namespace) -> None:
    """Rebucket the indexes of all loaded editions to the same bucket count."""
    for name in rebucket_snapshots(_build_warehouse(args), args.buckets):
        print(name)


def _combine_dumps(args: argparse.Namespace) -> None:
    """Combine dumps whose page ids overlap into tables with ids unique across editions."""
    warehouse = _build_warehouse(args)
    edition_dumps = [Inputs(warehouse.spark, dump_dir).dumps for dump_dir in args.dumps]
    combine_edition_dumps(edition_dumps, warehouse)


def _audit(args: argparse.Namespace) -> None:
    """Build and audit one month for several editions without exporting it."""
    report = audit_month(
        _build_inputs(args),
        _build_warehouse(args),
        args.month,
        args.langs,
        args.min_count,
    )
    report.sort("lang", "check_name", desc("amount")).show(
        _MAX_SHOWN_ROWS * len(args.langs), False
    )


def _consolidate(args: argparse.Namespace) -> None:
    """Merge the archived releases and legacy text tables into one cleaned history."""
    inputs = _build_inputs(args)
    consolidate_archive(
        inputs.releases, inputs.release_lines, _build_warehouse(args), args.min_count
    )


def _publish(args: argparse.Namespace) -> None:
    """Load, build, validate and export one month for several editions."""
    options = args.min_count, args.num_files, args.strict
    publish_month(
        _build_inputs(args), _build_warehouse(args), args.month, args.langs, *options
    )


def _publish_archive(args: argparse.Namespace) -> None:
    """Store, export and verify every archived release."""
    manifest = publish_archive(
        _build_inputs(args).releases, _build_warehouse(args), args.num_files
    )
    manifest.sort(TABLE_NAME).show(_MAX_SHOWN_ROWS, False)


def _reissue(args: argparse.Namespace) -> None:
    """Correct a published month for duplicate log rows, keeping the previous version."""
    changes = reissue_month(
        _build_inputs(args),
        _build_warehouse(args),
        args.month,
        args.langs,
        args.min_count,
    )
    changes.groupBy("lang", "change").count().sort("lang", "change").show(
        _MAX_SHOWN_ROWS, False
    )


def _versions(args: argparse.Namespace) -> None:
    """List the versions of result tables, marking the current one with an asterisk."""
    warehouse = _build_warehouse(args)
    for name in args.tables:
        current_version = warehouse.current().version(name, "text").number
        for version in warehouse.versions(name, "text"):
            marker = "*" if version.number == current_version else " "
            print(f"{marker} {name} {version.number:4} {version.note}".rstrip())


def _roll_back(args: argparse.Namespace) -> None:
    """Atomically roll back result tables and their exports to an earlier version."""
    roll_back_results(_build_warehouse(args), dict.fromkeys(args.tables, args.to))


def _commits(args: argparse.Namespace) -> None:
    """List the latest commits and the table versions each one made current."""
    for commit, changes in _build_warehouse(args).commits(args.newest).items():
        for key, version in sorted(changes.items()):
            print(
                f"{commit:4} {key} {'withdrawn' if version.is_withdrawn else version.number}"
            )


def _undo(args: argparse.Namespace) -> None:
    """Revert a commit, such as the publication of a month."""
    _build_warehouse(args).undo(args.commit)


def _superseded(args: argparse.Namespace) -> None:
    """List the directories of superseded versions for a retention job to delete."""
    for version_dir in _build_warehouse(args).superseded(args.keep):
        print(version_dir)


def _store_log(args: argparse.Namespace) -> None:
    """Write the request log partitioned by day, so retention can be applied per partition."""
    store_requests(_build_inputs(args).requests, args.log, by_source=False)


def _expire_log(args: argparse.Namespace) -> None:
    """Remove personal data and unneeded rows from log partitions before a cutoff date."""
    for day in expire_request_log(
        build_session(), args.log, args.keep_from, _build_site(args)
    ):
        print(day)


def _backlog(args: argparse.Namespace) -> None:
    """Process the queued runs."""
    run_backlog(_build_inputs(args), _build_warehouse(args)).sort("run_id").show(
        _MAX_SHOWN_ROWS, False
    )


def _check(args: argparse.Namespace) -> int:
    """Run the sanity checks on stored result tables."""
    results = read_tsv_tables(_build_warehouse(args), args.tables)
    checks = release_checks(results, [TABLE_NAME], args.min_count).cache()
    checks.sort(TABLE_NAME).show(_MAX_SHOWN_ROWS, False)
    return 0 if checks.filter(~col("passed")).isEmpty() else 1


def _export(args: argparse.Namespace) -> None:
    """Export stored result tables as gzip release files."""
    export_tables(_build_warehouse(args), args.tables, args.num_files)


def _downloads(args: argparse.Namespace) -> None:
    """List the current release files of result tables."""
    tables = _build_warehouse(args).current()
    for name in args.tables:
        print(*list_export_files(tables, name), sep="\n")


def _verify(args: argparse.Namespace) -> int:
    """Verify that release files exactly match the current rows of their result tables."""
    manifest = verify_exports(_build_warehouse(args).current(), args.tables).cache()
    manifest.sort(TABLE_NAME).show(_MAX_SHOWN_ROWS, False)
    return 0 if manifest.filter(col("status") != "ok").isEmpty() else 1


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from incoming log files."""
    warehouse = _build_warehouse(args)
    job_class = _LIVE_JOBS[args.job]
    options = {"site": _build_site(args)}
    if job_class is MonthToDateTransitions:
        if not args.langs:
            raise ArgumentError("the transitions job needs --langs")
        options["snapshot"] = read_snapshot(warehouse, args.langs)
    job = job_class(warehouse.spark, warehouse.folder(f"live/{args.job}"), **options)
    job.start(args.inbox, args.interval, args.max_files_per_batch).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query and show its first rows or write the result to Parquet."""
    result = discover_queries()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_SHOWN_ROWS, False)


def _list(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query)}")


def _build_site(args: argparse.Namespace) -> Site:
    return Site(args.site_family, args.site_domain)


def _build_inputs(args: argparse.Namespace) -> Inputs:
    spark = build_session()
    tables = {"webrequest": spark.table(args.log_table)} if args.log_table else {}
    return Inputs(spark, args.data, _build_site(args), tables)


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.database)


def _build_parser() -> argparse.ArgumentParser:
    site_options = argparse.ArgumentParser(add_help=False)
    site_options.add_argument(
        "--site-family", default=DEFAULT_SITE.family, help="the log's project class"
    )
    site_options.add_argument(
        "--site-domain", default=DEFAULT_SITE.domain, help="the editions' domain"
    )

    input_options = argparse.ArgumentParser(add_help=False, parents=[site_options])
    input_options.add_argument("--data", required=True, help="folder of input tables")
    input_options.add_argument(
        "--log-table", help="catalog table to read the request log from instead"
    )

    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="shared folder of stored tables"
    )
    warehouse_options.add_argument(
        "--database", help="catalog database to register tables in"
    )

    threshold_options = argparse.ArgumentParser(add_help=False)
    threshold_options.add_argument(
        "--min-count",
        type=int,
        default=DEFAULT_MIN_COUNT,
        help="a pair needs more than this",
    )

    parser = argparse.ArgumentParser(prog="navflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run, input_options, warehouse_options, threshold_options)
    run.add_argument("--table", required=True, help="name of the result")
    run.add_argument("--lang", required=True, help="edition, such as en")
    run.add_argument("--start", required=True, help="first day, YYYY-MM-DD")
    run.add_argument("--stop", required=True, help="last day, included")
    run.add_argument(
        "--refresh-etl", action="store_true", help="reload the snapshots first"
    )

    load = add_command(
        "load-snapshots", _load_snapshots, input_options, warehouse_options
    )
    load.add_argument("--langs", nargs="+", required=True)
    load.add_argument("--tables", nargs="+", choices=TABLES, default=TABLES)
    load.add_argument(
        "--buckets", type=int, help="of the index; by default as the other editions'"
    )

    add_command("rebucket", _rebucket, warehouse_options).add_argument(
        "--buckets", type=int, required=True
    )

    combine = add_command("combine-dumps", _combine_dumps, warehouse_options)
    combine.add_argument(
        "--dumps", nargs="+", required=True, help="folders of three dumps each"
    )

    audit = add_command(
        "audit", _audit, input_options, warehouse_options, threshold_options
    )
    audit.add_argument("--month", required=True, help="YYYY-MM")
    audit.add_argument("--langs", nargs="+", required=True)

    add_command(
        "consolidate", _consolidate, input_options, warehouse_options, threshold_options
    )

    publish = add_command(
        "publish", _publish, input_options, warehouse_options, threshold_options
    )
    publish.add_argument("--month", required=True, help="YYYY-MM")
    publish.add_argument("--langs", nargs="+", required=True)
    publish.add_argument(
        "--num-files", type=int, help="files per export; by size if left out"
    )
    publish.add_argument(
        "--strict", action="store_true", help="publish nothing if a check fails"
    )

    archive = add_command(
        "publish-archive", _publish_archive, input_options, warehouse_options
    )
    archive.add_argument(
        "--num-files", type=int, help="files per export; by size if left out"
    )

    reissue = add_command(
        "reissue", _reissue, input_options, warehouse_options, threshold_options
    )
    reissue.add_argument("--month", required=True, help="YYYY-MM")
    reissue.add_argument("--langs", nargs="+", required=True)

    add_command("versions", _versions, warehouse_options).add_argument(
        "--tables", nargs="+", required=True
    )

    roll_back = add_command("roll-back", _roll_back, warehouse_options)
    roll_back.add_argument("--tables", nargs="+", required=True)
    roll_back.add_argument("--to", type=int, required=True, help="the version's number")

    add_command("commits", _commits, warehouse_options).add_argument(
        "--newest", type=int, default=20
    )
    add_command("undo", _undo, warehouse_options).add_argument(
        "--commit", type=int, required=True
    )

    superseded = add_command("superseded", _superseded, warehouse_options)
    superseded.add_argument(
        "--keep", type=int, default=2, help="newest versions to leave out"
    )

    store_log = add_command("store-log", _store_log, input_options)
    store_log.add_argument("--log", required=True, help="folder of the stored log")

    expire = add_command("expire-log", _expire_log, site_options)
    expire.add_argument("--log", required=True, help="folder of the stored log")
    expire.add_argument(
        "--keep-from", required=True, help="first day to keep whole, YYYY-MM-DD"
    )

    add_command("backlog", _backlog, input_options, warehouse_options)

    check = add_command("check", _check, warehouse_options, threshold_options)
    check.add_argument("--tables", nargs="+", required=True)

    export = add_command("export", _export, warehouse_options)
    export.add_argument("--tables", nargs="+", required=True)
    export.add_argument(
        "--num-files", type=int, help="files per export; by size if left out"
    )

    add_command("downloads", _downloads, warehouse_options).add_argument(
        "--tables", nargs="+", required=True
    )
    add_command("verify", _verify, warehouse_options).add_argument(
        "--tables", nargs="+", required=True
    )

    stream = add_command("stream", _stream, site_options, warehouse_options)
    stream.add_argument("job", choices=_LIVE_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which log files arrive"
    )
    stream.add_argument(
        "--interval", help="such as '1 hour'; if left out, catch up and stop"
    )
    stream.add_argument("--max-files-per-batch", type=int)
    stream.add_argument(
        "--langs", nargs="+", help="for transitions: editions with snapshots"
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument("--output", help="new folder to store the result in, as Parquet")

    add_command("list", _list)
    return parser

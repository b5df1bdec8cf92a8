"""Batch and streaming analytics for web access logs."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from footfall.jobs.article_totals import ArticleTotals
from footfall.jobs.batch_reports import run_batch_reports
from footfall.jobs.deny_list import publish_deny_list
from footfall.jobs.hourly_rollup import HourlyRollup
from footfall.jobs.report_setup import ReportConfig
from footfall.jobs.request_table import RequestTable
from footfall.jobs.side_tables import load_ranges
from footfall.jobs.stream_reports import run_stream_reports
from footfall.plans.index import get_all_queries
from footfall.reports.catalog import (
    CONTENT_REPORTS,
    REPORTS,
    VISITOR_REPORTS,
    StorageLayout,
    resolve_reports,
)
from footfall.reports.traffic import TOP_ADDRESSES, TOP_ARTICLES
from footfall.session import build_session
from footfall.sources.feeds import Subscription
from footfall.sources.files import LogFiles, read_log_files
from footfall.storage.stores import FileStore, MongoStore, Store
from footfall.streaming.event_time import (
    StreamingSessions,
    MinuteTraffic,
    RateAlerts,
    SearchFollowups,
)
from footfall.streaming.floods import FloodBans, SurgeSuspects
from footfall.streaming.ingest import FeedHealth, RequestIngest
from footfall.streaming.interval_reports import INTERVAL_SECONDS
from footfall.streaming.running_totals import (
    DailyLeaderboard,
    NewVisitors,
    RunningPageViews,
    new_visitor_list,
    page_view_totals,
)
from footfall.streaming.screening import VerdictScreening

# `watch` jobs whose only input is the stream.
_STREAMING_JOBS = {
    "ingest": RequestIngest,
    "feed-health": FeedHealth,
    "page-views": RunningPageViews,
    "minute-traffic": MinuteTraffic,
    "rate-alerts": RateAlerts,
    "bans": FloodBans,
    "surges": SurgeSuspects,
    "visits": StreamingSessions,
    "search-followups": SearchFollowups,
}
# Required options for the remaining `watch` jobs.
_JOB_OPTIONS = {
    "leaderboard": ["site"],
    "new-visitors": ["log", "ranges"],
    "screening": ["verdicts"],
}
_CHANGELOG_TABLES = {"page-views": page_view_totals, "new-visitors": new_visitor_list}
_MONGO_SCHEMES = ("mongodb://", "mongodb+srv://")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if missing := [
        name for name in _get_required_options(args) if not getattr(args, name)
    ]:
        parser.error(f"this run needs {' and '.join(f'--{name}' for name in missing)}")
    args.run(args)


def _run_batch(args: Namespace) -> None:
    run_batch_reports(build_session(), args.log, _build_report_config(args))


def _run_stream(args: Namespace) -> None:
    spark = build_session()
    stream_df = _build_subscription(args).read(spark)
    run_stream_reports(
        spark,
        stream_df,
        _build_report_config(args),
        args.folder,
        args.interval,
        args.once,
    )


def _run_watch(args: Namespace) -> None:
    spark = build_session()
    if args.job == "leaderboard":
        job = DailyLeaderboard(spark, args.folder, args.site)
    elif args.job == "new-visitors":
        range_index = load_ranges(spark, args.ranges, FileStore(args.folder))
        job = NewVisitors(
            spark, args.folder, read_log_files(spark, *args.log), range_index
        )
    elif args.job == "screening":
        job = VerdictScreening(
            spark, args.folder, lambda: spark.read.parquet(args.verdicts)
        )
    else:
        job = _STREAMING_JOBS[args.job](spark, args.folder)
    job.start(
        _build_subscription(args).read(spark), None if args.once else args.interval
    ).awaitTermination()


def _run_compact(args: Namespace) -> None:
    _CHANGELOG_TABLES[args.job](build_session(), args.folder).compact()


def _run_deny_list(args: Namespace) -> None:
    spark = build_session()
    publish_deny_list(
        spark.read.parquet(args.verdicts), read_log_files(spark, *args.log), args.folder
    )


def _run_load_requests(args: Namespace) -> None:
    spark = build_session()
    RequestTable(spark, args.folder).load_files(
        LogFiles(spark, args.log, args.log_root)
    )


def _run_load_articles(args: Namespace) -> None:
    spark = build_session()
    loaded_files = ArticleTotals(spark, args.folder, args.site).load_files(
        LogFiles(spark, args.log, args.log_root)
    )
    print(f"new files loaded: {len(loaded_files)}")


def _run_rollup(args: Namespace) -> None:
    HourlyRollup(build_session(), args.folder).run(
        _store(args), args.reports, args.since
    )


def _run_query(args: Namespace) -> None:
    result_df = get_all_queries()[args.name](build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=80)


def _list_queries(_: Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_subscription(args: Namespace) -> Subscription:
    return Subscription(
        brokers=args.brokers,
        topics=args.topics,
        group=args.group,
        batch_limit=args.batch_limit,
        min_tasks=args.min_tasks,
        fixed_group=args.fixed_group,
        trust_shipper_time=args.trust_shipper_time,
    )


def _store(args: Namespace) -> Store:
    if args.store.startswith(_MONGO_SCHEMES):
        return MongoStore(args.store, args.database)
    return FileStore(args.store, args.format)


def _build_report_config(args: Namespace) -> ReportConfig:
    return ReportConfig(
        site=args.site,
        names=args.reports,
        store=_store(args),
        ranges_path=args.ranges,
        boards_path=args.boards,
        layout=StorageLayout(args.layout),
        top_articles=args.top_articles,
        top_addresses=args.top_addresses,
        writer=args.writer,
    )


def _get_required_options(args: Namespace) -> list[str]:
    """Return the options that are conditionally required by the other arguments."""
    if args.command == "watch":
        return _JOB_OPTIONS.get(args.job, [])
    required = []
    if args.command in ("batch", "stream"):
        required += [
            REPORTS[name].side_table
            for name in args.reports
            if REPORTS[name].side_table
        ]
    if "store" in args and args.store.startswith(_MONGO_SCHEMES):
        required.append("database")
    return required


def _parse_report_names(text: str) -> list[str]:
    try:
        return [report.name for report in resolve_reports(text.split(","))]
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _site(url: str) -> str:
    return url.removesuffix("/") + "/"


def _time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def _add_store_options(parser: ArgumentParser, default_reports: Sequence[str]) -> None:
    add = parser.add_argument
    add(
        "--reports",
        type=_parse_report_names,
        default=",".join(default_reports),
        help="(%(default)s)",
    )
    add("--store", required=True, help="a folder, or a MongoDB URI")
    add("--database", help="the MongoDB database")
    add(
        "--format",
        default="parquet",
        help="the file format of a folder store (%(default)s)",
    )


def _add_report_options(parser: ArgumentParser, default_reports: Sequence[str]) -> None:
    _add_store_options(parser, default_reports)
    add = parser.add_argument
    add(
        "--site",
        required=True,
        type=_site,
        help="the site's URL, like http://forum.example.com/",
    )
    add("--writer", help="this job's name among those that share the store")
    add(
        "--layout",
        default=StorageLayout.STRINGS.value,
        choices=[layout.value for layout in StorageLayout],
    )
    add("--ranges", help="the tab-separated address-range file")
    add("--boards", help="the JSON Lines board file")
    add("--top-articles", type=int, default=TOP_ARTICLES, help="(%(default)s)")
    add("--top-addresses", type=int, default=TOP_ADDRESSES, help="(%(default)s)")


def _add_kafka_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--brokers",
        required=True,
        help="Kafka's host:port list, or recorded:<data set folder>",
    )
    add("--topics", help="a comma-separated list")
    add(
        "--group",
        default=Subscription.group,
        help="how consumer groups' names start (%(default)s)",
    )
    add("--fixed-group", action="store_true", help="take --group as the whole name")
    add(
        "--trust-shipper-time",
        action="store_true",
        help="accept times that the broker did not set",
    )
    add(
        "--folder",
        required=True,
        help="a shared folder for the job's checkpoint and tables",
    )
    add(
        "--interval",
        type=int,
        default=INTERVAL_SECONDS,
        help="in seconds (%(default)s)",
    )
    add(
        "--batch-limit",
        type=int,
        help="the most messages, or recorded files, per micro-batch",
    )
    add("--min-tasks", type=int, help="the fewest tasks that read from Kafka")
    add("--once", action="store_true", help="stop after catching up with the feed")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    batch = subparsers.add_parser(
        "batch", help="append reports over log files to a store"
    )
    batch.add_argument("--log", required=True, nargs="+", help="log files or folders")
    _add_report_options(batch, CONTENT_REPORTS)
    batch.set_defaults(run=_run_batch)

    stream = subparsers.add_parser(
        "stream", help="store reports for every interval of a live feed"
    )
    _add_kafka_options(stream)
    _add_report_options(stream, VISITOR_REPORTS)
    stream.set_defaults(run=_run_stream)

    watch = subparsers.add_parser(
        "watch", help="keep a table up to date from a live feed"
    )
    watch.add_argument("job", choices=[*_STREAMING_JOBS, *_JOB_OPTIONS])
    _add_kafka_options(watch)
    watch.add_argument("--site", type=_site, help="for leaderboard: the site's URL")
    watch.add_argument(
        "--log", nargs="+", help="for new-visitors: the archived log files"
    )
    watch.add_argument("--ranges", help="for new-visitors: the address-range file")
    watch.add_argument(
        "--verdicts", help="for screening: the Parquet table of moderators' verdicts"
    )
    watch.set_defaults(run=_run_watch)

    compact = subparsers.add_parser(
        "compact", help="store a snapshot of a watch job's running totals"
    )
    compact.add_argument("job", choices=_CHANGELOG_TABLES)
    compact.add_argument("--folder", required=True, help="the job's folder")
    compact.set_defaults(run=_run_compact)

    deny = subparsers.add_parser(
        "deny-list", help="write the address blocks that a firewall should refuse"
    )
    deny.add_argument(
        "--verdicts", required=True, help="the Parquet table of moderators' verdicts"
    )
    deny.add_argument("--log", required=True, nargs="+", help="log files or folders")
    deny.add_argument(
        "--folder", required=True, help="the folder in which deny_list is kept"
    )
    deny.set_defaults(run=_run_deny_list)

    requests = subparsers.add_parser(
        "load-requests", help="load log files into the request table"
    )
    requests.set_defaults(run=_run_load_requests)
    articles = subparsers.add_parser(
        "load-articles", help="add new log files to the article totals"
    )
    articles.add_argument("--site", required=True, type=_site, help="the site's URL")
    articles.set_defaults(run=_run_load_articles)
    for subparser in (requests, articles):
        subparser.add_argument(
            "--log", required=True, nargs="+", help="log files or folders"
        )
        subparser.add_argument(
            "--log-root",
            help="name files by their path below this folder, not their whole path",
        )
        subparser.add_argument(
            "--folder", required=True, help="the folder of the job's tables"
        )

    rollup = subparsers.add_parser(
        "rollup", help="compact stored interval reports into hourly totals"
    )
    _add_store_options(rollup, ["pv_by_ip", "direct_vs_indirect"])
    rollup.add_argument(
        "--folder", required=True, help="the folder of the hourly table"
    )
    rollup.add_argument(
        "--since",
        type=_time,
        help="the first hour to redo, like 2024-03-11T05:00 (UTC)",
    )
    rollup.set_defaults(run=_run_rollup)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a data set"
    )
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="the folder of the data set's Parquet tables"
    )
    query.add_argument(
        "--output", help="a new folder for the result; otherwise some rows are shown"
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser

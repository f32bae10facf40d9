"""The command line: operate a live service under one home folder, or run a ready-made job over a dataset."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from skyledger import plans
from skyledger.collection.collector import fetch_observations
from skyledger.collection.messages import default_site
from skyledger.collection.scheduled_run import (
    Locations,
    collect,
    make_run_label,
    run_collection,
)
from skyledger.lake.dashboard import get_latest_readings, load_lake_view
from skyledger.lake.inspection import describe_readings, verify_write
from skyledger.lake.migration import migrate_lake
from skyledger.lake.store import (
    read_lake,
    scan_lake,
    scan_single_site_lake,
    stream_lake,
)
from skyledger.monitoring.fan_out import MonitoringStores, fan_out
from skyledger.schemas import DEFAULT_LATITUDE, DEFAULT_LONGITUDE, TABLE_SCHEMAS
from skyledger.session import build_session
from skyledger.sources.database import get_configured_database
from skyledger.sources.folders import Folder
from skyledger.sources.segments import SEGMENT_ROWS
from skyledger.sources.topic import FolderTopic, KafkaTopic, Subscription, Topic
from skyledger.sources.weather_service import HttpTransport, live_service
from skyledger.streaming import aggregates, rain, silence, wind
from skyledger.streaming.ingest import ingest
from skyledger.streaming.runner import AVAILABLE_NOW, Pace
from skyledger.warehouse.audit import verify_keys
from skyledger.warehouse.delivery import export, verify_export
from skyledger.warehouse.dimensions import merge_locations
from skyledger.warehouse.loader import load_new_files, retry_quarantine
from skyledger.warehouse.store import Warehouse

STREAMING_JOBS = {
    "conditions": aggregates.current_conditions,
    "first-arrivals": aggregates.deduplicate,
    "windows": aggregates.site_windows,
    "rain": rain.rain_episodes,
    "silence": silence.silences,
    "wind": wind.wind_alerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args.command(args)


def find_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made jobs by name: the public functions of `(spark, data_dir)` in `skyledger.plans`."""
    jobs = {}
    for found in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(found.name), inspect.isfunction
        ):
            is_public = function.__module__ == found.name and not name.startswith("_")
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def _jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    print(
        "\n".join(
            f"{name:<28}{_docstring_summary(job)}"
            for name, job in sorted(find_jobs().items())
        )
    )


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made job over a dataset, and show or store its result."""
    job = find_jobs()[args.job]
    parameters = _parse_job_parameters(job, args.set)
    _output_result(job(_get_session(args), args.dataset, **parameters), args)


def _collect(args: argparse.Namespace) -> None:
    """One scheduled run: ask the weather service, publish, deliver to monitoring and ingest."""
    sites = (
        _read_site_registry(args)
        if args.sites
        else _get_session(args).range(1).select(*default_site())
    )
    responses = fetch_observations(
        sites, live_service(HttpTransport(args.url), args.concurrency)
    )
    run_label = args.run or make_run_label(datetime.now(UTC))
    if args.publish_only:
        collect(responses, _open_topic(args), _get_locations(args), run_label)
    else:
        run_collection(
            responses, _open_topic(args), _get_locations(args), run_label
        ).show()


def _ingest(args: argparse.Namespace) -> None:
    """Stream the topic into the lake, from where the last run stopped."""
    locations = _get_locations(args)
    subscription = Subscription(args.start, args.max_per_batch, args.fail_on_loss)
    ingest(
        _open_topic(args),
        locations.lake,
        locations.lake_progress,
        subscription,
        _get_trigger(args),
    )
    verify_write(read_lake(locations.lake))


def _monitor(args: argparse.Namespace) -> None:
    """Stream the topic into the document index, the list and the debug output."""
    stores = MonitoringStores(_get_locations(args).monitoring)
    fan_out(_open_topic(args), stores.sinks(), stores.progress, _get_trigger(args))


def _watch(args: argparse.Namespace) -> None:
    """Follow the lake with a streaming job, from where its last run stopped, and show its results."""
    locations = _get_locations(args)
    results = STREAMING_JOBS[args.watch](
        stream_lake(locations.lake),
        locations.watches / args.watch,
        pace=_get_trigger(args),
    )
    results.show(truncate=False)


def _inspect(args: argparse.Namespace) -> None:
    """Show a lake's newest readings and the statistics of each measure."""
    lake = (
        Folder(_get_session(args), args.home)
        if args.six_fields
        else _get_locations(args).lake
    )
    readings = scan_single_site_lake(lake) if args.six_fields else scan_lake(lake)
    get_latest_readings(readings).show(truncate=False)
    describe_readings(readings).show()


def _chart(args: argparse.Namespace) -> None:
    """Show or store the temperature and humidity series of the lake, which may be in the middle of a batch."""
    view = load_lake_view(_get_locations(args).lake)
    view.newest.show(truncate=False)
    _output_result(
        view.series if args.out else view.series.orderBy("observed_at"), args
    )


def _migrate(args: argparse.Namespace) -> None:
    """Convert a lake of six-field files into a lake with sites and lineage, laid out by date."""
    spark = _get_session(args)
    migrate_lake(Folder(spark, args.old), Folder(spark, args.new), tuple(args.site))


def _load(args: argparse.Namespace) -> None:
    """Bring the warehouse up to date with the site register and the lake, and verify its keys."""
    locations = _get_locations(args)
    warehouse = Warehouse(locations.warehouse)
    merge_locations(warehouse, _read_site_registry(args))
    if args.retry_quarantine:
        retry_quarantine(warehouse)
    load_new_files(warehouse, scan_lake(locations.lake))
    if args.compact:
        warehouse.facts.lay_out()
    verify_keys(warehouse.read())


def _export(args: argparse.Namespace) -> None:
    """Make the database at the JDBC URL in spark.skyledger.export.url equal to the warehouse."""
    folder = _get_locations(args).warehouse
    warehouse = Warehouse(folder)
    database = get_configured_database(folder.spark)
    if not warehouse.locations.last_label():
        raise SystemExit(
            f"{folder.path} holds no warehouse, and exporting it would empty the database"
        )
    verify_export(export(warehouse.read(), database, folder / "not_exported"), database)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, command: Callable, *shared: Callable) -> argparse.ArgumentParser:
        options = commands.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        options.set_defaults(command=command)
        for add_shared in shared:
            add_shared(options)
        return options

    add("jobs", _jobs)
    options = add("run", _run, _result_options)
    options.add_argument("job", choices=find_jobs(), metavar="job")
    options.add_argument(
        "dataset", help="folder that holds the tables as <name>.parquet"
    )
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    options = add("collect", _collect, _home_option, _topic_options)
    options.add_argument(
        "--url",
        required=True,
        help="the weather service's address for current conditions",
    )
    options.add_argument(
        "--sites",
        help="the site register, as Parquet; without it, only the default site is asked",
    )
    options.add_argument(
        "--concurrency", type=int, help="most calls in flight; by default one per core"
    )
    options.add_argument(
        "--run",
        help="label under which a retry repeats nothing; by default the two-hour slot",
    )
    options.add_argument(
        "--publish-only",
        action="store_true",
        help="leave the rest to consumers that keep running",
    )

    options = add("ingest", _ingest, _home_option, _topic_options, _pace_options)
    options.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default="earliest",
        help="for a first run",
    )
    options.add_argument("--max-per-batch", type=int, help="most messages in one batch")
    options.add_argument(
        "--fail-on-loss",
        action="store_true",
        help="stop if unread messages have expired",
    )

    add("monitor", _monitor, _home_option, _topic_options, _pace_options)
    add("watch", _watch, _home_option, _pace_options).add_argument(
        "watch", choices=STREAMING_JOBS
    )
    options = add("inspect", _inspect, _home_option)
    options.add_argument(
        "--six-fields",
        action="store_true",
        help="the folder is itself a lake of six-field files",
    )
    add("chart", _chart, _home_option, _result_options)

    options = add("migrate", _migrate)
    options.add_argument("old", help="folder of Parquet files with a message's fields")
    options.add_argument("new", help="folder for the converted lake")
    site = [DEFAULT_LATITUDE, DEFAULT_LONGITUDE]
    options.add_argument(
        "--site",
        nargs=2,
        type=Decimal,
        default=site,
        help="latitude and longitude where absent",
    )

    options = add("load", _load, _home_option)
    options.add_argument("--sites", required=True, help="the site register, as Parquet")
    options.add_argument(
        "--retry-quarantine",
        action="store_true",
        help="also load readings whose site has since come",
    )
    options.add_argument(
        "--compact",
        action="store_true",
        help="afterwards, rewrite the facts into few files per date",
    )
    add("export", _export, _home_option)
    return parser


def _result_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--out", help="new folder for the result, as Parquet")
    options.add_argument(
        "--rows", type=int, default=20, help="rows to show without --out"
    )


def _home_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "home", help="shared folder for the service's tables and progress"
    )


def _topic_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="Kafka brokers; without them, the topic is a folder",
    )
    options.add_argument("--topic", default="weather", help="the topic's name")
    options.add_argument(
        "--segment-rows",
        type=int,
        default=SEGMENT_ROWS,
        help="a folder topic's messages per file, and smallest batch",
    )


def _pace_options(options: argparse.ArgumentParser) -> None:
    def seconds(text: str) -> timedelta:
        return timedelta(seconds=float(text))

    options.add_argument(
        "--interval",
        type=seconds,
        default=Pace.interval,
        help="seconds between batches (5)",
    )
    options.add_argument(
        "--time-limit",
        type=seconds,
        default=Pace.time_limit,
        help="seconds to run (60); 0: no end",
    )
    options.add_argument(
        "--drain",
        action="store_true",
        help="instead, work off what has arrived and end",
    )


def _parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict:
    """Convert each `NAME=VALUE` to the type of the job's parameter. Times are ISO 8601, by default in UTC."""

    def instant(text: str) -> datetime:
        time = datetime.fromisoformat(text)
        return time if time.tzinfo else time.replace(tzinfo=UTC)

    by_type = {
        str: str,
        int: int,
        bool: "true".__eq__,
        date: date.fromisoformat,
        datetime: instant,
    }
    optional = list(inspect.signature(job).parameters.values())[2:]
    converters = {
        option.name: by_type[option.annotation]
        for option in optional
        if option.annotation in by_type
    }
    texts = dict(assignment.split("=", 1) for assignment in assignments)
    if unknown := texts.keys() - converters.keys():
        raise SystemExit(
            f"{job.__name__} takes {sorted(converters) or 'no parameters'}, not {sorted(unknown)}"
        )
    return {name: converters[name](text) for name, text in texts.items()}


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]


def _get_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )


def _get_locations(args: argparse.Namespace) -> Locations:
    return Locations.under(Folder(_get_session(args), args.home))


def _open_topic(args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(_get_session(args), args.kafka, args.topic)
    return FolderTopic(
        _get_locations(args).topic, args.topic, segment_rows=args.segment_rows
    )


def _get_trigger(args: argparse.Namespace) -> Pace:
    return AVAILABLE_NOW if args.drain else Pace(args.interval, args.time_limit or None)


def _read_site_registry(args: argparse.Namespace) -> DataFrame:
    return _get_session(args).read.schema(TABLE_SCHEMAS["sites"]).parquet(args.sites)

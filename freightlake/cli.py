"""Shipment-event analytics on Spark, from the message topic to published KPIs."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freightlake.catalog import QUERIES, REPORTS
from freightlake.models import delay_risk, delivery_time
from freightlake.plans.bronze import compact, compaction_report
from freightlake.plans.lakehouse import Lakehouse
from freightlake.plans.outbox import publish_scans
from freightlake.plans.publish import get_table_locations, row_counts
from freightlake.plans.quarantine import quarantine, replay
from freightlake.plans.refresh import STAGES, refresh
from freightlake.plans.repair import repair_star
from freightlake.plans.star import Star
from freightlake.quality.integrity import check_referential_integrity
from freightlake.runtime.files import Folder
from freightlake.runtime.scratch import materialize
from freightlake.runtime.session import default_settings
from freightlake.sources import datasets
from freightlake.sources.targets import DatabaseTarget, FolderTarget
from freightlake.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from freightlake.streaming import (
    hourly,
    road_times,
    scoring,
    screening,
    shifts,
    tracking,
)
from freightlake.streaming.ingest import batch_log_table, batch_progress, ingest
from freightlake.streaming.relay import relay_silver
from freightlake.streaming.upsert import upsert_silver


class Invocation:
    """The parsed arguments of one command, and the things that they name."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args

    def required(self, option: str) -> str:
        """The value of an option that this particular job cannot do without."""
        value = getattr(self.args, option)
        if value is None:
            raise SystemExit(f"this job needs --{option.replace('_', '-')}")
        return value

    def lake(self) -> Lakehouse:
        """The lakehouse at ``--root``."""
        args = self.args
        return Lakehouse(
            self.spark, args.root, args.bronze, args.table_format, args.namespace
        )

    def topic(self) -> Topic:
        """The Kafka topic, or else the folder that stands in for it."""
        args = self.args
        if args.kafka:
            return KafkaTopic(self.spark, args.kafka, args.topic, args.kafka_options)
        return FolderTopic(self.spark, self.required("topic_folder"), args.topic)

    def messages(self) -> DataFrame:
        """The topic as a stream."""
        return self.topic().stream()

    def bronze(self) -> DataFrame:
        """The lakehouse's Bronze as a stream."""
        return self.lake().bronze.stream()

    def events(self) -> DataFrame:
        """Silver as a stream: the lakehouse's as it is now, or the files added to ``--data``."""
        if self.args.data or self.args.every:
            return datasets.SILVER.stream(self.spark, self.required("data"))
        return relay_silver(self.lake(), self.args.job)

    def register(self) -> DataFrame:
        """The bookings in ``--data``."""
        return datasets.REGISTER.read(self.spark, self.required("data"))

    def model(self) -> str:
        """The folder of a saved model."""
        return self.required("model")


# Each streaming job, followed by what it takes before the lakehouse.
_STREAMS: dict[str, tuple[Callable[..., StreamingQuery], ...]] = {
    "bronze": (ingest, Invocation.messages),
    "silver": (upsert_silver, Invocation.bronze),
    "dead-letters": (screening.split_dead_letters, Invocation.messages),
    "risk-alerts": (screening.raise_risk_alerts, Invocation.messages),
    "booking-check": (
        screening.check_bookings,
        Invocation.messages,
        Invocation.register,
    ),
    "delay-scores": (
        scoring.score_new_shipments,
        Invocation.messages,
        Invocation.model,
    ),
    "shipment-state": (tracking.track_shipments, Invocation.messages),
    "open-shipments": (tracking.track_open_shipments, Invocation.messages),
    "hourly-kpi": (hourly.maintain_hourly_kpi, Invocation.bronze),
    "shifts": (shifts.maintain_shifts, Invocation.events),
    "road-times": (road_times.maintain_road_times, Invocation.events),
}
# How to read the table that each of them keeps, and that of the expire command.
_STREAM_RESULTS: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "bronze": lambda lake: lake.bronze.read(),
    "silver": lambda lake: lake.silver.read(),
    "dead-letters": lambda lake: screening.dead_letters(lake).read(),
    "risk-alerts": lambda lake: screening.risk_alerts(lake).read(),
    "booking-check": lambda lake: screening.booking_findings_table(lake).read(),
    "delay-scores": lambda lake: scoring.delay_scores_table(lake).read(),
    "shipment-state": tracking.live_states,
    "open-shipments": tracking.open_shipments,
    "closures": lambda lake: tracking.closure_notices_table(lake).read(),
    "hourly-kpi": lambda lake: hourly.hourly_kpi(lake).read(),
    "shifts": lambda lake: shifts.driver_shifts(lake).read(),
    "road-times": lambda lake: road_times.road_times(lake).read(),
}
_TRAINERS = {
    "delay-risk": delay_risk.train_and_evaluate,
    "delivery-time": delivery_time.train_and_evaluate,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the session that ``spark-submit`` or Spark's defaults describe."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name:<30}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("freightlake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("freightlake").getOrCreate()
    with default_settings(spark):
        args.run(Invocation(spark, args))


def _send(call: Invocation) -> None:
    """Publish the scans in a data folder as messages."""
    scans = datasets.SCANS.read(call.spark, call.args.data)
    publish_scans(scans, call.register(), call.topic())


def _stream(call: Invocation) -> None:
    """Run a streaming job."""
    job, *inputs = _STREAMS[call.args.job]
    job(
        *(provide(call) for provide in inputs), call.lake(), call.args.every
    ).awaitTermination()


def _result(call: Invocation) -> None:
    """Read the table that a streaming job keeps."""
    _write_or_show(_STREAM_RESULTS[call.args.job](call.lake()), call.args.output)


def _progress(call: Invocation) -> None:
    """Show the rows, offsets, duration and backlog of each ingested batch, newest first."""
    batches = batch_progress(batch_log_table(call.lake()).read(), call.topic().read())
    _write_or_show(
        batches.orderBy("ingestion_timestamp", ascending=False), call.args.output
    )


def _refresh(call: Invocation) -> None:
    """Merge Bronze into Silver, rebuild Gold and publish it."""
    args = call.args
    if args.export_folder:
        target = FolderTarget(args.export_folder, options=args.export_options)
    else:
        target = DatabaseTarget(args.export_connector, args.export_options)
    published = refresh(
        call.lake(),
        target,
        date_match=args.date_match,
        incremental=args.incremental,
        stages=args.stages,
    )
    if published:
        row_counts(published).show(truncate=False)


def _audit(call: Invocation) -> None:
    """Check the stored star against itself and Silver, and fail if keys are missing or repeated."""
    lake = call.lake()
    counts = materialize(
        check_referential_integrity(Star.read(lake), lake.silver.read())
    )
    counts.show(truncate=False)
    if not counts.where("missing_keys > 0 OR repeated_keys > 0").isEmpty():
        raise SystemExit("the star has missing or repeated keys")


def _compact(call: Invocation) -> None:
    """Copy Bronze to a new folder laid out by day, without replayed rows."""
    bronze = call.lake().bronze.read()
    compaction_report(bronze, compact(bronze, call.args.output)).show()


def _paths(call: Invocation) -> None:
    """List where other tools can read Silver and the Gold tables."""
    for name, location in get_table_locations(call.lake()).items():
        print(f"{name}\t{location}")


def _expire(call: Invocation) -> None:
    """Catch up with the topic, then announce and free the delivered and the silent shipments."""
    lake = call.lake()
    tracking.track_shipments(call.messages(), lake).awaitTermination()
    tracking.emit_closure_notices(lake, timedelta(hours=call.args.silent_hours))


def _replay(call: Invocation) -> None:
    """Quarantine Bronze's rejected messages, and merge those that can be repaired into Silver."""
    lake = call.lake()
    quarantine(lake.bronze.read(), lake)
    replay(lake).groupBy("outcome").count().show()


def _repair(call: Invocation) -> None:
    """Store a sound copy of the damaged star in a data folder."""
    damage = repair_star(Star.inherited(call.spark, call.args.data), call.lake())
    damage.groupBy("lost_keys").count().show()


def _train(call: Invocation) -> None:
    """Fit a model to Silver and save it."""
    _TRAINERS[call.args.kind](call.lake().silver.read(), call.model())


def _report(call: Invocation) -> None:
    """Run a report on a lakehouse."""
    lake, data = call.lake(), call.args.data
    inputs = {
        dataset.name: dataset.read(call.spark, data)
        for dataset in datasets.ALL
        if data and Folder(call.spark, dataset.path(data)).exists()
    }
    inputs[datasets.BRONZE.name] = lake.bronze.read()
    if lake.silver.exists():
        inputs[datasets.SILVER.name] = lake.silver.read()
    _write_or_show(REPORTS[call.args.name](call.spark, inputs), call.args.output)


def _query(call: Invocation) -> None:
    """Run any job or report on a data folder, without changing it."""
    _write_or_show(
        QUERIES[call.args.name](call.spark, call.args.data), call.args.output
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="freightlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)

    def command(
        run: Callable[[Invocation], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    lake = _build_lakehouse_parser()
    topic = _build_topic_parser()
    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="new folder for the result; else it is previewed"
    )

    command(_send, topic).add_argument(
        "--data", required=True, help="folder of scans and bookings"
    )

    stream = command(_stream, lake, topic)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running, with a batch every '30 seconds' or so"
    )
    stream.add_argument(
        "--data", help="folder of the bookings or Silver files, if read"
    )
    stream.add_argument("--model", help="folder of a saved delay model, if read")

    command(_result, lake, output).add_argument("job", choices=_STREAM_RESULTS)
    command(_progress, lake, topic, output)

    batch = command(_refresh, lake)
    export = batch.add_mutually_exclusive_group(required=True)
    export.add_argument("--export-folder", help="publish as Parquet under this folder")
    export.add_argument(
        "--export-connector", help="publish through this format, such as jdbc"
    )
    _add_options_file(batch, "--export-options")
    batch.add_argument(
        "--stages", nargs="+", choices=STAGES, default=STAGES, help="run only these"
    )
    batch.add_argument(
        "--incremental", action="store_true", help="apply only new Bronze rows"
    )
    batch.add_argument("--date-match", choices=("hour", "day"), default="hour")

    command(_audit, lake)
    command(_compact, lake).add_argument(
        "--output", required=True, help="folder to create"
    )
    command(_paths, lake)
    command(_replay, lake)
    command(_repair, lake).add_argument(
        "--data", required=True, help="folder of the damaged star"
    )
    command(_expire, lake, topic).add_argument("--silent-hours", type=float, default=24)

    train = command(_train, lake)
    train.add_argument("kind", choices=_TRAINERS)
    train.add_argument("--model", required=True, help="folder to create")

    report = command(_report, lake, output)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="see the list command"
    )
    report.add_argument("--data", help="folder of the bookings or messages, if read")

    query = command(_query, output)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of the input datasets")
    return parser


def _build_lakehouse_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--root", required=True, help="folder of the lakehouse")
    options.add_argument("--bronze", help="folder of Bronze, if not under the root")
    options.add_argument(
        "--table-format", help="transactional format of the layers, such as delta"
    )
    options.add_argument(
        "--namespace", help="keep those tables in this namespace of the catalog"
    )
    return options


def _build_topic_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    where = options.add_mutually_exclusive_group()
    where.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    where.add_argument("--topic-folder", help="folder that stands in for the topic")
    options.add_argument("--topic", default=DEFAULT_TOPIC, help="name of the topic")
    _add_options_file(options, "--kafka-options")
    return options


def _add_options_file(parser: ArgumentParser, flag: str) -> None:
    """Connector options come from a file, so that secrets stay out of the process list."""
    parser.add_argument(
        flag,
        type=lambda path: json.loads(Path(path).read_text()),
        default={},
        metavar="FILE",
        help="JSON object of connector options",
    )

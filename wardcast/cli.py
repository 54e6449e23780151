"""The jobs as commands, for a scheduler to call. A command exits with 3 if a check fails."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardcast.forecasting import jobs
from wardcast.forecasting.series import NetworkMarts
from wardcast.functions.clock import utc_now
from wardcast.plans import (
    alerts,
    backfill,
    dimensions,
    freshness,
    gate,
    landing,
    loading,
    mart_build,
    privacy,
    repairs,
    serving,
    upkeep,
)
from wardcast.plans.facts import FACTS
from wardcast.plans.marts import StoredMarts
from wardcast.plans.staging import FactStaging
from wardcast.session import build_session, create_literal_df
from wardcast.sources.feeds import FACT_FEEDS, SCHEMAS, Feeds
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming import figures, ingest, runner

# The exit code of a job that ran but found something wrong; 1 is a crash and 2 a wrong call.
EXIT_CHECK_FAILED = 3

STREAMS: dict[str, Callable[[Feeds], runner.StreamJob]] = {
    "warehouse": ingest.live_warehouse,
    "gated-load": ingest.gated_load,
    "admissions-dedupe": lambda _: ingest.admissions_dedupe(),
    "late-routing": lambda _: ingest.late_routing(),
    "latest-forecast": lambda _: ingest.latest_forecast(),
    "occupancy": figures.occupancy_upsert,
    "capacity-alerts": lambda _: figures.capacity_alerts(),
    "zone-hours": lambda _: figures.ambulance_zone_hours(),
    "rolling-waits": lambda _: figures.er_wait_rolling(),
    "closed-hours": lambda _: figures.er_closed_hours(),
}


@dataclass(frozen=True)
class Commands:
    """One method per command. A method returns False to report a failed check."""

    feeds: Feeds
    warehouse: Warehouse
    run_time: datetime

    def land(self, source: str, export: str) -> None:
        """Export the feeds of another folder as CSV and append them to the raw feeds."""
        landing.land_feeds(Feeds(self.feeds.spark, source), export, self.feeds.folder)

    def validate(self) -> bool:
        """Run the quality gate over all batches without loading them."""
        reports = [
            gate.validate_feed(self.feeds, self.warehouse, feed) for feed in FACT_FEEDS
        ]
        return all(report.passed for report in reports)

    def backfill(self, lookback_hours: int) -> None:
        """Fill an empty warehouse with dimensions, history and marts."""
        with self.warehouse.change() as change:
            dimensions.refresh_calendar(change)
        lookback = timedelta(hours=lookback_hours)
        backfill.backfill(self.feeds, self.warehouse, self.run_time, lookback)

    def refresh_dimensions(self, actor: str) -> None:
        """Apply new extracts to the dimensions and audit the sensitive ones."""
        dimensions.refresh_dimensions(self.feeds, self.warehouse, self.run_time, actor)

    def protect_patients(self) -> None:
        """Store pseudonymised registrations and encrypted details, under the environment's keys."""
        with self.warehouse.change() as change:
            privacy.store_registrations(change, self.feeds.read("patients"))
            privacy.store_details(change, self.feeds.read("patients"))

    def load(self) -> None:
        """Validate and load the batches that landed since the last run."""
        loading.load_new_batches(self.feeds, self.warehouse, self.run_time)

    def replay(self, include_late: bool) -> None:
        """Retry the pending failed writes once, and restate the marts that they change."""
        outcomes = repairs.replay_dead_letters(
            self.feeds, self.warehouse, self.run_time, include_late=include_late
        )
        outcomes.groupBy("source_table", "replay_status", "inserted").count().show(
            truncate=False
        )

    def roll_back(self, batch_ids: list[str]) -> None:
        """Remove the facts that some batches loaded."""
        batches = create_literal_df(self.feeds.spark, zip(batch_ids), "batch_id string")
        for fact in FACTS:
            repairs.roll_back_batches(self.warehouse, fact.table, batches)

    def build_marts(self, full_refresh: bool) -> bool:
        """Refresh the marts from the stored facts and test them."""
        staging = FactStaging(self.warehouse, self.run_time)
        return not mart_build.build_marts(
            staging, self._predictions(), self.warehouse, self.run_time, full_refresh
        )

    def publish(self, location: str) -> None:
        """Replace the serving tables that dashboards read."""
        serving.publish(
            StoredMarts(self.warehouse), Warehouse(self.feeds.spark, location)
        )

    def alerts(self) -> bool:
        """Print the six alert rules, and fail if any fires."""
        marts = StoredMarts(self.warehouse)
        rules = alerts.evaluate_alerts(
            marts, self._predictions(), self.run_time
        ).collect()
        for rule in rules:
            print(
                "FIRED" if rule.fired else "quiet",
                rule.alert,
                rule.observed,
                rule.threshold,
            )
        return not any(rule.fired for rule in rules)

    def freshness(self) -> bool:
        """Print how stale the raw feeds and the stored facts are; fail if facts are too stale."""
        raw = freshness.check_feed_freshness(
            self.feeds.landed_by(self.run_time, *FACT_FEEDS), self.run_time
        )
        stored = freshness.check_fact_freshness(self.warehouse, self.run_time)
        grades = stored.join(
            raw.selectExpr("feed", "status AS raw_status"), "feed"
        ).collect()
        for grade in sorted(grades):
            print(grade.feed, "facts:", grade.status, "raw:", grade.raw_status)
        return all(grade.status != freshness.ERROR for grade in grades)

    def retrain(self, promote_always: bool, network: bool) -> None:
        """Train and register the models of all hospitals and zones, or of the whole network."""
        marts, *others = self._forecast_inputs()
        marts = NetworkMarts(marts) if network else marts
        jobs.retrain(marts, *others, promote_always=promote_always)

    def forecast(self, horizon_hours: int) -> None:
        """Publish the active models' forecasts, and retrain those that drift."""
        jobs.run_forecast_cycle(*self._forecast_inputs(), horizon_hours)

    def outlook(self, horizon_hours: int) -> None:
        """Publish a long-range occupancy forecast for every ward."""
        jobs.publish_outlook(*self._forecast_inputs(), horizon_hours)

    def stream(self, job: str, inbox: str, once: bool, batch_bytes: int | None) -> None:
        """Run a streaming job over the files that arrive in a folder."""
        trigger = {"availableNow": True} if once else {}
        chosen = STREAMS[job](self.feeds)
        runner.start(
            chosen, inbox, self.warehouse, batch_bytes, **trigger
        ).awaitTermination()

    def compact(self) -> None:
        """Merge small folders, and print those that no table uses any more."""
        upkeep.compact(self.warehouse)
        for folder in upkeep.find_unreferenced_folders(self.warehouse):
            print(folder)

    def _predictions(self) -> DataFrame:
        if self.warehouse.has(jobs.PREDICTIONS):
            return self.warehouse.read(jobs.PREDICTIONS)
        return create_literal_df(self.feeds.spark, [], SCHEMAS["forecast_predictions"])

    def _forecast_inputs(self) -> tuple[StoredMarts, DataFrame, Warehouse, datetime]:
        marts = StoredMarts(self.warehouse)
        weather = self.feeds.read("weather")
        return marts, weather, self.warehouse, self.run_time


def utc_time(text: str) -> datetime:
    """A time from the command line. Without an offset it is taken as UTC."""
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def build_parser() -> argparse.ArgumentParser:
    """A parser whose options are named like the parameters of the ``Commands`` methods."""
    parser = argparse.ArgumentParser(prog="wardcast", description=__doc__)
    parser.add_argument("--feeds", required=True, help="folder of the raw feeds")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")
    parser.add_argument("--run-time", type=utc_time, help="ISO 8601; now by default")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable) -> argparse.ArgumentParser:
        options = commands.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        options.set_defaults(method=method)
        return options

    land = command(Commands.land)
    land.add_argument("source")
    land.add_argument("export", help="new folder for the CSV files")
    command(Commands.validate)
    history_hours = backfill.HISTORY // timedelta(hours=1)
    command(Commands.backfill).add_argument(
        "--lookback-hours", type=int, default=history_hours
    )
    command(Commands.refresh_dimensions).add_argument(
        "--actor", default=dimensions.DEFAULT_ACTOR
    )
    command(Commands.protect_patients)
    command(Commands.load)
    command(Commands.replay).add_argument("--include-late", action="store_true")
    command(Commands.roll_back).add_argument("batch_ids", nargs="+")
    command(Commands.build_marts).add_argument("--full-refresh", action="store_true")
    command(Commands.publish).add_argument("location")
    command(Commands.alerts)
    command(Commands.freshness)
    retrain = command(Commands.retrain)
    retrain.add_argument("--promote-always", action="store_true")
    retrain.add_argument("--network", action="store_true")
    command(Commands.forecast).add_argument(
        "--horizon-hours", type=int, default=jobs.HORIZON_HOURS
    )
    command(Commands.outlook).add_argument(
        "--horizon-hours", type=int, default=jobs.OUTLOOK_HOURS
    )
    stream = command(Commands.stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="size of the micro-batches of a backlog"
    )
    command(Commands.compact)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit code."""
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardcast").setLevel(logging.INFO)
    spark = spark or build_session()
    commands = Commands(
        Feeds(spark, options.pop("feeds")),
        Warehouse(spark, options.pop("warehouse")),
        options.pop("run_time") or utc_now(),
    )
    return (
        EXIT_CHECK_FAILED if options.pop("method")(commands, **options) is False else 0
    )

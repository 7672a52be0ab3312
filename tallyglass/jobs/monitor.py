"""Two-baseline monitoring jobs: single run, catch-up, incremental evaluation and alert log rebuild."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_date
from tallyglass.operators.metrics.rollup import count_buckets, collect_event_dates
from tallyglass.operators.monitoring.baselines import QUIET_PERIOD, monitored_periods
from tallyglass.operators.monitoring.cooldown import COOLDOWN
from tallyglass.operators.monitoring.drilldown import FiredAlerts
from tallyglass.operators.monitoring.freshness import last_closed_bucket
from tallyglass.operators.monitoring.log_analysis import find_incidents
from tallyglass.operators.monitoring.monitors import (
    evaluate,
    evaluate_history,
    to_single_bucket_log_rows,
    to_log_rows,
)
from tallyglass.operators.monitoring.notifications import (
    ALERT_DASHBOARD,
    get_fired_alerts,
    route_alerts,
)
from tallyglass.operators.monitoring.seasonal import STANDARD_THRESHOLD
from tallyglass.operators.monitoring.watch_list import (
    STANDARD_MONITORS,
    Monitor,
    WatchList,
    find_unknown_references,
)
from tallyglass.operators.monitoring.windows import required_periods
from tallyglass.periods import (
    ALL_TIME,
    BUCKET,
    EMPTY_PERIOD,
    Period,
    dates_in,
    from_epoch,
    merge_periods,
    floor_to_bucket,
    to_epoch,
)
from tallyglass.session import materialize, run_concurrently
from tallyglass.sources import outbox
from tallyglass.sources.alert_log import EVALUATION_KEY, SERIES_KEY, AlertLog
from tallyglass.sources.schemas import (
    ALERT_OWNERS,
    ALERTS_LOG,
    CHART_LINKS,
    EVENT_LOGS,
    FEED,
    MONITOR_SPECS,
)
from tallyglass.sources.store import Store, Transaction
from tallyglass.sources.warehouse import Warehouse
from tallyglass.zones import UTC_ZONE, Zone

logger = logging.getLogger(__name__)

ALERT_TOPIC = "seasonal_alert"
# Distinguishes rows written by these jobs from the history used to seed the log.
WRITER = "monitor"

Monitors = Sequence[Monitor] | WatchList


def configured_monitors(warehouse: Warehouse) -> WatchList:
    """Load monitors from the warehouse's settings table. Unknown slices and metrics are logged and skipped."""
    specs = warehouse.table(MONITOR_SPECS)
    for message in find_unknown_references(specs):
        logger.warning(message)
    return WatchList.from_specs(specs)


def run_monitor(
    warehouse: Warehouse,
    store: Store,
    as_of: datetime,
    monitors: Monitors = STANDARD_MONITORS,
    cooldown: timedelta = COOLDOWN,
    dashboard: str = ALERT_DASHBOARD,
    recipient: str | None = None,
    zone: Zone = UTC_ZONE,
) -> DataFrame:
    """Evaluate the latest closed bucket, log every evaluation, and send the alerts that fire.

    The store's alert log is seeded with a copy of the warehouse's.
    """
    run = _MonitorRun(warehouse, store, monitors, zone)
    history = warehouse.table(ALERTS_LOG)
    bucket = last_closed_bucket(run.warehouse.log(FEED, Period.since_yesterday(as_of)))
    closed_period = Period.of_bucket(bucket) if bucket else EMPTY_PERIOD
    periods = monitored_periods(zone.dates_of(closed_period), zone, closed_period)
    evaluations, _ = run_concurrently(
        store.spark,
        partial(run.evaluate, periods),
        partial(run.log.start_from, history),
    )
    return run.publish(evaluations, periods, cooldown, dashboard, recipient)


def catch_up(
    warehouse: Warehouse,
    store: Store,
    as_of: datetime,
    monitors: Monitors = STANDARD_MONITORS,
    cooldown: timedelta = COOLDOWN,
    dashboard: str = ALERT_DASHBOARD,
    recipient: str | None = None,
    zone: Zone = UTC_ZONE,
) -> DataFrame:
    """Evaluate and log today's closed buckets after the latest logged one, and send the alerts that fire."""
    run = _MonitorRun(warehouse, store, monitors, zone)
    today = zone.date_of(as_of)
    run.log.start_from(warehouse.table(ALERTS_LOG))
    whole_day = zone.period(today, today)
    latest_bucket = run.log.newest_bucket(since=whole_day.first_date)
    missed = Period(
        floor_to_bucket(latest_bucket) + BUCKET if latest_bucket else whole_day.start,
        floor_to_bucket(as_of),
    )
    periods = monitored_periods([today], zone, missed)
    return run.publish(run.evaluate(periods), periods, cooldown, dashboard, recipient)


def judge_new_buckets(
    warehouse: Warehouse,
    store: Store,
    monitors: Monitors = STANDARD_MONITORS,
    as_of: datetime | None = None,
    cooldown: timedelta = COOLDOWN,
    dashboard: str = ALERT_DASHBOARD,
    recipient: str | None = None,
    zone: Zone = UTC_ZONE,
) -> DataFrame:
    """Evaluate and log every bucket since the last run, and send the alerts that fire.

    The log starts empty, so the first run covers all dates with events. Without ``as_of``, the event logs
    are assumed to be complete and those dates are evaluated in full.
    """
    run = _MonitorRun(warehouse, store, monitors, zone)
    pending = Period(
        run.judged_until, floor_to_bucket(as_of) if as_of else ALL_TIME.end
    )
    # Scan from midnight so a partially evaluated date is still found through its earlier events during an outage.
    since = (
        pending.start
        if pending.start == ALL_TIME.start
        else zone.midnight_before(pending.start)
    )
    periods = monitored_periods(
        collect_event_dates(run.warehouse.activity(Period(since, pending.end)), zone),
        zone,
        pending,
    )
    return run.publish(run.evaluate(periods), periods, cooldown, dashboard, recipient)


def rebuild_log(
    warehouse: Warehouse,
    store: Store,
    monitors: Monitors = STANDARD_MONITORS,
    cooldown: timedelta = COOLDOWN,
    zone: Zone = UTC_ZONE,
) -> DataFrame:
    """Recompute the alert log over all history and write it to a table separate from the live log."""
    warehouse = warehouse.snapshot(*EVENT_LOGS.values())
    evaluations = evaluate_history(
        warehouse.activity(), _build_watch_list(warehouse, monitors), zone
    )
    log_rows = to_log_rows(materialize(evaluations), cooldown=cooldown).select(
        "*", event_date("bucket_time")
    )
    return store.replace("rebuilt_alert_log", log_rows, ["event_date"]).drop(
        "event_date"
    )


def send_notifications(
    warehouse: Warehouse,
    store: Store,
    dashboard: str = ALERT_DASHBOARD,
    recipient: str | None = None,
) -> DataFrame:
    """Enqueue a message for each fired alert in the warehouse or store log that does not have one yet."""
    combined_log = (
        warehouse.table(ALERTS_LOG)
        .select(*ALERTS_LOG.columns)
        .union(AlertLog(store).read())
    )
    notifications = materialize(
        route_alerts(
            get_fired_alerts(combined_log), *_load_routing_tables(warehouse), dashboard
        )
    )
    outbox.enqueue_messages(store, ALERT_TOPIC, notifications, SERIES_KEY, recipient)
    return notifications


def prepare_log_transaction(
    warehouse: Warehouse,
    store: Store,
    evaluations: DataFrame,
    run_name: str,
    dashboard: str = ALERT_DASHBOARD,
    recipient: str | None = None,
) -> Transaction:
    """Prepare a transaction that logs precomputed evaluations and enqueues a message for each new alert.

    Rows and messages become visible atomically on ``commit``. If concurrent runs write the same key,
    the first to commit stores the row and sends the message.
    """
    owners, links = _load_routing_tables(warehouse)

    def log_and_send(transaction: Transaction) -> None:
        AlertLog(transaction, writer=run_name).append(evaluations)
        fired = AlertLog(transaction.added).read().filter("is_alert = 1")
        outbox.enqueue_messages(
            transaction,
            ALERT_TOPIC,
            route_alerts(fired, owners, links, dashboard),
            SERIES_KEY,
            recipient,
        )

    return Transaction(store, log_and_send)


def log_with_message_counts(store: Store) -> DataFrame:
    """Return each committed alert log row with its writer and message count, for auditing."""
    store = store.committed()
    messages = outbox.read_outbox(store).filter(F.col("topic") == ALERT_TOPIC)
    counts = messages.groupBy("bucket_time", "subject").agg(
        F.count("*").alias("n_messages")
    )
    log_rows = (
        AlertLog(store).read_with_writers().withColumn("subject", F.array(*SERIES_KEY))
    )
    return (
        log_rows.join(counts, ["bucket_time", "subject"], "left")
        .fillna(0, "n_messages")
        .drop("subject")
    )


def report_incidents(
    warehouse: Warehouse, store: Store, threshold: float = STANDARD_THRESHOLD
) -> DataFrame:
    """Write each incident in the warehouse's alert log with its duration, peak, recovery and who was notified."""
    return store.replace(
        "incidents", find_incidents(warehouse.table(ALERTS_LOG), threshold)
    )


class _MonitorRun:
    """Shared logic for jobs that append to the live log. Inputs and formulas are validated before any write.

    Runs coordinate only through the store's commit notes, so they can execute concurrently.
    """

    def __init__(
        self, warehouse: Warehouse, store: Store, monitors: Monitors, zone: Zone
    ):
        self.warehouse = warehouse.snapshot(*EVENT_LOGS.values())
        self.routing = _load_routing_tables(warehouse)
        self.watch = _build_watch_list(self.warehouse, monitors)
        self.zone = zone
        self.store, self.log = store, AlertLog(store)
        self.judged_until = from_epoch(
            store.notes().get("judged_until", to_epoch(ALL_TIME.start))
        )

    def evaluate(self, judged: Sequence[Period]) -> DataFrame:
        scan_periods = merge_periods(
            (required for period in judged for required in required_periods(period)),
            across=QUIET_PERIOD,
        )
        return materialize(
            evaluate(
                self.warehouse.activity(*scan_periods or [EMPTY_PERIOD]),
                self.watch,
                judged,
            )
        )

    def publish(
        self,
        evaluations: DataFrame,
        judged: Sequence[Period],
        cooldown: timedelta,
        dashboard: str,
        recipient: str | None,
    ) -> DataFrame:
        """Log the evaluations with the cooldown applied, send their alerts, and return the log rows.

        Buckets are marked as pending (the ``owed`` note) before they are logged, and messages are derived from
        the stored log. After an interruption, the next run of any job therefore sends only what is still pending.
        """
        if spans := [
            [to_epoch(period.start), to_epoch(period.end)] for period in judged
        ]:
            write_log = partial(_log_evaluations, evaluations, judged, cooldown)
            log_rows = Transaction(
                self.store,
                write_log,
                partial(_record_evaluated_spans, uuid.uuid4().hex, spans),
            ).commit()
        else:
            log_rows = to_log_rows(evaluations.limit(0))
        if pending_sends := self.store.notes().get("owed"):
            pending_periods = merge_periods(
                Period(*map(from_epoch, span))
                for spans in pending_sends.values()
                for span in spans
            )
            send = partial(self._send, pending_periods, dashboard, recipient)
            Transaction(
                self.store, send, partial(_clear_pending_sends, pending_sends)
            ).commit()
        return log_rows

    def _send(
        self,
        owed: Sequence[Period],
        dashboard: str,
        recipient: str | None,
        store: Transaction,
    ) -> None:
        # One partition per bucket is enough, and avoids a shuffle in single-bucket runs.
        fired = (
            AlertLog(store)
            .read(*owed)
            .filter("is_alert = 1")
            .coalesce(count_buckets(owed))
        )
        alerts = FiredAlerts.of_distinct(
            fired,
            self.watch.slices,
            self.watch.built_in,
            self.watch.formulas,
            self.zone,
        )
        if not alerts.weight:
            return
        charts = alerts.charts(self.warehouse.activity(*alerts.chart_periods))
        dates = dates_in(owed)
        store.append_new(
            "alert_charts",
            charts,
            ["alert_time", *EVALUATION_KEY],
            dates,
            dated_by="alert_time",
        )
        outbox.enqueue_messages(
            store,
            ALERT_TOPIC,
            route_alerts(fired, *self.routing, dashboard),
            SERIES_KEY,
            recipient,
            dates,
        )


def _log_evaluations(
    evaluations: DataFrame,
    judged: Sequence[Period],
    cooldown: timedelta,
    store: Transaction,
) -> DataFrame:
    """Log evaluations, applying the cooldown inside the transaction so it accounts for concurrent commits.

    A concurrent run may have evaluated later buckets. From the seeded history, only earlier buckets count.
    """
    log = AlertLog(store, writer=WRITER)
    first_bucket = F.timestamp_seconds(F.lit(to_epoch(judged[0].start)))
    cooldown_periods = merge_periods(
        Period(p.start - cooldown + timedelta.resolution, p.end - BUCKET + cooldown)
        for p in judged
    )
    affects_cooldown = F.col("written_by").isNotNull() | (
        F.col("bucket_time") < first_bucket
    )
    existing_rows = log.read_with_writers(*cooldown_periods or [EMPTY_PERIOD]).filter(
        affects_cooldown
    )
    if count_buckets(judged) == 1:
        log_rows = to_single_bucket_log_rows(
            evaluations, existing_rows.filter(F.col("bucket_time") != first_bucket)
        )
    else:
        log_rows = materialize(to_log_rows(evaluations, existing_rows, cooldown))
    log.append_distinct(log_rows, dates_in(judged))
    return log_rows


def _record_evaluated_spans(run_id: str, spans: list[list[int]], notes: dict) -> dict:
    watermark = max(spans[-1][1], notes.get("judged_until", spans[-1][1]))
    return notes | {
        "judged_until": watermark,
        "owed": notes.get("owed", {}) | {run_id: spans},
    }


def _clear_pending_sends(debts: dict, notes: dict) -> dict:
    return notes | {
        "owed": {
            run_id: spans
            for run_id, spans in notes["owed"].items()
            if run_id not in debts
        }
    }


def _build_watch_list(warehouse: Warehouse, monitors: Monitors) -> WatchList:
    logs = {log_name: warehouse.log(log_name) for log_name in EVENT_LOGS}
    return WatchList.of(warehouse.spark, monitors).checked_on(logs).by_series()


def _load_routing_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.table_or_empty(ALERT_OWNERS), warehouse.table_or_empty(CHART_LINKS)

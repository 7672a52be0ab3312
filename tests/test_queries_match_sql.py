"""Compare every exact query with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyglass.plans import (
    alerts,
    alerts_sql,
    detectors,
    detectors_sql,
    experiments,
    experiments_sql,
    loading,
    loading_sql,
    metrics,
    metrics_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_tables_equal, run_sql

SQL_BY_JOB = {
    reports.feed_report_job: reports_sql.FEED_SCORECARD,
    reports.app_report_job: reports_sql.APP_REPORT,
    reports.report_history_csv: reports_sql.CITY_REPORT_HISTORY,
    reports.business_day_job: detectors_sql.BUSINESS_DAYS,
    reports.retention_report_job: reports_sql.RETENTION,
    reports.feed_daily_report: reports_sql.FEED_REPORT,
    reports.messenger_daily_report: reports_sql.MESSENGER_REPORT,
    reports.change_vs_latest: reports_sql.CHANGE_VS_LATEST,
    reports.kpi_scorecard_by_metric: reports_sql.APP_SCORECARD,
    reports.kpi_trend_series: reports_sql.TREND_SERIES,
    metrics.metric_catalog_daily: metrics_sql.CATALOG_BY_DATE,
    metrics.metrics_by_slice: metrics_sql.CATALOG_BY_LEVEL,
    metrics.custom_metrics_by_slice: metrics_sql.CONTENT_METRICS_BY_LEVEL,
    metrics.activity_rollup_15m: metrics_sql.ACTIVITY_ROLLUP,
    metrics.user_activity_15m: metrics_sql.USER_ACTIVITY,
    metrics.audience_overlap: metrics_sql.AUDIENCE_SPLIT,
    metrics.weekly_active_users: metrics_sql.WEEKLY_AUDIENCE,
    loading.event_log_audit: loading_sql.LOG_AUDIT,
    loading.feed_export_load: loading_sql.PARSED_EXPORT,
    loading.event_store_load: loading_sql.STORED_DATES,
    loading.daily_report_upsert: loading_sql.REVISED_DAILY_REPORT,
    loading.experiment_units_upsert: loading_sql.EXPERIMENT_UNITS,
    loading.rollup_late_repair: loading_sql.LATE_CORRECTIONS,
    detectors.day_ago_alert_job: detectors_sql.LATEST_DAY_AGO_VERDICT,
    detectors.day_ago_anomaly: detectors_sql.DAY_AGO_VERDICTS,
    detectors.iqr_alert_job: detectors_sql.LATEST_IQR_VERDICTS,
    detectors.iqr_bands: detectors_sql.IQR_BANDS,
    detectors.iqr_anomaly: detectors_sql.IQR_VERDICTS,
    detectors.iqr_alerts_by_city: detectors_sql.CITY_IQR_ALERTS,
    detectors.seasonal_monitor_job: detectors_sql.LATEST_EVALUATIONS,
    detectors.monitor_catch_up: detectors_sql.MISSED_EVALUATIONS,
    detectors.monitor_backfill: detectors_sql.REBUILT_ALERT_LOG,
    detectors.seasonal_baseline: detectors_sql.SEASONAL_BASELINES,
    detectors.seasonal_anomaly: detectors_sql.SEASONAL_EVALUATIONS,
    detectors.seasonal_alerts_by_city: detectors_sql.CITY_SEASONAL_ALERTS,
    detectors.custom_metric_alerts: detectors_sql.CONTENT_METRIC_ALERTS,
    detectors.formula_monitor_job: detectors_sql.FORMULA_MONITOR_LOG,
    detectors.percentile_monitor_job: detectors_sql.LOADING_DELAY_LOG,
    detectors.configured_monitors_run: detectors_sql.CONFIGURED_EVALUATIONS,
    detectors.detector_agreement: detectors_sql.DETECTOR_AGREEMENT,
    detectors.seasonal_weights_fit: detectors_sql.BASELINE_WEIGHTS,
    detectors.latest_closed_bucket: detectors_sql.SCHEDULED_RUNS,
    alerts.intraday_overlay: alerts_sql.INTRADAY_OVERLAY,
    alerts.alert_drilldown: alerts_sql.ALERT_CHARTS,
    alerts.alert_city_breakdown: alerts_sql.TOP_MOVING_CITIES,
    alerts.alert_cooldown: alerts_sql.REPLAYED_COOLDOWN,
    alerts.alert_threshold_sweep: alerts_sql.SETTINGS_SWEEP,
    alerts.alert_log_summary: alerts_sql.SERIES_HEALTH,
    alerts.incident_report_job: alerts_sql.INCIDENTS,
    experiments.ab_test_job: experiments_sql.AB_TESTS,
    experiments.linearized_test_job: experiments_sql.LINEARIZED_TESTS,
    experiments.experiment_sizing_job: experiments_sql.DETECTABLE_DIFFERENCES,
    experiments.experiment_variance_reduction: experiments_sql.WELCH_WITH_HISTORY,
    experiments.plain_log_job: loading_sql.EXPORT_BY_DATE,
    experiments.user_ctr: experiments_sql.USER_CTR,
    experiments.smoothed_ctr: experiments_sql.SMOOTHED_CTR,
    experiments.bucketed_ctr: experiments_sql.BUCKETED_CTR,
    experiments.metric_histogram: experiments_sql.VALUE_HISTOGRAMS,
    experiments.welch_ttest: experiments_sql.PAIRWISE_WELCH,
    experiments.mann_whitney: experiments_sql.PAIRWISE_MANN_WHITNEY,
    experiments.experiment_by_slice: experiments_sql.WELCH_BY_LEVEL,
    experiments.group_summary: experiments_sql.ARM_SUMMARY,
    experiments.linearized_likes: experiments_sql.LINEARIZED_LIKES,
    experiments.experiment_readout: experiments_sql.READOUT,
    experiments.approx_mann_whitney: experiments_sql.SMOOTHED_SUPERIORITY,
    experiments.experiment_by_day: experiments_sql.CUMULATIVE_WELCH_BY_DAY,
    experiments.experiment_split_check: experiments_sql.SPLIT_CHECK,
    experiments.experiment_messenger_guardrail: experiments_sql.MESSENGER_GUARDRAIL,
    streams.stream_formula_monitor: streams_sql.FORMULA_EVALUATIONS_AT_CLOSE,
    streams.stream_percentile_monitor: streams_sql.DELAY_EVALUATIONS_AT_CLOSE,
    streams.stream_iqr_monitor_job: streams_sql.IQR_ALERTS_BY_LEVEL,
    streams.stream_rollup_15m: streams_sql.RUNNING_ROLLUP,
    streams.stream_sliding_baseline: streams_sql.SLIDING_BASELINES,
    streams.stream_audience_overlap: streams_sql.MATCHED_USERS,
    streams.stream_experiment_summary: experiments_sql.WELCH_ON_CTR,
    streams.stream_closed_buckets: streams_sql.CLOSED_BUCKETS,
    streams.stream_iqr_anomaly: streams_sql.IQR_EVALUATIONS_AT_CLOSE,
    streams.stream_day_ago_anomaly: streams_sql.DAY_AGO_EVALUATIONS_AT_CLOSE,
    streams.stream_monitor: streams_sql.EVALUATIONS_AT_CLOSE,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit all selected queries to a thread pool up front; serial runs on small tables leave most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_JOB, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = run_sql(SQL_BY_JOB[query], request.getfixturevalue(tables))
    assert_tables_equal(results[query, tables].result(), expected)

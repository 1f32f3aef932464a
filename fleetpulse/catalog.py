"""Registry of queries by name. Each takes a SparkSession and a directory of landed tables and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetpulse.jobs.active_displays import approx_active_displays
from fleetpulse.jobs.archive import trusted_layer_archive
from fleetpulse.jobs.csv_history import trusted_history_scan
from fleetpulse.jobs.daily_batch import daily_batch_run
from fleetpulse.jobs.fortnight import fortnight_report
from fleetpulse.jobs.front_end import dashboard_publish_run
from fleetpulse.jobs.hardware import hardware_report
from fleetpulse.jobs.heartbeat_index import heartbeat_index
from fleetpulse.jobs.incidents import offline_incident_report
from fleetpulse.jobs.network import network_report
from fleetpulse.jobs.operations import operations_report
from fleetpulse.jobs.restatement import late_rows_restatement
from fleetpulse.jobs.row_uptime import row_uptime_report
from fleetpulse.jobs.ticket_blocks import contract_sla_report
from fleetpulse.jobs.tickets import ticket_json_ingest, ticket_upsert
from fleetpulse.jobs.top_processes import top_processes_report
from fleetpulse.jobs.trusted import (
    csv_to_trusted_processes,
    csv_to_trusted_telemetry,
    trusted_processes,
    trusted_telemetry,
)
from fleetpulse.jobs.upload_dashboards import uploads_to_dashboard
from fleetpulse.jobs.zones import (
    zone_history_document,
    zone_report,
    zone_uptime_history,
)
from fleetpulse.models.anomalies import telemetry_anomaly_scores
from fleetpulse.models.load_profiles import display_load_clusters
from fleetpulse.models.outage_risk import outage_risk_model
from fleetpulse.models.ticket_breach import ticket_breach_model
from fleetpulse.models.zone_forecast import zone_availability_forecast
from fleetpulse.plans.alerts import alert_episodes, alert_top_process
from fleetpulse.plans.backtest import alert_limit_backtest
from fleetpulse.plans.estimates import (
    approx_frequent_processes,
    approx_metric_percentiles,
)
from fleetpulse.plans.fortnight import fortnight_labels
from fleetpulse.plans.goals import (
    active_contract_goals,
    company_breach_outlook,
    contract_compliance_monthly,
)
from fleetpulse.plans.hardware import (
    disk_full_forecast,
    display_latest_state,
    display_placement_history,
    reboot_events,
    thermal_stress_by_processor,
)
from fleetpulse.plans.network import (
    daily_traffic_volume,
    network_diagnostics,
    network_hourly_stability,
    network_last_hour_series,
    network_minute_rates,
)
from fleetpulse.plans.offline import newly_offline_hourly, offline_displays_daily
from fleetpulse.plans.operations import (
    daily_availability_series,
    fleet_period_availability,
    operations_labels,
    operations_risk,
    zone_health_scores,
    zone_outage_trend,
    zone_period_comparison,
)
from fleetpulse.plans.outages import (
    availability_rollup,
    downtime_by_calendar_day,
    least_reliable_displays,
    outage_events,
    outage_ticket_matching,
    shared_failure_groups,
    zone_incidents,
)
from fleetpulse.plans.processes import memory_leak_trends, process_usage_ranking
from fleetpulse.plans.quality import (
    lenient_time_recovery,
    raw_file_audit,
    telemetry_quality_daily,
)
from fleetpulse.plans.registry import (
    device_identity_groups,
    registry_reconciliation,
    unregistered_macs,
)
from fleetpulse.plans.row_uptime import row_uptime_series, zone_recurrence_share
from fleetpulse.plans.tickets import (
    ticket_backlog_daily,
    ticket_overall_summary,
    ticket_period_metrics,
    ticket_zone_ranking,
)
from fleetpulse.plans.uptime import (
    company_daily_kpis,
    display_hourly_availability,
    display_span_availability,
    zone_alert_counts,
    zone_hourly_availability,
)
from fleetpulse.streaming.alarms import stream_silence_alarms, stream_threshold_alerts
from fleetpulse.streaming.boards import stream_latest_cards, stream_ticket_board
from fleetpulse.streaming.on_time import stream_process_enrichment, stream_zone_latency
from fleetpulse.streaming.readings import (
    stream_hourly_stability,
    stream_online_sessions,
    stream_outages,
    stream_trusted_readings,
)
from fleetpulse.streaming.uploads import stream_upload_ledger

Query = Callable[..., DataFrame]


def _index_by_name(*queries: Query) -> dict[str, Query]:
    return {query.__name__: query for query in queries}


JOBS = _index_by_name(
    trusted_history_scan,
    daily_batch_run,
    fortnight_report,
    hardware_report,
    heartbeat_index,
    offline_incident_report,
    network_report,
    operations_report,
    late_rows_restatement,
    row_uptime_report,
    ticket_json_ingest,
    ticket_upsert,
    top_processes_report,
    trusted_telemetry,
    trusted_processes,
    csv_to_trusted_telemetry,
    csv_to_trusted_processes,
    zone_report,
    zone_uptime_history,
    zone_history_document,
    uploads_to_dashboard,
    dashboard_publish_run,
    contract_sla_report,
    trusted_layer_archive,
)

ANALYSES = _index_by_name(
    alert_episodes,
    alert_top_process,
    alert_limit_backtest,
    fortnight_labels,
    active_contract_goals,
    contract_compliance_monthly,
    company_breach_outlook,
    display_latest_state,
    display_placement_history,
    reboot_events,
    thermal_stress_by_processor,
    disk_full_forecast,
    network_minute_rates,
    network_last_hour_series,
    network_hourly_stability,
    network_diagnostics,
    daily_traffic_volume,
    offline_displays_daily,
    newly_offline_hourly,
    fleet_period_availability,
    daily_availability_series,
    operations_risk,
    operations_labels,
    zone_period_comparison,
    zone_outage_trend,
    zone_health_scores,
    outage_events,
    availability_rollup,
    least_reliable_displays,
    downtime_by_calendar_day,
    zone_incidents,
    outage_ticket_matching,
    shared_failure_groups,
    process_usage_ranking,
    memory_leak_trends,
    telemetry_quality_daily,
    lenient_time_recovery,
    raw_file_audit,
    unregistered_macs,
    registry_reconciliation,
    device_identity_groups,
    row_uptime_series,
    zone_recurrence_share,
    ticket_period_metrics,
    ticket_zone_ranking,
    ticket_overall_summary,
    ticket_backlog_daily,
    display_span_availability,
    display_hourly_availability,
    zone_hourly_availability,
    zone_alert_counts,
    company_daily_kpis,
)

ESTIMATES = _index_by_name(
    approx_active_displays, approx_frequent_processes, approx_metric_percentiles
)

MODELS = _index_by_name(
    telemetry_anomaly_scores,
    display_load_clusters,
    outage_risk_model,
    ticket_breach_model,
    zone_availability_forecast,
)

STREAMS = _index_by_name(
    stream_trusted_readings,
    stream_hourly_stability,
    stream_online_sessions,
    stream_outages,
    stream_threshold_alerts,
    stream_silence_alarms,
    stream_latest_cards,
    stream_ticket_board,
    stream_zone_latency,
    stream_process_enrichment,
    stream_upload_ledger,
)

GROUPS = {
    "jobs": JOBS,
    "analyses": ANALYSES,
    "estimates": ESTIMATES,
    "models": MODELS,
    "streams": STREAMS,
}
QUERIES = {name: query for group in GROUPS.values() for name, query in group.items()}

"""Queries that have an SQL statement of their result, with that statement's file."""

from tamperscope.plans import archive_kpis as AK
from tamperscope.plans import archive_reports as AR
from tamperscope.plans import investigations as IN
from tamperscope.plans import kpi_history as KH
from tamperscope.plans import observability as OB
from tamperscope.plans import publishing as PB
from tamperscope.plans import releases as RE

WITH_SQL = {
    "feed_outages": OB.feed_outages,
    "poisoning_impact": RE.poisoning_impact,
    "release_trusted_data": RE.release_trusted_data,
    "attack_detectability": IN.attack_detectability,
    "detection_delay": IN.detection_delay,
    "incident_report": IN.incident_report,
    "publish_transactions": PB.publish_transactions,
    "integrity_kpis": AK.integrity_kpis,
    "window_stats": AK.window_stats_job,
    "data_volume": AK.data_volume_job,
    "zscore_max_price": AK.zscore_max_price,
    "zscore_max_quantity": AK.zscore_max_quantity,
    "outlier_counts": AK.outlier_counts,
    "anomaly_rate": AK.anomaly_rate,
    "drift_price": AK.drift_price,
    "drift_quantity": AK.drift_quantity,
    "flag_outliers": AK.flag_outliers,
    "attach_window_stats": AK.attach_window_stats,
    "alerts_per_window": AK.alerts_per_window,
    "alerts_by_kpi": AK.alerts_by_kpi,
    "running_totals": AK.running_totals,
    "tumble_windows": AK.tumble_windows,
    "user_integrity_kpis": AK.user_integrity_kpis,
    "category_integrity_kpis": AK.category_integrity_kpis,
    "repair_price": PB.repair_price,
    "repair_quantity": PB.repair_quantity,
    "gate_price": PB.gate_price,
    "gate_category": PB.gate_category,
    "gate_totals": PB.gate_totals,
    "category_reject_values": PB.category_reject_values,
    "sent_by_user": PB.sent_by_user,
    "records_sent": PB.records_sent,
    "attacks_by_type": PB.attacks_by_type,
    "attack_share": PB.attack_share,
    "latest_by_user": PB.latest_by_user,
    "assign_attacks": PB.assign_attacks,
    "inject_outliers": PB.inject_outliers,
    "inject_drift": PB.inject_drift,
    "inject_noise": PB.inject_noise,
    "inject_label_flip": PB.inject_label_flip,
    "poison_ordinal": PB.poison_ordinal,
    "publish_attacked_transactions": PB.publish_attacked_transactions,
    "attack_gate_outcomes": PB.attack_gate_outcomes,
    "attacked_integrity_kpis": PB.attacked_integrity_kpis,
    "dedup_kpi_history": KH.dedup_kpi_history,
    "current_anomaly_pct": KH.current_anomaly_pct,
    "current_volume": KH.current_volume,
    "records_processed": KH.records_processed,
    "total_alerts": KH.total_alerts,
    "zscore_series": KH.zscore_series,
    "drift_series": KH.drift_series,
    "alert_breakdown": KH.alert_breakdown,
    "anomaly_pct_series": KH.anomaly_pct_series,
    "severity_band": KH.severity_band,
    "flag_kpis": KH.flag_kpis,
    "kpi_flag_audit": KH.kpi_flag_audit,
    "check_kpi_contract": KH.check_kpi_contract,
    "alert_episodes": KH.alert_episodes,
    "lookup_kpi_history": KH.lookup_kpi_history,
    "batch_latency": OB.batch_latency,
    "replayed_batches": OB.replayed_batches,
    "stream_throughput": OB.stream_throughput,
    "feed_daily_health": OB.feed_daily_health,
    "volume_progress_audit": OB.volume_progress_audit,
    "latency_summary": OB.latency_summary,
    "latency_histogram": OB.latency_histogram,
    "trailing_mean": OB.trailing_mean,
    "send_latency_series": OB.send_latency_series,
    "window_latency_series": OB.window_latency_series,
    "sample_series": OB.sample_series,
    "counter_increase": OB.counter_increase,
    "daily_poison_share": AR.daily_poison_share,
    "late_arrival_profile": AR.late_arrival_profile,
    "lookup_archive": AR.lookup_archive,
    "recent_rows": AR.recent_rows,
    "dedup_archive_replays": AR.dedup_archive_replays,
    "detector_quality": AR.detector_quality,
    "outlier_precision_recall": AR.outlier_precision_recall,
    "calibrate_zscore_threshold": AR.calibrate_zscore_threshold,
    "user_price_series": AR.user_price_series,
    "user_quantity_series": AR.user_quantity_series,
    "window_alert_quality": AR.window_alert_quality,
    "user_alert_quality": AR.user_alert_quality,
}

"""Registry of batch and streaming jobs that can be run by name."""

from firstlight.identity import handsets, lab_units, resets
from firstlight.learning import forecast, report_labels, returns, segments, shifts
from firstlight.plans import (
    clean,
    firmware_periods,
    histories,
    new_devices,
    reconcile,
    registry,
    runs,
    unify,
)
from firstlight.quality import counting, dictionaries, dumps, unlocated, values
from firstlight.reports import (
    breakdowns,
    carriers,
    engagement,
    firmware,
    makers,
    markets,
    miscounts,
)
from firstlight.sketches import history, installs, traffic
from firstlight.streaming.activations import (
    DailyActivationTotals,
    NewDeviceAnnouncements,
)
from firstlight.streaming.detail import CleanOpenReports, LocatedReports
from firstlight.streaming.devices import CloneAlerts, LatestDeviceState
from firstlight.streaming.traffic import HourlyReportCounts, ReportSessions

# Each job takes a SparkSession and the input directory. Jobs that write their own tables take the
# directory for those tables as a third argument.
JOBS = {
    job.__name__: job
    for job in (
        unify.unify_device_reports,
        unify.dedup_geo_lookups,
        runs.clean_device_detail,
        clean.clean_by_rule_list,
        runs.new_devices_by_imei,
        runs.new_devices_by_mid,
        runs.new_device_detail,
        runs.daily_activation_run,
        runs.activation_backfill,
        runs.pair_imei_and_mid_counts,
        new_devices.new_devices_across_projects,
        new_devices.canonical_imei_pairs,
        reconcile.reconcile_daily_totals,
        reconcile.reconcile_by_project,
        histories.compact_key_histories,
        histories.purge_test_devices,
        registry.update_device_registry,
        firmware_periods.firmware_version_periods,
        dictionaries.validate_dictionaries,
        dictionaries.correct_place_names,
        dictionaries.add_city_english_name,
        dictionaries.dictionary_gap_suggestions,
        dumps.schema_drift_report,
        dumps.cast_loss_audit,
        dumps.dump_completeness,
        dumps.late_arrival_profile,
        values.cleaning_rule_audit,
        values.normalize_carrier_codes,
        values.imei_validity_by_oem,
        unlocated.quarantine_unlocated_reports,
        unlocated.locate_by_ip_block,
        unlocated.locate_by_nearest_lookup,
        counting.activation_funnel,
        counting.kept_report_ambiguity,
        counting.activations_lost_to_lookups,
        counting.stray_history_audit,
        breakdowns.activation_geography_rollup,
        breakdowns.activation_dimension_shares,
        markets.best_selling_products_by_country,
        markets.out_of_market_activations,
        carriers.dual_sim_carrier_pairs,
        carriers.carrier_gains_and_losses,
        makers.installed_base_by_oem,
        makers.weekly_oem_share,
        makers.activation_spike_days,
        engagement.active_device_windows,
        engagement.cohort_retention,
        engagement.feed_overlap,
        firmware.firmware_adoption_by_day,
        firmware.firmware_upgrade_distance,
        miscounts.cloned_imei_ranking,
        miscounts.mid_activation_causes,
        miscounts.project_reflash_flows,
        miscounts.activation_farm_bursts,
        handsets.resolve_handset_identities,
        lab_units.link_distance_to_test_devices,
        resets.link_reset_devices,
        installs.approx_active_installs,
        installs.approx_country_overlap,
        history.approx_history_screen,
        traffic.approx_frequent_imeis,
        traffic.approx_delivery_delay_quantiles,
        report_labels.predict_test_reports,
        report_labels.impute_device_type,
        returns.predict_device_return,
        forecast.forecast_oem_activations,
        segments.cluster_product_markets,
        shifts.explain_activation_shifts,
    )
}

STREAMS = {
    "new_devices": NewDeviceAnnouncements,
    "daily_activation_totals": DailyActivationTotals,
    "clean_open_reports": CleanOpenReports,
    "locate_reports": LocatedReports,
    "hourly_report_counts": HourlyReportCounts,
    "device_latest_state": LatestDeviceState,
    "report_sessions": ReportSessions,
    "clone_alerts": CloneAlerts,
}

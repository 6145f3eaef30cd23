"""Job registry, keyed by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from popstrata.plans.analytics import (
    demography,
    distribution,
    indicators,
    states,
    trends,
)
from popstrata.plans.audits import cells, extractions, register, series
from popstrata.plans.estimation import forecasts, models, sketches
from popstrata.plans.history import impact, loads, revisions
from popstrata.plans.layers import (
    bronze,
    datasets,
    exports,
    gated_datasets,
    gold,
    medallion,
    publishing,
    silver,
    star,
)
from popstrata.plans.territory import boundaries, controls, hierarchy
from popstrata.streaming import corrections, health, layers, monitors

_ORDERED_JOBS = (
    bronze.bronze_ingest,
    bronze.bronze_merge_newest_pages,
    bronze.landed_json_scan,
    silver.silver_transform,
    silver.quality_gate,
    silver.silver_quarantine,
    gold.gold_population_ranking,
    gold.gold_national_share,
    gold.gold_regional_gap,
    gold.gold_regional_preview,
    publishing.gold_from_stored_silver,
    publishing.gold_table_locations,
    medallion.medallion_full_run,
    medallion.medallion_halt_on_bad_extraction,
    medallion.medallion_restart_after_stop,
    datasets.silver_many_tables,
    datasets.gold_many_tables,
    gated_datasets.medallion_many_tables,
    star.gold_star_schema,
    exports.gold_share_sorted_export,
    exports.population_wide_export,
    extractions.response_audit,
    extractions.payload_schema_discovery,
    cells.bronze_column_profile,
    cells.value_marker_report,
    cells.leading_digit_audit,
    cells.repeated_key_report,
    series.coverage_gaps,
    series.estimate_spikes,
    series.series_breaks,
    register.territory_reference_check,
    register.territory_name_matching,
    register.territory_name_variants,
    loads.quality_gate_per_load,
    loads.silver_time_travel,
    loads.silver_rollback_to_good_load,
    loads.load_diff,
    revisions.silver_upsert_revisions,
    revisions.gold_incremental_refresh,
    revisions.revision_history,
    impact.estimates_as_known,
    impact.revision_impact,
    states.state_scorecard,
    states.top_territories_per_state,
    states.population_subtotals,
    trends.rank_movement,
    trends.yearly_growth,
    trends.series_interpolation,
    trends.size_class_transitions,
    distribution.regional_median_gap,
    distribution.population_concentration,
    distribution.inequality_decomposition,
    indicators.category_share,
    indicators.small_cell_suppression,
    indicators.per_capita_indicators,
    indicators.age_structure,
    demography.demographic_balance,
    demography.urban_population_by_state,
    hierarchy.territory_ancestry,
    hierarchy.hierarchy_population_totals,
    hierarchy.share_of_parent,
    controls.control_total_reconciliation,
    controls.apportion_control_totals,
    controls.age_band_raking,
    boundaries.boundary_change_audit,
    boundaries.comparable_areas,
    boundaries.rebase_to_current_boundaries,
    sketches.approx_territory_coverage,
    sketches.approx_population_quantiles,
    sketches.approx_most_revised_territories,
    sketches.audit_sample,
    forecasts.population_trend_forecast,
    forecasts.forecast_backtest,
    models.population_from_indicators,
    models.growth_profile_clusters,
    layers.stream_bronze_ingest,
    layers.stream_silver_quarantine,
    corrections.stream_revision_upsert,
    corrections.stream_gold_ranking,
    corrections.stream_regional_totals,
    monitors.stream_revision_windows,
    monitors.stream_revision_alerts,
    health.stream_service_health,
)

JOBS = {job.__name__: job for job in _ORDERED_JOBS}

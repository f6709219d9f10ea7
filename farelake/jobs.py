"""Registry of jobs that run on a directory of raw tables, by topic. Each is called as ``job(spark, source_dir)``."""

from __future__ import annotations

from farelake.analytics import (
    demand,
    estimates,
    network,
    revenue,
    routes,
    weather_effects,
    weather_matching,
)
from farelake.dashboard import build, datasets, panels
from farelake.incremental import backfill, hourly, reissues
from farelake.incremental import weather as weather_updates
from farelake.incremental import zones as zone_updates
from farelake.models import duration, fares, forecast, suspects, tips, zone_types
from farelake.plans import bronze, gold, refresh, silver, weather_files
from farelake.quality import deliveries, lookups, tables, trips
from farelake.quality import weather as weather_quality
from farelake.sources import landing
from farelake.streaming import metrics as metric_streams
from farelake.streaming import trips as trip_streams
from farelake.streaming import weather as weather_streams
from farelake.streaming import zones as zone_streams

TOPICS = {
    "Layers": (
        refresh.full_refresh_run,
        refresh.restart_after_stop,
        landing.land_trip_files_once,
        bronze.bronze_trips_load,
        bronze.bronze_zones_load,
        bronze.bronze_weather_load,
        weather_files.weather_files_load,
        bronze.zone_export_parse,
        silver.weather_realign,
        silver.silver_trips_build,
        gold.gold_hourly_metrics,
        gold.gold_daily_borough_metrics,
    ),
    "Dashboard": (
        build.dashboard_build,
        panels.dashboard_panels_serve,
        datasets.complete_hourly_metrics,
        datasets.hourly_moving_average,
        datasets.hour_of_day_profile,
        datasets.borough_share,
        datasets.metric_correlation_matrix,
        datasets.temperature_trend,
    ),
    "Data quality": (
        tables.quality_check_report,
        tables.freshness_check,
        tables.layer_reconciliation,
        tables.trip_column_profile,
        deliveries.month_completeness,
        deliveries.file_distribution_drift,
        deliveries.trip_feed_outages,
        lookups.lookup_fanout_check,
        lookups.zone_reference_check,
        trips.trip_quarantine,
        trips.trips_keep_one,
        trips.refund_matching,
        trips.fare_outliers,
        weather_quality.weather_coverage_gaps,
        weather_quality.weather_response_audit,
        weather_quality.weather_refetch_plan,
        weather_quality.point_temperature_bias,
    ),
    "Incremental loads": (
        backfill.monthly_backfill,
        hourly.gold_hourly_merge,
        reissues.reissued_days_replace,
        reissues.reissue_change_report,
        zone_updates.zones_upsert,
        zone_updates.zone_export_impact,
        weather_updates.weather_upsert,
        weather_updates.weather_revision_restate,
    ),
    "Streams": (
        trip_streams.stream_bronze_ingest,
        trip_streams.stream_silver_enrich,
        trip_streams.stream_trip_dedup,
        metric_streams.stream_hourly_metrics,
        metric_streams.stream_daily_borough_upsert,
        metric_streams.stream_quality_monitor,
        zone_streams.stream_sliding_zone_demand,
        zone_streams.stream_zone_busy_spells,
        weather_streams.stream_latest_weather,
    ),
    "Demand, revenue and routes": (
        demand.zone_hourly_metrics,
        demand.zone_moving_average,
        demand.borough_week_profile,
        demand.weekly_zone_growth,
        demand.trips_in_progress,
        demand.zone_net_flow,
        demand.demand_anomalies,
        demand.demand_decomposition,
        revenue.borough_flow_matrix,
        revenue.revenue_rollup,
        revenue.charge_breakdown,
        revenue.net_daily_revenue,
        routes.top_routes_per_day,
        routes.route_duration_percentiles,
        routes.congestion_profile,
        network.zone_flow_rank,
        network.zone_travel_times,
        network.zone_market_areas,
    ),
    "Weather": (
        weather_matching.local_time_weather,
        weather_matching.weather_gap_fill,
        weather_matching.nearest_point_weather,
        weather_matching.point_daily_weather,
        weather_effects.zone_weather_trends,
        weather_effects.trip_correlation_matrix,
        weather_effects.rain_demand_lift,
        weather_effects.lagged_weather_correlation,
    ),
    "Estimates": (
        estimates.approx_fare_quantiles,
        estimates.approx_distinct_routes,
        estimates.approx_heavy_routes,
        estimates.stratified_trip_sample,
    ),
    "Models": (
        fares.robust_fare_trend,
        fares.fare_regression,
        duration.trip_duration_model,
        tips.tip_likelihood_model,
        forecast.zone_demand_forecast,
        zone_types.zone_profile_clusters,
        suspects.suspect_trip_scores,
    ),
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}

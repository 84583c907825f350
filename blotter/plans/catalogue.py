"""Every report by name, for running them from the command line or a scheduler.

Each entry is a function ``report(spark, folder) -> DataFrame`` over a folder
holding ``incident_reports.parquet`` and its lookup tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import (
    areas,
    cleaning,
    comparison,
    dashboard,
    delays,
    districts,
    history,
    hours,
    level_shifts,
    missing_areas,
    models,
    places,
    primitives,
    quality,
    refresh,
    regions,
    series,
    significance,
    sql_script,
    storage,
    trends,
)
from blotter.streaming import alerts, hourly, totals

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    "clean_incidents": cleaning.clean_incidents_report,
    "most_frequent_value": cleaning.most_frequent_value,
    "split_datetime": cleaning.split_datetime_report,
    "split_time_parts": cleaning.split_time_parts,
    "hour_24": cleaning.hour_24_report,
    "rename_spaces": cleaning.rename_spaces_report,
    "sanitize_column_names": cleaning.sanitize_column_names_report,
    "drop_null_rows": cleaning.drop_null_rows_report,
    "scan_csv_strings": cleaning.scan_csv_strings,
    "incidents_by_hour": hours.incidents_by_hour,
    "peak_hours": hours.peak_hours,
    "hourly_counts_by_type": hours.hourly_counts_by_type,
    "peak_hour_per_district": hours.peak_hour_per_district,
    "arrest_rate_by_hour": hours.arrest_rate_by_hour,
    "area_arrest_rates": areas.area_arrest_rates,
    "top_areas_by_arrest_rate": areas.top_areas_by_arrest_rate,
    "top_areas_by_volume": areas.top_areas_by_volume,
    "bottom_areas_by_volume": areas.bottom_areas_by_volume,
    "area_incident_rate_per_capita": areas.area_incident_rate_per_capita,
    "index_offence_counts_by_area": areas.index_offence_counts_by_area,
    "yearly_area_trend": areas.yearly_area_trend,
    "type_by_district": districts.type_by_district,
    "top_types_per_district": districts.top_types_per_district,
    "district_type_share": districts.district_type_share,
    "arrest_rate_by_district": districts.arrest_rate_by_district,
    "arrest_rate_by_type": districts.arrest_rate_by_type,
    "domestic_share_by_district": districts.domestic_share_by_district,
    "hotspots": places.hotspots,
    "top_hotspots": places.top_hotspots,
    "top_hotspots_per_type": places.top_hotspots_per_type,
    "location_description_counts": places.location_description_counts,
    "grid_cell_hotspots": places.grid_cell_hotspots,
    "approx_distinct_locations_by_district": places.approx_distinct_locations_by_district,
    "approx_heavy_hitter_locations": places.approx_heavy_hitter_locations,
    "hotspot_regions": regions.hotspot_regions,
    "near_repeat_burglaries": regions.near_repeat_burglaries,
    "location_clusters": models.location_clusters,
    "arrest_prediction": models.arrest_prediction,
    "monthly_counts_by_type": trends.monthly_counts_by_type,
    "daily_counts_7day_average": trends.daily_counts_7day_average,
    "daily_volume_forecast": trends.daily_volume_forecast,
    "validate_incidents": quality.validate_incidents,
    "missing_value_profile": quality.missing_value_profile,
    "case_number_collisions": quality.case_number_collisions,
    "beat_district_mismatch": quality.beat_district_mismatch,
    "dedupe_incidents": quality.dedupe_incidents,
    "current_incidents": quality.current_incidents,
    "daily_refresh": refresh.daily_refresh,
    "incident_history": history.incident_history,
    "period_comparison": comparison.period_comparison,
    "reporting_delay_by_type": delays.reporting_delay_by_type,
    "recent_days_completeness": delays.recent_days_completeness,
    "significant_hotspots": significance.significant_hotspots,
    "areas_from_coordinates": missing_areas.areas_from_coordinates,
    "crime_series": series.crime_series,
    "near_repeat_pattern": series.near_repeat_pattern,
    "district_level_shifts": level_shifts.district_level_shifts,
    "dashboard_summary": dashboard.dashboard_summary,
    "live_district_totals": totals.live_district_totals,
    "partitioned_incident_store": storage.partitioned_incident_store,
    "sql_filtered_data": sql_script.sql_filtered_data,
    "sql_date_time": sql_script.sql_date_time,
    "sql_filled_location": sql_script.sql_filled_location,
    "sql_hourly_data": sql_script.sql_hourly_data,
    "sql_crime_by_hour": sql_script.sql_crime_by_hour,
    "sql_hotspots_top20": sql_script.sql_hotspots_top20,
    "sql_type_by_district": sql_script.sql_type_by_district,
    "sql_script_run": sql_script.sql_script_run,
    "stream_incidents_by_hour": hourly.stream_incidents_by_hour,
    "stream_robbery_alerts": alerts.stream_robbery_alerts,
    "scan_csv_inferred": primitives.scan_csv_inferred,
    "sink_csv": primitives.sink_csv,
    "create_table_as": primitives.create_table_as_report,
    "select_columns": primitives.select_columns,
    "drop_columns": primitives.drop_columns_report,
    "derive_column": primitives.derive_column,
    "filter_not_null": primitives.filter_not_null,
    "filter_in": primitives.filter_in,
    "filter_not_nan": primitives.filter_not_nan,
    "scalar_subquery": primitives.scalar_subquery,
    "count_by": primitives.count_by_report,
    "conditional_count": primitives.conditional_count,
    "sort_desc": primitives.sort_desc,
    "sort_multi_key": primitives.sort_multi_key,
    "limit_rows": primitives.limit_rows,
    "top_k": primitives.top_k_report,
    "split_token": primitives.split_token,
    "cast_to_int": primitives.cast_to_int,
    "case_when": primitives.case_when,
    "replace_nan": primitives.replace_nan,
    "coalesce_null": primitives.coalesce_null,
    "sanitize_values": primitives.sanitize_values_report,
    "percent": primitives.percent_report,
    "impute_mode": primitives.impute_mode_report,
}

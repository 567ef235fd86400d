"""Registry of the jobs exposed by the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.models import classifiers, forecast, income, styles
from blotter.plans import sql_views
from blotter.plans.cases import audit, durations, feed, progress
from blotter.plans.closure import rule_impact, top_areas, trends
from blotter.plans.income import per_person, zones
from blotter.plans.methods import combinations, dictionary, weapons
from blotter.plans.places import addresses, burglaries, density, emerging, hotspots
from blotter.plans.quality import locations, profile, repeats
from blotter.plans.stations import distance, siting
from blotter.plans.timing import patterns, register
from blotter.plans.victims import age_bands, release
from blotter.streaming import cases, incidents, stalls
from blotter.tables import (
    case_statuses,
    cleaning,
    closure_summary,
    conversion,
    current_reports,
    deliveries,
    export,
    full_run,
    incident_mart,
    retention,
    sketches,
    zone_master,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        case_statuses.apply_status_updates,
        cleaning.typed_incidents,
        cleaning.validate_incidents,
        closure_summary.refresh_closure_summary,
        conversion.ingest_to_parquet,
        current_reports.merge_extracts,
        deliveries.load_incident_csv,
        deliveries.csv_header_drift,
        deliveries.salvage_csv_files,
        export.export_incidents_csv,
        full_run.run_all_reports,
        sketches.approx_distinct_reports,
        incident_mart.build_incident_mart,
        zone_master.build_zone_master,
        retention.purge_juvenile_cases,
        age_bands.victim_age_bands,
        age_bands.victim_age_bands_expr,
        age_bands.victim_age_bands_udf,
        age_bands.assault_age_bands_by_area,
        release.public_victim_counts,
        top_areas.closure_top_areas,
        top_areas.closure_top_areas_rounded,
        top_areas.closure_top_areas_sql,
        trends.closure_rate_ranking,
        trends.area_closure_history,
        trends.closure_rollup,
        trends.closure_year_over_year,
        trends.adjusted_closure_rates,
        rule_impact.closure_rule_impact,
        per_person.income_per_person,
        per_person.income_per_person_parquet,
        per_person.income_per_person_cents,
        per_person.top_income_lines,
        per_person.zip_coverage,
        zones.community_income,
        zones.zip_incident_rates,
        zones.income_decile_incidents,
        distance.weapon_incident_distance,
        distance.own_station_distance,
        distance.areas_without_station,
        distance.closure_by_station_distance,
        distance.approx_distance_quantiles,
        siting.nearest_station_catchment,
        siting.relocate_stations,
        siting.best_station_site,
        siting.station_outage_impact,
        combinations.code_pair_lift,
        combinations.frequent_code_sets,
        combinations.similar_method_reports,
        dictionary.decode_incident_codes,
        dictionary.search_incidents,
        dictionary.code_usage,
        dictionary.top_codes_per_area,
        weapons.weapon_incidents,
        weapons.weapon_closure_by_age_band,
        addresses.repeat_address_episodes,
        addresses.frequent_addresses,
        burglaries.near_repeat_burglaries,
        burglaries.burglary_series,
        emerging.emerging_hotspots,
        hotspots.grid_hotspots,
        hotspots.hotspot_regions,
        density.incident_density_map,
        patterns.weekday_hour_profile,
        patterns.daily_incident_spikes,
        patterns.reporting_delay,
        register.incident_register,
        audit.audit_sample,
        durations.time_to_closure,
        durations.closure_survival,
        progress.status_history,
        progress.open_case_backlog,
        progress.status_transitions,
        feed.feed_lateness,
        feed.status_disagreements,
        locations.recover_missing_points,
        locations.misfiled_areas,
        profile.offence_counts,
        profile.profile_incident_columns,
        repeats.reconcile_extracts,
        repeats.double_filed_reports,
        sql_views.adhoc_sql,
        classifiers.predict_case_closure,
        classifiers.suggest_offence,
        forecast.forecast_area_incidents,
        income.estimate_missing_income,
        styles.method_profiles,
        cases.stream_case_status,
        cases.stream_quick_closures,
        stalls.stream_stalled_cases,
        incidents.stream_ingest_incidents,
        incidents.stream_victim_age_bands,
        incidents.stream_closure_top_areas,
        incidents.stream_weapon_alerts,
        incidents.stream_area_windows,
    )
}

"""The jobs that can be run by name. Each takes a session and a source, and returns a frame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from tillstar.plans.analytics import assortment, estimates, identity, trends
from tillstar.plans.learning import (
    demand,
    forecast,
    pet_types,
    recommendations,
    segments,
)
from tillstar.plans.loads import (
    chains,
    dimensions,
    exports,
    history,
    publishing,
    rollback,
    staging,
    star,
)
from tillstar.plans.quality import reconciliation, repairs, staging_checks, star_audits
from tillstar.plans.reports import (
    agents,
    buyers,
    items,
    monthly_upsert,
    outlets,
    periods,
    refresh,
    vendors,
)
from tillstar.streaming import (
    aggregates,
    counters,
    receiving,
    records,
    recovery,
    redrive,
)
from tillstar.streaming import dimensions as stream_dimensions
from tillstar.streaming import star as stream_star

JOBS_BY_TOPIC = {
    "Loads": (
        staging.csv_file_report,
        staging.csv_staging_load,
        star.star_batch_load,
        star.snowflake_strict_load,
        star.star_incremental_load,
        rollback.delivery_rollback,
        history.item_version_history,
        dimensions.dim_vendor_build,
        dimensions.dim_outlet_build,
        dimensions.dim_buyer_build,
        dimensions.dim_agent_build,
        dimensions.dim_item_build,
        dimensions.dim_calendar_build,
        dimensions.dim_vendor_merge,
        dimensions.dim_item_merge,
        dimensions.dim_buyer_merge,
        dimensions.fact_key_lookup,
        publishing.csv_message_publish,
        chains.csv_to_marts_run,
        chains.csv_to_stream_star_run,
        exports.sales_wide_export,
        exports.star_csv_export,
        exports.database_fact_transfer,
    ),
    "Reports": (
        refresh.report_marts_refresh,
        items.top_ten_items_report,
        items.revenue_by_item_group,
        items.item_quality_analysis,
        items.highest_rated_items,
        items.lowest_rated_items,
        items.most_reviewed_items,
        items.rating_sales_correlation,
        items.category_rating_summary,
        items.top_five_item_names,
        buyers.top_ten_buyers_report,
        buyers.buyers_by_country_report,
        buyers.buyer_average_check,
        periods.monthly_sales_analysis,
        periods.yearly_sales_analysis,
        periods.monthly_sales_count,
        periods.period_revenue_comparison,
        outlets.top_five_outlets_report,
        outlets.outlets_by_city_report,
        outlets.outlet_average_check,
        outlets.sales_rollup_by_place,
        vendors.top_five_vendors_report,
        vendors.vendors_by_country_report,
        vendors.vendor_average_item_price,
        agents.agent_sales_report,
        monthly_upsert.monthly_mart_upsert,
    ),
    "Data quality": (
        staging_checks.staging_field_violations,
        staging_checks.staging_column_profile,
        staging_checks.staging_repeated_records,
        staging_checks.staging_attribute_conflicts,
        staging_checks.stored_item_drift,
        star_audits.star_row_counts,
        star_audits.star_foreign_key_audit,
        star_audits.star_unique_key_audit,
        reconciliation.staging_load_reconciliation,
        reconciliation.mart_revenue_reconciliation,
        reconciliation.batch_stream_parity,
        repairs.outlet_duplicate_repair,
        repairs.vendor_duplicate_repair,
        repairs.fact_replay_repair,
        repairs.star_compaction,
    ),
    "Streams": (
        stream_star.stream_star_load,
        stream_star.stream_stored_star_append,
        recovery.stream_star_restart,
        redrive.quarantine_redrive,
        receiving.topic_publish_resume,
        records.stream_clean_records,
        records.stream_message_outcomes,
        records.stream_resend_dedup,
        stream_dimensions.stream_dim_vendor,
        stream_dimensions.stream_dim_item,
        stream_dimensions.stream_dim_buyer,
        counters.stream_progress_counters,
        aggregates.stream_monthly_sales,
        aggregates.stream_top_five_item_names,
        aggregates.stream_frequent_items,
    ),
    "Analyses": (
        assortment.top_items_per_market,
        assortment.item_abc_classes,
        assortment.items_bought_together,
        trends.buyer_cohort_retention,
        trends.outlet_rolling_revenue,
        estimates.approx_active_buyers,
        estimates.approx_check_quantiles,
        identity.buyer_identity_groups,
        identity.vendor_name_groups,
    ),
    "Models": (
        segments.buyer_segments,
        demand.item_demand_regression,
        forecast.category_revenue_forecast,
        pet_types.buyer_pet_type_prediction,
        recommendations.item_recommendations,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}

# The long-running jobs, by what they keep current.
STREAM_JOBS = {
    "star": stream_star.keep_star,
    "clean_records": records.keep_clean_records,
    "outcomes": records.keep_outcomes,
    "unique_messages": records.keep_unique_messages,
    "vendors": stream_dimensions.keep_vendors,
    "items": stream_dimensions.keep_items,
    "buyers": stream_dimensions.keep_buyers,
    "progress": counters.keep_progress,
    "monthly_sales": aggregates.keep_monthly_sales,
    "top_item_names": aggregates.keep_top_item_names,
    "item_summary": aggregates.keep_item_summary,
}


def get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]

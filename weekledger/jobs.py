"""Registry of all jobs. Each takes a SparkSession and a source, and returns a DataFrame."""

from weekledger.plans.customers import (
    daily_series,
    families,
    ranking,
    retention,
    weekly_series,
)
from weekledger.plans.estimates import sampling, sketches
from weekledger.plans.growth import drilldown, explanations, pace, seasonality
from weekledger.plans.ingest import backup, extract
from weekledger.plans.maintenance import facts, segments, totals
from weekledger.plans.models import amounts, churn, forecast, outlook, segmentation
from weekledger.plans.quality import audit, lateness, reconciliation
from weekledger.plans.reports import backfill, business, overview, requests, sections
from weekledger.streaming import budgets, matching, monitor, provisional, weekly

JOBS = (
    business.weekly_business_report,
    business.all_segments_report,
    business.customer_weekly_report,
    backfill.daily_report_backfill,
    requests.requested_reports,
    overview.fact_dim_join,
    overview.week_of_year,
    sections.segment_ytd_filter,
    sections.weekly_revenue_margin,
    sections.week_zero_padding,
    sections.daily_avg_revenue,
    sections.period_over_period,
    sections.year_over_year_growth,
    sections.yoy_gross_growth,
    sections.yoy_net_growth,
    sections.yoy_net_growth_pct,
    sections.this_year_block,
    sections.last_year_block,
    extract.database_extract,
    backup.dump_load_facts,
    backup.dump_load_customers,
    backup.report_from_sql_dump,
    facts.fact_validate_publish,
    facts.fact_latest_load,
    facts.fact_corrections_merge,
    totals.weekly_totals_incremental,
    totals.report_from_weekly_totals,
    segments.customer_dimension_upsert,
    segments.segment_history,
    segments.point_in_time_segment_revenue,
    audit.input_quality_audit,
    audit.gross_formula_comparison,
    lateness.report_restatement,
    lateness.load_completeness,
    lateness.campaign_missing_days,
    reconciliation.feed_reconciliation,
    pace.ytd_running_comparison,
    pace.like_for_like_growth,
    drilldown.revenue_rollup,
    drilldown.weekly_margin_percentiles,
    explanations.revenue_bridge,
    explanations.margin_mix_rate,
    explanations.weekly_top_decliners,
    explanations.decline_drivers,
    seasonality.seasonal_week_index,
    ranking.revenue_concentration,
    retention.cohort_retention,
    retention.customer_activity_spells,
    weekly_series.customer_calendar_growth,
    weekly_series.customer_smoothed_revenue,
    weekly_series.customer_trend_break,
    daily_series.customer_trailing_revenue,
    daily_series.customer_revenue_outliers,
    families.account_group_revenue,
    families.campaign_renewal_chains,
    sketches.approx_active_customers,
    sketches.approx_revenue_quantiles,
    sampling.sampled_weekly_revenue,
    sampling.yoy_growth_interval,
    forecast.weekly_revenue_forecast,
    churn.customer_churn_scores,
    segmentation.segment_prediction,
    segmentation.customer_behaviour_clusters,
    amounts.missing_cost_imputation,
    amounts.fact_anomaly_scores,
    outlook.year_end_outlook,
    weekly.stream_weekly_report,
    weekly.stream_corrected_weekly_totals,
    provisional.stream_feed_to_facts,
    monitor.stream_load_monitor,
    budgets.stream_budget_alerts,
    matching.stream_correction_match,
)

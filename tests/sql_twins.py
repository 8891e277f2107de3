"""Map each query that is fully expressible in SQL to its DuckDB equivalent."""

from ochava.cleaning import duckdb_sql as cleaning_sql
from ochava.cleaning import queries as cleaning
from ochava.exploration import duckdb_sql as exploration_sql
from ochava.exploration import queries as exploration
from ochava.history import duckdb_sql as history_sql
from ochava.history import queries as history
from ochava.market import duckdb_sql as market_sql
from ochava.market import queries as market
from ochava.matching import duckdb_sql as matching_sql
from ochava.matching import queries as matching
from ochava.plans import duckdb_sql as plans_sql
from ochava.plans import queries as plans
from ochava.quality import duckdb_sql as quality_sql
from ochava.quality import queries as quality
from ochava.streaming import duckdb_sql as streaming_sql
from ochava.streaming import queries as streaming

SQL_EQUIVALENTS = {
    plans.silver_prepare_listings: plans_sql.PREPARED_LISTINGS_SQL,
    plans.silver_standardize_attributes: plans_sql.STANDARD_ATTRIBUTES_SQL,
    plans.silver_classify_zones: plans_sql.ZONE_LABELS_SQL,
    plans.silver_outlier_bounds: plans_sql.OUTLIER_BOUNDS_SQL,
    plans.gold_dim_zona: plans_sql.ZONE_DIMENSION_SQL,
    plans.gold_dim_tiempo: plans_sql.CALENDAR_DIMENSION_SQL,
    plans.gold_dim_tipo_operacion: plans_sql.OPERATION_DIMENSION_SQL,
    plans.gold_dim_caracteristicas: plans_sql.FEATURE_DIMENSION_SQL,
    plans.gold_load_star: plans_sql.FACT_SQL,
    plans.gold_incremental_load: plans_sql.MERGED_FACT_SQL,
    plans.view_listings_analytics: plans_sql.LISTINGS_VIEW_SQL,
    plans.view_market_by_zone: plans_sql.MARKET_BY_ZONE_SQL,
    plans.view_gross_yield: plans_sql.GROSS_YIELD_SQL,
    plans.crawl_market_preview: plans_sql.CRAWL_MARKET_SQL,
    plans.dashboard_kpi_slices: plans_sql.KPI_SLICES_SQL,
    plans.dashboard_filtered_kpis: plans_sql.SELECTED_KPIS_SQL,
    plans.warehouse_setup_inventory: plans_sql.LAYER_INVENTORY_SQL,
    exploration.eda_clean_listings: exploration_sql.EXPLORED_LISTINGS_SQL,
    exploration.eda_stage_counts: exploration_sql.STAGE_COUNTS_SQL,
    exploration.eda_price_bounds: exploration_sql.PRICE_BOUNDS_SQL,
    exploration.eda_null_profile: exploration_sql.NULL_PROFILE_SQL,
    exploration.eda_schema_profile: exploration_sql.SCHEMA_PROFILE_SQL,
    exploration.eda_category_distribution: exploration_sql.CATEGORY_DISTRIBUTION_SQL,
    exploration.eda_rooms_distribution: exploration_sql.ROOMS_DISTRIBUTION_SQL,
    exploration.eda_frequent_zones: exploration_sql.FREQUENT_ZONES_SQL,
    exploration.eda_price_summary: exploration_sql.PRICE_SUMMARY_SQL,
    exploration.eda_area_summary: exploration_sql.AREA_SUMMARY_SQL,
    exploration.eda_duplicate_summary: exploration_sql.DUPLICATE_SUMMARY_SQL,
    exploration.eda_top_duplicates: exploration_sql.TOP_DUPLICATES_SQL,
    quality.landing_file_audit: quality_sql.FILE_AUDIT_SQL,
    quality.silver_reject_quarantine: quality_sql.REJECTED_ROWS_SQL,
    quality.unmapped_values_report: quality_sql.UNMAPPED_VALUES_SQL,
    quality.zone_rule_coverage: quality_sql.RULE_COVERAGE_SQL,
    quality.delivery_quality_trend: quality_sql.DELIVERY_QUALITY_SQL,
    quality.delivery_price_drift: quality_sql.PRICE_DRIFT_SQL,
    quality.layer_row_counts: quality_sql.LAYER_COUNTS_SQL,
    quality.star_integrity_audit: quality_sql.STAR_INTEGRITY_SQL,
    quality.silver_refresh_diff: quality_sql.REFRESH_DIFF_SQL,
    cleaning.prices_at_daily_rate: cleaning_sql.DAILY_RATE_PRICES_SQL,
    cleaning.trim_prices_by_zone: cleaning_sql.ZONE_TRIMMED_PRICES_SQL,
    cleaning.iterative_price_clipping: cleaning_sql.CLIPPED_PRICES_SQL,
    cleaning.impute_missing_attributes: cleaning_sql.IMPUTED_ATTRIBUTES_SQL,
    history.listing_price_history: history_sql.PRICE_HISTORY_SQL,
    history.listing_market_spells: history_sql.MARKET_SPELLS_SQL,
    history.time_on_market_curve: history_sql.TIME_ON_MARKET_SQL,
    history.active_supply_by_day: history_sql.ACTIVE_SUPPLY_SQL,
    matching.cross_listing_duplicates: matching_sql.CROSS_LISTINGS_SQL,
    matching.near_duplicate_listings: matching_sql.NEAR_DUPLICATES_SQL,
    matching.property_clusters: matching_sql.AD_CLUSTERS_SQL,
    matching.repost_share_by_district: matching_sql.REPOST_SHARE_SQL,
    market.market_geo_rollup: market_sql.GEO_ROLLUP_SQL,
    market.market_price_histogram: market_sql.PRICE_HISTOGRAM_SQL,
    market.market_district_ranking: market_sql.DISTRICT_RANKING_SQL,
    market.market_monthly_trend: market_sql.MONTHLY_TREND_SQL,
    market.market_rolling_price: market_sql.ROLLING_PRICE_SQL,
    market.market_yield_by_rooms: market_sql.YIELD_BY_ROOMS_SQL,
    market.market_fee_burden: market_sql.FEE_BURDEN_SQL,
    market.market_feature_premium: market_sql.FEATURE_PREMIUM_SQL,
    market.underpriced_listings: market_sql.UNDERPRICED_LISTINGS_SQL,
    market.comparable_valuation: market_sql.COMPARABLE_VALUES_SQL,
    market.mix_adjusted_price_index: market_sql.MIX_ADJUSTED_INDEX_SQL,
    streaming.stream_latest_listings: streaming_sql.LATEST_LISTINGS_SQL,
    streaming.stream_price_changes: streaming_sql.PRICE_CHANGES_SQL,
    streaming.stream_listing_lifecycle: streaming_sql.LIFECYCLE_EVENTS_SQL,
    streaming.stream_weekly_market: streaming_sql.WEEKLY_MARKET_SQL,
    streaming.stream_outlier_alerts: streaming_sql.OUTLIER_ALERTS_SQL,
}

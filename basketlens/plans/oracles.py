"""SQL statements of what each query returns (DuckDB dialect, views named
after the tables), for checking the Spark jobs against an independent engine.
Each statement lives beside the operator it describes; the streaming jobs
must end with the same rows as their batch counterparts."""

from basketlens.operators import cleaning, clv, features, forecast, marts, ml, quality, recommend, restatements, rfm
from basketlens.plans import ingest
from basketlens.streaming import monitors

ORACLES: dict[str, str] = {
    "order_stats": features.ORDER_STATS_SQL,
    "review_stats": features.REVIEW_STATS_SQL,
    "product_diversity": features.PRODUCT_DIVERSITY_SQL,
    "customer_features": features.CUSTOMER_FEATURES_SQL,
    "robust_score": rfm.ROBUST_SCORE_SQL,
    "rfm_scores": rfm.RFM_SCORES_SQL,
    "rfm_segments": rfm.RFM_SEGMENTS_SQL,
    "rfm_summary": rfm.RFM_SUMMARY_SQL,
    "rfm_transitions": rfm.RFM_TRANSITIONS_SQL,
    "segment_recommendations": recommend.SEGMENT_RECOMMENDATIONS_SQL,
    "also_bought_products": recommend.ALSO_BOUGHT_PRODUCTS_SQL,
    "top_segment": rfm.TOP_SEGMENT_SQL,
    "model_features": ml.MODEL_FEATURES_SQL,
    "churn_labels": ml.CHURN_LABELS_SQL,
    "predict_clv": clv.PREDICT_CLV_SQL,
    "clv_backtest": forecast.CLV_BACKTEST_SQL,
    "clv_summary": clv.CLV_SUMMARY_SQL,
    "customer_base": clv.CUSTOMER_BASE_SQL,
    "column_completeness": quality.COLUMN_COMPLETENESS_SQL,
    "column_ranges": quality.COLUMN_RANGES_SQL,
    "value_distribution": quality.VALUE_DISTRIBUTION_SQL,
    "orphan_rows": quality.ORPHAN_ROWS_SQL,
    "sales_before_launch": quality.SALES_BEFORE_LAUNCH_SQL,
    "purchases_before_registration": quality.PURCHASES_BEFORE_REGISTRATION_SQL,
    "purchases_before_registration_compat": quality.PURCHASES_BEFORE_REGISTRATION_COMPAT_SQL,
    "amount_mismatches": quality.AMOUNT_MISMATCHES_SQL,
    "verified_review_audit": quality.VERIFIED_REVIEW_AUDIT_SQL,
    "row_rule_violations": quality.ROW_RULE_VIOLATIONS_SQL,
    "quality_assessment": quality.QUALITY_ASSESSMENT_SQL,
    "dataset_profile": quality.DATASET_PROFILE_SQL,
    "repair_order_dates": cleaning.REPAIR_ORDER_DATES_SQL,
    "repair_registration_dates": cleaning.REPAIR_REGISTRATION_DATES_SQL,
    "recompute_totals": cleaning.RECOMPUTE_TOTALS_SQL,
    "fix_negative_amounts": cleaning.FIX_NEGATIVE_AMOUNTS_SQL,
    "clamp_ratings": cleaning.CLAMP_RATINGS_SQL,
    "drop_null_keys": cleaning.DROP_NULL_KEYS_SQL,
    "validate_repairs": cleaning.VALIDATE_REPAIRS_SQL,
    "readiness_checks": cleaning.READINESS_CHECKS_SQL,
    "dataset_stats": cleaning.DATASET_STATS_SQL,
    "backup_snapshot": cleaning.BACKUP_SNAPSHOT_SQL,
    "purchase_dedup": cleaning.PURCHASE_DEDUP_SQL,
    "consistency_cleaning": cleaning.CONSISTENCY_CLEANING_SQL,
    "minimal_cleaning": cleaning.MINIMAL_CLEANING_SQL,
    "ingest_purchase_feed": cleaning.INGEST_PURCHASE_FEED_SQL,
    "purchase_feed_upsert": cleaning.PURCHASE_FEED_UPSERT_SQL,
    "revenue_restatements": restatements.REVENUE_RESTATEMENTS_SQL,
    "load_verification": ingest.LOAD_VERIFICATION_SQL,
    "sales_mart": marts.SALES_MART_SQL,
    "sales_mart_compat": marts.SALES_MART_COMPAT_SQL,
    "product_performance": marts.PRODUCT_PERFORMANCE_SQL,
    "product_performance_compat": marts.PRODUCT_PERFORMANCE_COMPAT_SQL,
    "monthly_trends": marts.MONTHLY_TRENDS_SQL,
    "customer_overview": marts.CUSTOMER_OVERVIEW_SQL,
    "customer_overview_compat": marts.CUSTOMER_OVERVIEW_COMPAT_SQL,
    "category_overview": marts.CATEGORY_OVERVIEW_SQL,
    "category_overview_compat": marts.CATEGORY_OVERVIEW_COMPAT_SQL,
    "review_overview": marts.REVIEW_OVERVIEW_SQL,
    "top_categories": marts.TOP_CATEGORIES_SQL,
    "top_categories_compat": marts.TOP_CATEGORIES_COMPAT_SQL,
    "cohort_retention": marts.COHORT_RETENTION_SQL,
    "payment_method_mix": marts.PAYMENT_METHOD_MIX_SQL,
}

# The streams end with the rows of these statements over the whole input.
STREAM_ORACLES: dict[str, str] = {
    "streaming_order_stats": features.ORDER_STATS_SQL,
    "streaming_feed_upsert": cleaning.PURCHASE_FEED_UPSERT_SQL,
    "streaming_monthly_revenue": monitors.MONTHLY_REVENUE_SQL,
    "streaming_quality_counts": monitors.QUALITY_COUNTS_SQL,
}

ORACLES.update(STREAM_ORACLES)

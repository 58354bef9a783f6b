"""Customer lifetime value, high-risk customers and the business summary.

Model outputs (clusters, churn probabilities) are passed in as DataFrames
keyed by ``customer_id`` and joined, so every stage sees the same scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.expr import clv_tier, half_up_sql, is_completed, mean_of, round_half_up, share_pct
from basketlens.functions.quantiles import exact_percentiles

MONEY_SUM = "decimal(22,2)"


def lifetime_months(recency="days_since_last_order", p=None, churn_cut: float = 0.7) -> F.Column:
    """Planning horizon: likely churners get 6 months; otherwise 24 months
    for customers seen in the last 90 days, then 12 (and 6 after 180 days
    when no churn score is given)."""
    r = F.col(recency)
    if p is None:
        return F.when(r < 90, 24).when(r < 180, 12).otherwise(6)
    return F.when(F.col(p) > churn_cut, 6).when(r < 90, 24).otherwise(12)


def predict_clv(active: DataFrame, churn: DataFrame | None = None,
                min_monthly_orders: float = 0.1, legacy_any_high_risk: bool | None = None) -> DataFrame:
    """Lifetime value = revenue so far + mean order value x monthly orders x
    horizon.  ``churn`` (customer_id, churn_probability) switches the horizon
    rule to the churn-aware one; customers without a score get p = 0.

    ``legacy_any_high_risk`` reproduces the earlier figures, where the scores
    never reached this step: every probability was 0, so the churn-aware
    rule (24 or 12 months) applied when any high-risk customer existed and
    the 24/12/6 rule otherwise."""
    base = active.select("customer_id", "total_revenue", "avg_order_value",
                         "purchase_frequency", "days_since_last_order")
    if legacy_any_high_risk is not None:
        base = base.withColumn("churn_probability", F.lit(0.0))
        months = lifetime_months(p="churn_probability") if legacy_any_high_risk else lifetime_months()
    elif churn is not None:
        base = (base.join(churn.select("customer_id", "churn_probability"), "customer_id", "left")
                .withColumn("churn_probability", F.coalesce("churn_probability", F.lit(0.0))))
        months = lifetime_months(p="churn_probability")
    else:
        months = lifetime_months()
    monthly = F.greatest(F.col("purchase_frequency"), F.lit(min_monthly_orders))
    out = base.select(
        "customer_id",
        F.col("total_revenue").cast(MONEY_SUM).alias("historical_clv"),
        monthly.alias("predicted_monthly_orders"),
        months.cast("int").alias("lifetime_months"),
        "avg_order_value",
    )
    raw = F.col("avg_order_value") * F.col("predicted_monthly_orders") * F.col("lifetime_months")
    out = out.withColumn("predicted_raw", raw)
    return out.select(
        "customer_id", "historical_clv", "predicted_monthly_orders", "lifetime_months",
        round_half_up("predicted_raw").alias("predicted_clv"),
        round_half_up(F.col("historical_clv").cast("double") + F.col("predicted_raw"))
        .alias("total_clv"),
    ).withColumn("clv_segment", clv_tier("total_clv"))


def clv_summary(clv: DataFrame) -> DataFrame:
    per = clv.groupBy("clv_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("total_clv").alias("avg_clv"),
        F.sum(F.col("total_clv").cast("decimal(38,2)")).alias("total_clv"),
        mean_of("historical_clv").alias("avg_historical"),
        F.avg("predicted_clv").alias("avg_predicted"),
    )
    everything = Window.partitionBy()
    return per.select(
        "clv_segment", "customer_count",
        round_half_up("avg_clv").alias("avg_clv"),
        round_half_up("total_clv").alias("total_clv"),
        round_half_up("avg_historical").alias("avg_historical"),
        round_half_up("avg_predicted").alias("avg_predicted"),
        round_half_up(share_pct("total_clv", F.sum("total_clv").over(everything)))
        .alias("value_percentage"),
    )


def customer_base(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Total customers, customers with a completed sale, activation rate."""
    buyers = (purchases.where(is_completed() & F.col("customer_id").isNotNull())
              .select("customer_id").distinct())
    active = customers.select("customer_id").join(buyers, "customer_id", "left_semi")
    total = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    act = active.agg(F.count(F.lit(1)).alias("active_customers"))
    rate = F.format_string("%.1f%%", round_half_up(
        share_pct("active_customers", "total_customers"), 1))
    return total.crossJoin(act).select(
        "total_customers", "active_customers",
        F.when(F.col("total_customers") > 0, rate).alias("activation_rate"))


def revenue_outlook(clv: DataFrame) -> DataFrame:
    agg = clv.agg(F.sum("historical_clv").alias("h"),
                  F.sum(F.col("predicted_clv").cast("decimal(38,2)")).alias("p"))
    return agg.select(
        round_half_up("h").alias("historical_revenue"),
        round_half_up("p").alias("predicted_revenue"),
        round_half_up(F.col("h") + F.col("p")).alias("total_opportunity"))


def high_risk_customers(active: DataFrame, churn: DataFrame, p_quantile: float = 0.9,
                        p_cap: float = 0.7, revenue_quantile: float = 0.7) -> DataFrame:
    """Customers whose churn probability is above min(cap, its percentile)
    and whose revenue is above the revenue percentile, both strict."""
    scored = (active.select("customer_id", "total_revenue")
              .join(churn.select("customer_id", "churn_probability"), "customer_id"))
    p_q, = exact_percentiles(scored, "churn_probability", [p_quantile])
    r_q, = exact_percentiles(scored, "total_revenue", [revenue_quantile])
    if p_q is None or r_q is None:
        return scored.limit(0).select("customer_id", "churn_probability",
                                      F.col("total_revenue").cast(MONEY_SUM))
    p_cut = min(p_cap, p_q)
    return (scored.where((F.col("churn_probability") > F.lit(p_cut))
                         & (F.col("total_revenue").cast("double") > F.lit(r_q)))
            .select("customer_id", "churn_probability",
                    F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue")))


def retention_opportunity(high_risk: DataFrame) -> DataFrame:
    """Count and revenue of high-risk customers; no row when there are none."""
    return (high_risk.agg(F.count(F.lit(1)).alias("at_risk_customers"),
                          F.sum("total_revenue").cast(MONEY_SUM).alias("retention_value"))
            .where(F.col("at_risk_customers") > 0))


def business_insights(base: DataFrame, outlook: DataFrame, retention: DataFrame,
                      top: DataFrame) -> DataFrame:
    """One flat row joining the four one-row summaries."""
    ret = (retention.select("at_risk_customers", "retention_value")
           .unionByName(base.sparkSession.createDataFrame(
               [(None, None)], "at_risk_customers bigint, retention_value decimal(22,2)"))
           .agg(F.max("at_risk_customers").alias("at_risk_customers"),
                F.max("retention_value").alias("retention_value")))
    t = top.select(F.col("name").alias("top_segment_name"),
                   F.col("revenue").cast(MONEY_SUM).alias("top_segment_revenue"),
                   F.col("customers").alias("top_segment_customers"))
    t = (t.unionByName(base.sparkSession.createDataFrame(
        [(None, None, None)],
        "top_segment_name string, top_segment_revenue decimal(22,2), top_segment_customers bigint"))
        .agg(F.max("top_segment_name").alias("top_segment_name"),
             F.max("top_segment_revenue").alias("top_segment_revenue"),
             F.max("top_segment_customers").alias("top_segment_customers")))
    return base.crossJoin(outlook).crossJoin(ret).crossJoin(t)


def insights_document(flat: DataFrame) -> DataFrame:
    """The flat summary nested as customer_base, revenue,
    retention_opportunity and top_segment, ready for ``write.json``."""
    return flat.select(
        F.struct("total_customers", "active_customers", "activation_rate").alias("customer_base"),
        F.struct("historical_revenue", "predicted_revenue", "total_opportunity").alias("revenue"),
        F.struct("at_risk_customers", "retention_value").alias("retention_opportunity"),
        F.struct(F.col("top_segment_name").alias("name"),
                 F.col("top_segment_revenue").alias("revenue"),
                 F.col("top_segment_customers").alias("customers")).alias("top_segment"))


def cluster_names_from_profiles(profiles: DataFrame) -> DataFrame:
    """Name each cluster from its rounded profile, first match wins."""
    rev, orders, rec = F.col("avg_revenue"), F.col("avg_orders"), F.col("avg_days_since_last")
    name = (F.when(rev >= 3000, "Premium Customers")
            .when((rev >= 1500) & (orders >= 5), "Loyal Regulars")
            .when(rec <= 60, "Recent Shoppers")
            .when(orders >= 3, "Frequent Buyers")
            .otherwise("Occasional Customers"))
    return profiles.select("ml_cluster", name.alias("cluster_name"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Per cluster: size, revenue, behavioural means and revenue share."""
    per = clustered.groupBy("ml_cluster").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        mean_of("total_revenue").alias("avg_revenue"),
        mean_of("total_orders").alias("avg_orders"),
        F.avg("avg_order_value").alias("avg_order_value"),
        mean_of("days_since_last_order").alias("avg_days_since_last"),
        mean_of("categories_purchased").alias("avg_categories"),
        F.avg("purchase_frequency").alias("avg_frequency"),
    )
    everything = Window.partitionBy()
    return per.select(
        F.col("ml_cluster").cast("int").alias("ml_cluster"), "customer_count", "total_revenue",
        *[round_half_up(c).alias(c) for c in
          ("avg_revenue", "avg_orders", "avg_order_value", "avg_days_since_last",
           "avg_categories", "avg_frequency")],
        round_half_up(share_pct("total_revenue", F.sum("total_revenue").over(everything)))
        .alias("revenue_percentage"))


def cluster_names(clustered: DataFrame) -> DataFrame:
    """Attach each cluster's name to its members (a broadcast of k rows)."""
    names = cluster_names_from_profiles(cluster_profiles(clustered))
    return (clustered.select("customer_id", F.col("ml_cluster").cast("int").alias("ml_cluster"))
            .join(F.broadcast(names), "ml_cluster")
            .select("customer_id", "ml_cluster", "cluster_name"))


def customer_segments_table(active: DataFrame, clustered: DataFrame, churn: DataFrame | None,
                            acquisition_cost: float = 50.0) -> DataFrame:
    """The saved segments table: one row per active customer with cluster
    name, value, churn probability and last purchase.  ``segment_id`` is made
    from the customer id, stable across reruns.  Customers without a cluster
    have no segment name or score; without ``churn`` nobody has a probability."""
    names = cluster_names(clustered.join(active, "customer_id"))
    clv = predict_clv(active, churn).select("customer_id", F.col("total_clv").alias("lifetime_value"))
    if churn is None:
        risk = active.select("customer_id", F.lit(None).cast("double").alias("churn_probability"))
    else:
        risk = active.select("customer_id").join(churn, "customer_id", "left").select(
            "customer_id", F.coalesce("churn_probability", F.lit(0.0)).alias("churn_probability"))
    return (active.select("customer_id", "total_revenue", "total_orders", "avg_order_value",
                          "days_since_last_order", "last_order_date")
            .join(names, "customer_id", "left")
            .join(clv, "customer_id")
            .join(risk, "customer_id")
            .select(
                "customer_id",
                F.concat(F.lit("seg-"), F.col("customer_id").cast("string")).alias("segment_id"),
                F.col("cluster_name").alias("segment_name"),
                F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
                "total_orders", "avg_order_value", "days_since_last_order",
                (F.col("ml_cluster") + 1).cast("int").alias("segment_score"),
                "lifetime_value",
                F.lit(acquisition_cost).cast("decimal(12,2)").alias("acquisition_cost"),
                "churn_probability",
                F.col("last_order_date").alias("last_purchase_date")))


# SQL statements of the same results (DuckDB dialect), used to check the jobs.
def predict_clv_sql(src: str = "active", p: str | None = None) -> str:
    """SELECT of :func:`predict_clv` over relation ``src`` (with churn
    probability column ``p`` when given)."""
    if p is None:
        months = "CASE WHEN days_since_last_order < 90 THEN 24 WHEN days_since_last_order < 180 THEN 12 ELSE 6 END"
    else:
        months = f"CASE WHEN {p} > 0.7 THEN 6 WHEN days_since_last_order < 90 THEN 24 ELSE 12 END"
    raw = "avg_order_value * greatest(purchase_frequency, 0.1) * lifetime_months"
    total = f"CAST(total_revenue AS DOUBLE) + {raw}"
    return f"""SELECT customer_id, historical_clv, predicted_monthly_orders, lifetime_months,
  {half_up_sql(raw)} AS predicted_clv, {half_up_sql(total)} AS total_clv,
  CASE WHEN {half_up_sql(total)} >= 5000 THEN 'Platinum' WHEN {half_up_sql(total)} >= 2000 THEN 'Gold'
       WHEN {half_up_sql(total)} >= 1000 THEN 'Silver' WHEN {half_up_sql(total)} >= 500 THEN 'Bronze'
       ELSE 'Basic' END AS clv_segment
FROM (SELECT *, CAST(total_revenue AS DECIMAL(22,2)) AS historical_clv,
        greatest(purchase_frequency, 0.1) AS predicted_monthly_orders,
        CAST({months} AS INTEGER) AS lifetime_months FROM {src}) x"""


def _features_ctes():
    from basketlens.operators.features import FEATURES_CTES
    return FEATURES_CTES


PREDICT_CLV_SQL = f"WITH {_features_ctes()} {predict_clv_sql()}"


def clv_summary_sql(src: str) -> str:
    return f"""SELECT clv_segment, customer_count, {half_up_sql('avg_clv')} AS avg_clv,
  {half_up_sql('total_clv')} AS total_clv, {half_up_sql('avg_historical')} AS avg_historical,
  {half_up_sql('avg_predicted')} AS avg_predicted,
  {half_up_sql('CAST(total_clv AS DOUBLE) * 100.0 / CAST(sum(total_clv) OVER () AS DOUBLE)')} AS value_percentage
FROM (SELECT clv_segment, CAST(count(*) AS BIGINT) AS customer_count, avg(total_clv) AS avg_clv,
        sum(CAST(total_clv AS DECIMAL(38,2))) AS total_clv,
        CAST(sum(historical_clv) AS DOUBLE) / count(*) AS avg_historical, avg(predicted_clv) AS avg_predicted
      FROM ({src}) c GROUP BY clv_segment) g"""


CLV_SUMMARY_SQL = f"WITH {_features_ctes()} {clv_summary_sql(predict_clv_sql())}"

CUSTOMER_BASE_CTE = f"""base AS (SELECT CAST(count(*) AS BIGINT) AS total_customers,
    CAST(count_if(EXISTS (SELECT 1 FROM purchases s WHERE s.customer_id = c.customer_id
         AND s.order_status = 'completed')) AS BIGINT) AS active_customers FROM customers c),
customer_base AS (SELECT total_customers, active_customers,
    CASE WHEN total_customers > 0 THEN
      printf('%.1f%%', {half_up_sql('active_customers * 100.0 / total_customers', 1)}) END AS activation_rate
  FROM base)"""

CUSTOMER_BASE_SQL = f"WITH {CUSTOMER_BASE_CTE} SELECT * FROM customer_base"


def revenue_outlook_sql(src: str) -> str:
    return f"""SELECT {half_up_sql('h')} AS historical_revenue, {half_up_sql('p')} AS predicted_revenue,
  {half_up_sql('h + p')} AS total_opportunity
FROM (SELECT sum(historical_clv) AS h, sum(CAST(predicted_clv AS DECIMAL(38,2))) AS p FROM ({src}) c) x"""

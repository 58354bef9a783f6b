"""Forecasts made on a past day and held against what customers then did."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.joins import lookup_join
from basketlens.functions.ordering import running_totals
from basketlens.operators.clv import MONEY_SUM, predict_clv, predict_clv_sql
from basketlens.operators.features import FEATURES_CTES, active_customers, as_date, completed_sales, customer_features, known_before
from basketlens.operators.ml import CHURN_FEATURES, ROWS_PER_PARTITION, prepare_features, score_churn
from basketlens.sources.tables import Tables

FORECAST_FEATURES = CHURN_FEATURES + ["customer_lifetime_days"]


def sales_between(purchases: DataFrame, first, last) -> DataFrame:
    """Completed sales of known customers dated from ``first`` to ``last``, both included, each once."""
    inside = F.col("order_date").between(as_date(first), as_date(last)) & F.col("customer_id").isNotNull()
    return completed_sales(purchases.where(inside))


def mean_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by the rank of its value; equal values share the mean of their ranks.

    Rows are counted by value first, so that only distinct values are sorted.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = df.select(values.alias("v")).groupBy("v.name", "v.value").agg(F.count(F.lit(1)).alias("n"))
    ranks = running_totals(counts, "name", ["value"], {"up_to": F.col("n")}).withColumn("rank", F.col("up_to") - (F.col("n") - 1) / 2)
    for c in columns:
        mine = ranks.where(F.col("name") == c).select(F.col("value").alias(c), F.col("rank").alias(f"rank_{c}"))
        df = lookup_join(df.withColumn(c, F.col(c).cast("double")), mine, c, "inner").drop(c).withColumnRenamed(f"rank_{c}", c)
    return df


def clv_backtest(t: Tables, day: _dt.date, last: _dt.date, months: int = 6) -> DataFrame:
    """Per value tier, revenue forecast on ``day`` for the next ``months`` and what was spent up to ``last``.

    ``rank_correlation`` says, over all customers, how well the forecast orders
    them by what they spend (Spearman); it is NULL where one side has no order.
    """
    active = active_customers(customer_features(known_before(t, day), day)).persist()
    spent = sales_between(t.purchases, day, last).groupBy("customer_id").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("spent"))
    forecast = predict_clv(active).select("customer_id", "clv_segment", "predicted_monthly_orders")
    rows = (active.select("customer_id", "avg_order_value").join(forecast, "customer_id").join(spent, "customer_id", "left")
            .select("clv_segment", (F.col("avg_order_value") * F.col("predicted_monthly_orders") * months).alias("predicted"),
                    F.coalesce("spent", F.lit(0)).cast(MONEY_SUM).alias("actual"), F.col("spent").isNotNull().alias("returned"))).persist()
    try:
        ranks = mean_ranks(rows.select("predicted", "actual"), ["predicted", "actual"])
        ordered = (F.min("predicted") < F.max("predicted")) & (F.min("actual") < F.max("actual"))
        correlation = ranks.agg(F.when(ordered, F.corr("predicted", "actual")).alias("r")).first()["r"]
        tiers = rows.groupBy("clv_segment").agg(
            F.count(F.lit(1)).alias("customers"), F.count_if("returned").alias("returning_customers"),
            F.sum("predicted").alias("predicted_revenue"), F.sum("actual").cast(MONEY_SUM).alias("actual_revenue"),
            F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mean_absolute_error"))
        # At most one row a tier: computed now, so that the customers can be released.
        return t.purchases.sparkSession.createDataFrame(tiers.collect(), tiers.schema).withColumn("rank_correlation", F.lit(correlation).cast("double"))
    finally:
        rows.unpersist()
        active.unpersist()


def churn_outcomes(t: Tables, day: _dt.date, days: int) -> DataFrame:
    """Features of the customers active before ``day``, and whether they then bought nothing for ``days`` days."""
    active = active_customers(customer_features(known_before(t, day), day))
    back = sales_between(t.purchases, day, day + _dt.timedelta(days - 1)).select("customer_id").distinct()
    rows = prepare_features(active, FORECAST_FEATURES).join(back.withColumn("back", F.lit(1)), "customer_id", "left")
    return rows.withColumn("churned", F.col("back").isNull().cast("int")).drop("back")


def train_churn_forecast(outcomes: DataFrame, trees: int = 60, depth: int = 5, seed: int = 42):
    """A forest that gives the share of similar customers who did not come back.

    Classes keep their weights, so that its probabilities are shares. The same
    customers give the same forest however the tables are stored: rows are dealt
    by customer to a number of tasks that depends on their count alone, and sorted there.
    """
    tasks = 8 + outcomes.count() // ROWS_PER_PARTITION
    dealt = outcomes.repartition(tasks, "customer_id").sortWithinPartitions("customer_id")
    data = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features").transform(dealt.withColumn("label", F.col("churned").cast("double")))
    data = data.select("features", "label").persist()
    try:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=10, maxBins=64)
        return forest.fit(data).copy()
    finally:
        data.unpersist()


def forecast_churn(model, customers: DataFrame) -> DataFrame:
    """``customers`` with the probability that they stop buying."""
    return score_churn(model, customers, FORECAST_FEATURES)


# SQL statement of the same result (DuckDB dialect), used to check the job.
_PAST_SQL = FEATURES_CTES.replace("2026-07-01", "2026-01-01")
CLV_BACKTEST_SQL = f"""WITH purchases AS (SELECT * FROM main.purchases WHERE order_date < DATE '2026-01-01'),
{_PAST_SQL}, forecast AS ({predict_clv_sql()}),
spent AS (SELECT customer_id, coalesce(sum(total_amount), 0) AS spent FROM (SELECT DISTINCT * FROM main.purchases
  WHERE order_status = 'completed' AND order_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') s GROUP BY 1),
both_sides AS (SELECT clv_segment, avg_order_value * predicted_monthly_orders * 6 AS predicted, coalesce(spent, 0) AS actual, spent
  FROM forecast JOIN active USING (customer_id) LEFT JOIN spent USING (customer_id)),
ranks AS (SELECT rank() OVER (ORDER BY predicted) + (count(*) OVER (PARTITION BY predicted) - 1) / 2.0 AS p,
  rank() OVER (ORDER BY actual) + (count(*) OVER (PARTITION BY actual) - 1) / 2.0 AS a FROM both_sides)
SELECT clv_segment, count(*) AS customers, count(spent) AS returning_customers, sum(predicted) AS predicted_revenue,
  CAST(sum(actual) AS DECIMAL(22,2)) AS actual_revenue, avg(abs(predicted - CAST(actual AS DOUBLE))) AS mean_absolute_error,
  (SELECT CASE WHEN min(p) < max(p) AND min(a) < max(a) THEN corr(p, a) END FROM ranks) AS rank_correlation
FROM both_sides GROUP BY clv_segment"""

"""RFM scoring and segmentation.

A robust score maps a column to 1..5:

* with at most five distinct values, ``ceil(dense_rank / d * 5)``;
* otherwise quintile edges (exact interpolated percentiles at 0, .2, ... 1,
  rounded to 6 places) cut right-closed bins, the minimum in bin 1;
* when edges tie, the bins collapse to ``k < 5`` and scores run 1..k.

Statistics are small scalars computed by distributed aggregates (at most six
distinct values are ever collected for the rank branch); scoring itself is a
literal-array expression evaluated row by row, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.expr import half_up_sql, mean_of, round_half_up, share_pct
from basketlens.functions.quantiles import percentiles_of_counts, round6
from basketlens.operators import features
from basketlens.sources.tables import Tables

QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


@dataclass(frozen=True)
class ScoreRule:
    """How a column is scored: by dense rank of few values or by edges."""

    values: list | None = None   # sorted distinct values (rank branch)
    edges: list | None = None    # sorted distinct rounded edges (quantile branch)

    def expr(self, c, ascending: bool = True) -> F.Column:
        x = F.col(c) if isinstance(c, str) else c
        if self.values is not None:
            d = len(self.values)
            if d == 0:
                return F.lit(None).cast("int")
            ordered = self.values if ascending else list(reversed(self.values))
            arr = F.array(*[F.lit(v) for v in ordered])
            if all(isinstance(v, float) for v in ordered):
                x = x.cast("double")
            rank = F.array_position(arr, x)
            return F.when(x.isNull(), None).otherwise(
                F.ceil(rank.cast("double") / d * 5).cast("int"))
        inner = self.edges[1:-1]
        k = len(self.edges) - 1
        if inner:
            arr = F.array(*[F.lit(float(e)) for e in inner])
            below = F.size(F.filter(arr, lambda e: e < x.cast("double")))
        else:
            below = F.lit(0)
        asc = (F.lit(1) + below).cast("int")
        score = asc if ascending else (F.lit(k + 1) - asc).cast("int")
        return F.when(x.isNull(), None).otherwise(score)


def score_rule(df: DataFrame, c: str, approx: bool = False, accuracy: int = 10000) -> ScoreRule:
    """Fit the robust score of column ``c`` over the rows of ``df``.

    One (value, count) table serves both the distinct-value test and the
    exact quintiles; only when there are at most five values are they
    collected, in their own type."""
    if approx:
        few = [r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().limit(6).collect()]
        if len(few) <= 5:
            return ScoreRule(values=sorted(few))
        edges = df.agg(F.percentile_approx(F.col(c).cast("double"), QUINTILES, accuracy)
                       .alias("e")).first()["e"]
        return ScoreRule(edges=sorted(set(round6(e) for e in edges)))
    counts = (df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("orig"))
              .agg(F.count(F.lit(1)).alias("c"))
              .select("orig", F.col("orig").cast("double").alias("v"), "c").persist())
    try:
        head = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d")).first()
        if (head["d"] or 0) <= 5:
            return ScoreRule(values=sorted(r["orig"] for r in counts.select("orig").collect()))
        edges = percentiles_of_counts(counts.select("v", "c"), QUINTILES, head["n"], head["d"])
        return ScoreRule(edges=sorted(set(round6(e) for e in edges)))
    finally:
        counts.unpersist()


def score_rules(df: DataFrame, cols: list[str]) -> dict[str, ScoreRule]:
    """Exact robust-score rules for several columns from one shuffle.

    The columns are stacked as (column, value) pairs and counted together;
    the small per-column summary decides each column's branch.  Values are
    compared as doubles, which is exact for counts, days and cents."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in cols])).alias("s"))
    counts = (stacked.select("s.k", "s.v").where(F.col("v").isNotNull())
              .groupBy("k", "v").agg(F.count(F.lit(1)).alias("c")).persist())
    try:
        summary = {r["k"]: (r["n"], r["d"]) for r in
                   counts.groupBy("k").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d")).collect()}
        rules = {}
        for c in cols:
            n, d = summary.get(c, (0, 0))
            mine = counts.where(F.col("k") == c).select("v", "c")
            if d <= 5:
                rules[c] = ScoreRule(values=sorted(r["v"] for r in mine.select("v").collect()))
            else:
                edges = percentiles_of_counts(mine, QUINTILES, n, d)
                rules[c] = ScoreRule(edges=sorted(set(round6(e) for e in edges)))
        return rules
    finally:
        counts.unpersist()


def approx_score_rules(df: DataFrame, cols: list[str], accuracy: int = 10000) -> dict[str, ScoreRule]:
    """Robust-score rules from approximate quintile edges, one aggregate pass
    for all columns.  Each edge is a value of the column whose rank is
    within ``n / accuracy`` of the exact position.  A column whose
    approximate distinct count is small is checked exactly (at most six
    values are collected) to pick the dense-rank branch."""
    aggs = []
    for c in cols:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), QUINTILES, accuracy).alias(f"e_{c}"))
        aggs.append(F.approx_count_distinct(c).alias(f"d_{c}"))
    row = df.agg(*aggs).first()
    rules = {}
    for c in cols:
        if row[f"d_{c}"] <= 10:
            few = [r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().limit(6).collect()]
            if len(few) <= 5:
                rules[c] = ScoreRule(values=sorted(few))
                continue
        rules[c] = ScoreRule(edges=sorted(set(round6(e) for e in row[f"e_{c}"])))
    return rules


def robust_score(df: DataFrame, c: str, ascending: bool = True, out: str = "score",
                 approx: bool = False) -> DataFrame:
    """Add the robust score of column ``c`` as column ``out``."""
    return df.withColumn(out, score_rule(df, c, approx).expr(c, ascending))


def rfm_scores(active: DataFrame, approx: bool = False) -> DataFrame:
    """Recency (recent is high), frequency and monetary scores."""
    base = active.select("customer_id",
                         F.col("days_since_last_order").alias("recency"),
                         F.col("total_orders").alias("frequency"),
                         F.col("total_revenue").alias("monetary"))
    if approx:
        rules = approx_score_rules(base, ["recency", "frequency", "monetary"])
        r, f, m = rules["recency"], rules["frequency"], rules["monetary"]
    else:
        rules = score_rules(base, ["recency", "frequency", "monetary"])
        r, f, m = rules["recency"], rules["frequency"], rules["monetary"]
    return base.select("*",
                       r.expr("recency", ascending=False).alias("r_score"),
                       f.expr("frequency").alias("f_score"),
                       m.expr("monetary").alias("m_score"))


def rfm_segment(r="r_score", f="f_score", m="m_score") -> F.Column:
    """First matching rule names the segment; a missing score is Unclassified."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (F.when(r.isNull() | f.isNull() | m.isNull(), "Unclassified")
            .when((r >= 4) & (f >= 4) & (m >= 4), "VIP Champions")
            .when((f >= 4) & (m >= 3), "Loyal Customers")
            .when(m >= 4, "Big Spenders")
            .when((m >= 3) & (r <= 2), "At Risk")
            .when((r >= 4) & (f <= 2), "New Customers")
            .when((r >= 3) & (f >= 3), "Promising")
            .otherwise("Standard Customers"))


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.select("customer_id", "r_score", "f_score", "m_score",
                         rfm_segment().alias("segment"))


def rfm_transitions(t: Tables, earlier, later) -> DataFrame:
    """Customers per pair of segments held on two dates.  The earlier segments
    rest on the orders before that day and on the customers active then."""
    def segments(tables: Tables, day, name: str) -> DataFrame:
        active = features.active_customers(features.customer_features(tables, day)).persist()
        try:
            return rfm_segments(rfm_scores(active)).select("customer_id", F.col("segment").alias(name))
        finally:
            active.unpersist()

    past = t.replace(purchases=t.purchases.where(F.col("order_date") < F.lit(earlier)))
    pairs = segments(past, earlier, "from_segment").join(segments(t, later, "to_segment"), "customer_id")
    return pairs.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def rfm_summary(segments: DataFrame, active: DataFrame) -> DataFrame:
    """Per segment: size, revenue totals and means, and shares of customers
    and revenue.  The share denominators come from a window over the handful
    of summary rows, not over customers."""
    joined = segments.select("customer_id", "segment").join(
        active.select("customer_id", "total_revenue", "total_orders",
                      "days_since_last_order", "avg_order_value"), "customer_id")
    per = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_segment_revenue"),
        mean_of("total_revenue").alias("avg_revenue"),
        mean_of("total_orders").alias("avg_orders"),
        mean_of("days_since_last_order").alias("avg_days_since_last"),
        F.avg("avg_order_value").alias("avg_order_value"),
    )
    everything = Window.partitionBy()
    return per.select(
        "segment", "customer_count", "total_segment_revenue",
        round_half_up("avg_revenue").alias("avg_revenue"),
        round_half_up("avg_orders").alias("avg_orders"),
        round_half_up("avg_days_since_last").alias("avg_days_since_last"),
        round_half_up("avg_order_value").alias("avg_order_value"),
        round_half_up(share_pct("customer_count", F.sum("customer_count").over(everything)))
        .alias("customer_percentage"),
        round_half_up(share_pct("total_segment_revenue",
                                F.sum("total_segment_revenue").over(everything)))
        .alias("revenue_percentage"),
    )


def top_segment(summary: DataFrame) -> DataFrame:
    """The segment holding most revenue; ties go to the first name."""
    return (summary.orderBy(F.col("total_segment_revenue").desc(), F.col("segment").asc())
            .limit(1)
            .select(F.col("segment").alias("name"),
                    F.col("total_segment_revenue").alias("revenue"),
                    F.col("customer_count").alias("customers")))


# SQL statements of the same results (DuckDB dialect), used to check the jobs.
def score_sql(src: str, c: str, name: str, descending: bool = False) -> tuple[str, str]:
    """(CTEs, score expression) of the robust score of ``c`` over ``src``."""
    edges = (f"list_sort(list_distinct(list_transform(quantile_cont(CAST({c} AS DOUBLE), "
             f"[0.0, 0.2, 0.4, 0.6, 0.8, 1.0]), lambda e: CAST(round(CAST(CAST(e AS VARCHAR) "
             f"AS DECIMAL(38,12)), 6) AS DOUBLE))))")
    ctes = (f"st_{name} AS (SELECT count(DISTINCT {c}) AS d, {edges} AS edges FROM {src}),\n"
            f"rk_{name} AS (SELECT v, dense_rank() OVER (ORDER BY v) AS ra, "
            f"dense_rank() OVER (ORDER BY v DESC) AS rd "
            f"FROM (SELECT DISTINCT {c} AS v FROM {src} WHERE {c} IS NOT NULL) x)")
    rank = f"rk_{name}.rd" if descending else f"rk_{name}.ra"
    asc = (f"(1 + len(list_filter(st_{name}.edges[2:len(st_{name}.edges) - 1], "
           f"lambda e: e < CAST({src}.{c} AS DOUBLE))))")
    quint = f"(len(st_{name}.edges) - {asc})" if descending else asc
    expr = (f"CAST(CASE WHEN {src}.{c} IS NULL THEN NULL WHEN st_{name}.d <= 5 "
            f"THEN ceil({rank} / st_{name}.d * 5) ELSE {quint} END AS INTEGER)")
    return ctes, expr


def _scores_sql() -> str:
    from basketlens.operators.features import FEATURES_CTES
    rc, re_ = score_sql("active", "days_since_last_order", "r", descending=True)
    fc, fe = score_sql("active", "total_orders", "f")
    mc, me = score_sql("active", "total_revenue", "m")
    return f"""WITH {FEATURES_CTES}, {rc}, {fc}, {mc},
scores AS (
  SELECT active.customer_id, active.days_since_last_order AS recency,
         active.total_orders AS frequency, active.total_revenue AS monetary,
         {re_} AS r_score, {fe} AS f_score, {me} AS m_score
  FROM active CROSS JOIN st_r CROSS JOIN st_f CROSS JOIN st_m
  LEFT JOIN rk_r ON rk_r.v = active.days_since_last_order
  LEFT JOIN rk_f ON rk_f.v = active.total_orders
  LEFT JOIN rk_m ON rk_m.v = active.total_revenue),
segments AS (
  SELECT customer_id, r_score, f_score, m_score,
    CASE WHEN r_score IS NULL OR f_score IS NULL OR m_score IS NULL THEN 'Unclassified'
         WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'VIP Champions'
         WHEN f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
         WHEN m_score >= 4 THEN 'Big Spenders'
         WHEN m_score >= 3 AND r_score <= 2 THEN 'At Risk'
         WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
         WHEN r_score >= 3 AND f_score >= 3 THEN 'Promising'
         ELSE 'Standard Customers' END AS segment
  FROM scores),
summary AS (
  SELECT s.segment, CAST(count(*) AS BIGINT) AS customer_count,
         CAST(sum(a.total_revenue) AS DECIMAL(22,2)) AS total_segment_revenue,
         CAST(sum(a.total_revenue) AS DOUBLE) / count(*) AS avg_revenue,
         CAST(sum(a.total_orders) AS DOUBLE) / count(*) AS avg_orders,
         CAST(sum(a.days_since_last_order) AS DOUBLE) / count(*) AS avg_days_since_last,
         avg(a.avg_order_value) AS avg_order_value
  FROM segments s JOIN active a ON a.customer_id = s.customer_id
  GROUP BY s.segment),
rfm_summary AS (
  SELECT segment, customer_count, total_segment_revenue,
         {half_up_sql('avg_revenue')} AS avg_revenue,
         {half_up_sql('avg_orders')} AS avg_orders,
         {half_up_sql('avg_days_since_last')} AS avg_days_since_last,
         {half_up_sql('avg_order_value')} AS avg_order_value,
         {half_up_sql('customer_count * 100.0 / sum(customer_count) OVER ()')} AS customer_percentage,
         {half_up_sql('CAST(total_segment_revenue AS DOUBLE) * 100.0 / CAST(sum(total_segment_revenue) OVER () AS DOUBLE)')}
           AS revenue_percentage
  FROM summary)
"""


RFM_CTES_SQL = _scores_sql()
RFM_SCORES_SQL = RFM_CTES_SQL + "SELECT * FROM scores"
RFM_SEGMENTS_SQL = RFM_CTES_SQL + "SELECT * FROM segments"
RFM_SUMMARY_SQL = RFM_CTES_SQL + "SELECT * FROM rfm_summary"
_EARLIER_SEGMENTS_SQL = RFM_SEGMENTS_SQL.replace("2026-07-01", "2026-01-01").replace(
    "WITH ", "WITH purchases AS (SELECT * FROM main.purchases WHERE order_date < DATE '2026-01-01'), ", 1)
RFM_TRANSITIONS_SQL = f"""SELECT e.segment AS from_segment, l.segment AS to_segment, count(*) AS customers
FROM ({_EARLIER_SEGMENTS_SQL}) e JOIN ({RFM_SEGMENTS_SQL}) l USING (customer_id) GROUP BY ALL"""
TOP_SEGMENT_SQL = RFM_CTES_SQL + """SELECT segment AS name, total_segment_revenue AS revenue,
  customer_count AS customers FROM rfm_summary ORDER BY total_segment_revenue DESC, segment LIMIT 1"""


def _robust_score_sql() -> str:
    from basketlens.operators.features import FEATURES_CTES
    c, e = score_sql("active", "total_orders", "o")
    return f"""WITH {FEATURES_CTES}, {c}
SELECT active.customer_id, active.total_orders AS value, {e} AS score
FROM active CROSS JOIN st_o LEFT JOIN rk_o ON rk_o.v = active.total_orders"""


ROBUST_SCORE_SQL = _robust_score_sql()

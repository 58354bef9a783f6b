"""Customer segmentation (k-means) and churn prediction (random forest).

Both models train on the active customers with MLlib, so fitting is
distributed over the partitions of the feature table; the Spark driver only ever
holds model parameters (k centroids, the forest) and a few scalars.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.ordering import running_totals
from basketlens.functions.quantiles import exact_percentiles, kth_smallest
from basketlens.session import ensure_checkpoint_dir, run_id
from basketlens.sources.markers import create_marker, marked_folders

CLUSTER_FEATURES = ["total_orders", "total_revenue", "avg_order_value", "days_since_last_order",
                    "categories_purchased", "brands_purchased", "purchase_frequency"]

# The churn label is a threshold on recency, which is also a feature here: the
# forest learns the label rule itself (label leakage).  Pass a list without
# ``days_since_last_order`` to measure accuracy free of it.
CHURN_FEATURES = CLUSTER_FEATURES + ["total_reviews"]


# Most rows in a partition of a cached model input, so that it fits in memory.
ROWS_PER_PARTITION = 1_000_000


def model_partitions(spark, rows: int) -> int:
    """Partitions for a cached model input of ``rows`` rows: one per core, or
    more where they would exceed a million rows each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_PARTITION))


def clean_feature(c: str) -> F.Column:
    """A feature as a double with NULL, NaN and infinities set to 0."""
    x = F.col(c).cast("double")
    bad = x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(x)


def prepare_features(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("customer_id", *[clean_feature(c).alias(c) for c in cols])


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """Z-scores with the population deviation; a constant column gives 0.
    The means and deviations are one aggregate row, broadcast back."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))
    outs = []
    for c in cols:
        s = F.col(f"s_{c}")
        z = F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((F.col(c) - F.col(f"m_{c}")) / s)
        outs.append(z.alias(prefix + c))
    return joined.select("customer_id", *outs)


def model_features(active: DataFrame, cols: list[str] = CLUSTER_FEATURES) -> DataFrame:
    return standardize(prepare_features(active, cols), cols)


def _nearest(cols: list[str], centers: list[list[float]]) -> F.Column:
    """Label of the nearest centre (squared Euclidean), ties to the lower label."""
    dists = [_sq_dist(cols, ctr) for ctr in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    label = None
    for i, d in enumerate(dists):
        label = F.when(d == best, i) if label is None else label.when(d == best, i)
    return label.cast("int")


def _sq_dist(cols: list[str], center: list[float]) -> F.Column:
    d = None
    for c, v in zip(cols, center):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        d = term if d is None else d + term
    return d


def _centroids(assigned: DataFrame, cols: list[str], k: int, label: str) -> list[list[float]]:
    """Means of each cluster's points.  A cluster left empty is re-seeded
    with the point farthest from its own centroid (one row is collected),
    the usual repair that keeps all k clusters in use."""
    rows = assigned.groupBy(label).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    found = {r[label]: [r[c] for c in cols] for r in rows}
    missing = [i for i in range(k) if i not in found]
    if not missing:
        return [found[i] for i in range(k)]
    dist = None
    for lab, ctr in found.items():
        d = _sq_dist(cols, ctr)
        dist = F.when(F.col(label) == lab, d) if dist is None else dist.when(F.col(label) == lab, d)
    far = (assigned.withColumn("__d", dist).select(*cols, "__d").distinct()
           .orderBy(F.col("__d").desc(), *cols).limit(len(missing)).collect())
    for i, row in zip(missing, far):
        found[i] = [row[c] for c in cols]
    return [found[i] for i in range(k)]


def kmeans_segments(points: DataFrame, k: int = 5, n_init: int = 10, seed: int = 42,
                    max_iter: int = 50, refine_iter: int = 1000, parallel_starts: int = 5) -> DataFrame:
    """Cluster ``points`` (customer_id plus numeric columns) into k segments.

    Runs MLlib k-means from ``n_init`` seeds and keeps the lowest cost, then
    applies Lloyd steps as DataFrame aggregates until every point sits in the
    cluster of its nearest centroid (the mean of its cluster's points), or
    raises an error if ``refine_iter`` steps do not get there.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    cols = [c for c in points.columns if c != "customer_id"]
    rows = points.count()
    vec = (VectorAssembler(inputCols=cols, outputCol="features").transform(points)
           .repartition(model_partitions(spark, rows)).persist())
    try:
        distinct_points = vec.select(*cols).distinct().limit(k).count()
        k_eff = max(1, min(k, distinct_points))
        def fit(i):
            # The block solver measures many points at once, the points being dense.
            km = KMeans(k=k_eff, seed=seed + i, maxIter=max_iter, tol=1e-6, solver="block",
                        featuresCol="features", predictionCol="ml_cluster")
            model = km.fit(vec)
            return model.summary.trainingCost, i, model

        # The starts are independent jobs; submitting them from a few threads
        # lets the scheduler interleave their small tasks.
        with ThreadPoolExecutor(max_workers=max(1, min(n_init, parallel_starts))) as pool:
            fits = list(pool.map(fit, range(n_init)))
        best = min(fits, key=lambda f: (f[0], f[1]))
        best = (best[0], best[2])
        assigned, before = best[1].transform(vec).select("customer_id", *cols, "ml_cluster").persist(), None
        for step in range(refine_iter):
            means = _centroids(assigned, cols, k_eff, "ml_cluster")
            if before is not None:  # the new labels are computed, nothing needs the old ones
                before.unpersist()
            relabelled = assigned.withColumn("next", _nearest(cols, means))
            if relabelled.where(F.col("next") != F.col("ml_cluster")).limit(1).count() == 0:
                break
            nxt = relabelled.select("customer_id", *cols, F.col("next").alias("ml_cluster"))
            # Cut the lineage now and then so long refinements stay cheap to recover.
            assigned, before = nxt.checkpoint() if step % 5 == 4 else nxt.persist(), assigned
        else:
            raise RuntimeError(f"k-means found no stable assignment in {refine_iter} steps")
        return assigned.select("customer_id", F.col("ml_cluster").cast("int").alias("ml_cluster"))
    finally:
        vec.unpersist()


def cluster_silhouettes(points: DataFrame, clusters: DataFrame) -> DataFrame:
    """How much closer each customer is to their own cluster than to the nearest other.

    The mean squared distance to a cluster's members is the squared distance to
    their centroid plus their variance, so a few numbers for each cluster replace
    all pairs of customers. 0 for a customer who is alone in their cluster, where
    there is no other cluster, and where all distances are 0.
    """
    cols = [c for c in points.columns if c != "customer_id"]
    rows = points.join(clusters.select("customer_id", "ml_cluster"), "customer_id")
    stats = rows.groupBy("ml_cluster").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols],
                                           sum(F.var_pop(c) for c in cols).alias("spread")).collect()
    if len(stats) < 2:
        return rows.select("customer_id", "ml_cluster", F.lit(0.0).alias("silhouette"))
    own, others, size = F.lit(None).cast("double"), [], F.lit(None).cast("long")
    for r in stats:
        inside = F.col("ml_cluster") == r["ml_cluster"]
        distance = _sq_dist(cols, [r[c] for c in cols]) + F.lit(r["spread"])
        # A member's distance to itself is 0 and does not count.
        own = F.when(inside, distance * (r["n"] / max(1, r["n"] - 1))).otherwise(own)
        size = F.when(inside, r["n"]).otherwise(size)
        others.append(F.when(~inside, distance))
    rows = rows.select("customer_id", "ml_cluster", own.alias("a"), (F.least(*others)).alias("b"), size.alias("n"))
    value = F.when((F.col("n") == 1) | (F.greatest("a", "b") == 0), 0.0).otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return rows.select("customer_id", "ml_cluster", value.alias("silhouette"))


def silhouette_report(silhouettes: DataFrame) -> DataFrame:
    """Mean silhouette and size of each cluster, and of all customers where ``ml_cluster`` is NULL."""
    return silhouettes.rollup("ml_cluster").agg(F.avg("silhouette").alias("mean_silhouette"), F.count(F.lit(1)).alias("customers"))


def churn_labels(active: DataFrame, min_days: int = 180, q: float = 0.75) -> DataFrame:
    """is_churned = recency beyond max(min_days, the q-quantile of recency)."""
    p, = exact_percentiles(active, "days_since_last_order", [q])
    threshold = float(max(min_days, p if p is not None else min_days))
    return active.select(
        "customer_id", "days_since_last_order",
        F.lit(threshold).alias("threshold"),
        (F.col("days_since_last_order") > F.lit(threshold)).cast("int").alias("is_churned"))


def churn_label_report(labels: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Threshold, churn rate, and a flag when the rate is outside [low, high]."""
    rate = F.avg(F.col("is_churned").cast("double"))
    out = labels.agg(F.max("threshold").alias("threshold"), rate.alias("churn_rate"),
                     F.count(F.lit(1)).alias("customers"))
    return out.withColumn("rate_flag", F.when(F.col("churn_rate") < low, "too_few_churners")
                          .when(F.col("churn_rate") > high, "too_many_churners"))


def _class_test_sizes(n0: int, n1: int, test: float) -> tuple[int, int]:
    """Test rows per class: ceil(test * n) overall, floor or ceil per class.
    Computed in exact fractions so 0.3 * 10 is 3, not 3.0000000000000004."""
    share = Fraction(str(test))
    total = math.ceil(share * (n0 + n1))
    lo0, hi0 = math.floor(share * n0), math.ceil(share * n0)
    lo1, hi1 = math.floor(share * n1), math.ceil(share * n1)
    for t0 in (lo0, hi0):
        t1 = total - t0
        if lo1 <= t1 <= hi1:
            return t0, t1
    return lo0, total - lo0


def stratified_split(labels: DataFrame, label: str = "is_churned", test: float = 0.3,
                     seed: int = 42) -> DataFrame:
    """Assign each row to 'train' or 'test', keeping class shares.

    Rows are ordered within their class by a seeded hash of the key, so the
    split depends only on the data and the seed, never on partitioning; the
    cut is an exact order statistic found without sorting whole classes.
    """
    keyed = labels.select("customer_id", F.col(label).alias(label),
                          F.xxhash64(F.lit(seed), "customer_id").alias("h")).persist()
    try:
        counts = {r[label]: r["n"] for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
        t0, t1 = _class_test_sizes(counts.get(0, 0), counts.get(1, 0), test)
        cond = F.lit(False)
        for cls, t in ((0, t0), (1, t1)):
            if t <= 0:
                continue
            part = keyed.where(F.col(label) == cls)
            cut = kth_smallest(part, "h", t - 1)
            below = part.where(F.col("h") < cut).count()
            tied = sorted(r["customer_id"] for r in
                          part.where(F.col("h") == cut).select("customer_id").collect())
            chosen = tied[: t - below]
            cond = cond | ((F.col(label) == cls) & ((F.col("h") < cut) | F.col("customer_id").isin(chosen)))
        return keyed.select("customer_id", F.col(label),
                            F.when(cond, "test").otherwise("train").alias("split"))
    finally:
        keyed.unpersist()


def _assembled(df: DataFrame, cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df)


def train_churn_model(train: DataFrame, cols: list[str] = CHURN_FEATURES, label: str = "is_churned",
                      num_trees: int = 100, max_depth: int = 10, seed: int = 42, max_bins: int = 128):
    """Random forest with balanced class weights n / (2 * n_class)."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weights = F.create_map(*[x for cls, c in counts.items()
                             for x in (F.lit(cls), F.lit(n / (2.0 * c)))])
    data = _assembled(train.withColumn("weight", weights[F.col(label)])
                      .withColumn("label", F.col(label).cast("double")), cols)
    # At every level each partition sends the statistics of all nodes of all trees,
    # so more partitions than cores cost more than the rows in them.
    data = data.select("features", "label", "weight").coalesce(model_partitions(train.sparkSession, n)).persist()
    rf = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed,
                                featureSubsetStrategy="sqrt", maxBins=max_bins,
                                labelCol="label", featuresCol="features", weightCol="weight")
    try:
        # The copy leaves out the training summary, which refers to the session
        # and keeps the forest from being sent to executors after an observation.
        return rf.fit(data).copy()
    finally:
        data.unpersist()


def save_churn_model(model, root: str) -> str:
    """Save a forest as the newest under ``root``; it counts once it is saved whole."""
    path = f"{root}/run={run_id()}"
    model.write().save(path)
    create_marker(SparkSession.active(), f"{path}/_SAVED")
    return path


def latest_churn_model(spark: SparkSession, root: str) -> RandomForestClassificationModel | None:
    """The newest forest saved whole under ``root``."""
    saved = marked_folders(spark, f"{root}/run=*/_SAVED")
    return RandomForestClassificationModel.load(max(saved)) if saved else None


def score_churn(model, df: DataFrame, cols: list[str] = CHURN_FEATURES) -> DataFrame:
    """Probability of churn for each row of ``df`` (other columns kept)."""
    out = model.transform(_assembled(df, cols))
    keep = [c for c in df.columns if c != "customer_id"]
    return out.select("customer_id",
                      vector_to_array("probability").getItem(1).alias("churn_probability"), *keep)


def evaluate_churn_model(model, test: DataFrame, cols: list[str] = CHURN_FEATURES,
                         label: str = "is_churned") -> DataFrame:
    scored = score_churn(model, test, cols)
    hit = ((F.col("churn_probability") > 0.5).cast("int") == F.col(label)).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(hit).alias("accuracy"))


def feature_drift(before: DataFrame, after: DataFrame, cols: list[str] = CHURN_FEATURES) -> DataFrame:
    """How far each feature moved between two sets of customers.

    ``distribution_shift`` is the largest difference, over all values, between the
    shares of customers who have at most that value. Both sets are counted by
    value first, so the running shares go over distinct values only.
    """
    def values(df: DataFrame, side: int) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols]))
        return df.select(pairs.alias("p")).select("p.*", F.lit(1 - side).alias("old"), F.lit(side).alias("new"))

    counts = values(before, 0).union(values(after, 1)).groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    shares = running_totals(counts, "feature", ["value"], {"old_up_to": F.col("old"), "new_up_to": F.col("new")})
    n_old, n_new = before.count(), after.count()

    def share(c: str, n: int) -> F.Column:
        return F.col(c) / F.lit(float(max(1, n)))

    def mean(c: str, n: int) -> F.Column:
        return F.try_divide(F.sum(F.col("value") * F.col(c)), F.lit(float(n)))
    return shares.groupBy("feature").agg(mean("old", n_old).alias("trained_mean"), mean("new", n_new).alias("later_mean"),
                                         F.max(F.abs(share("old_up_to", n_old) - share("new_up_to", n_new))).alias("distribution_shift"))


def feature_importance(model, cols: list[str] = CHURN_FEATURES) -> list[tuple[str, float]]:
    imp = model.featureImportances.toArray().tolist()
    pairs = list(zip(cols, imp))
    return sorted(pairs, key=lambda p: (-p[1], p[0]))


# SQL statements of the same results (DuckDB dialect), used to check the jobs.
def _model_features_sql() -> str:
    from basketlens.operators.features import FEATURES_CTES
    clean = ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN 0.0 "
        f"ELSE CAST({c} AS DOUBLE) END AS {c}" for c in CLUSTER_FEATURES)
    z = ", ".join(
        f"CASE WHEN stddev_pop({c}) OVER () = 0 OR stddev_pop({c}) OVER () IS NULL THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}" for c in CLUSTER_FEATURES)
    return f"WITH {FEATURES_CTES}, p AS (SELECT customer_id, {clean} FROM active) SELECT customer_id, {z} FROM p"


def _churn_labels_sql() -> str:
    from basketlens.operators.features import FEATURES_CTES
    return f"""WITH {FEATURES_CTES},
t AS (SELECT greatest(180.0, quantile_cont(CAST(days_since_last_order AS DOUBLE), 0.75)) AS threshold FROM active)
SELECT a.customer_id, a.days_since_last_order, t.threshold,
  CAST(CASE WHEN a.days_since_last_order > t.threshold THEN 1 ELSE 0 END AS INTEGER) AS is_churned
FROM active a CROSS JOIN t"""


MODEL_FEATURES_SQL = _model_features_sql()
CHURN_LABELS_SQL = _churn_labels_sql()

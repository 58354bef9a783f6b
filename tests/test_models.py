"""Model properties: stable k-means assignments within the cost bound,
exact stratified split sizes, and the churn forest's accuracy and ranking."""

import os

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from basketlens.operators import cleaning, features, ml
from basketlens.plans import jobs
from basketlens.sources.feed import parse_feed
from basketlens.sources.tables import load_tables, read_table
from support import data_root

SF = lambda: os.path.join(data_root(), "sf0.01")


def _wcss(points, labels):
    total = 0.0
    for k in np.unique(labels):
        member = points[labels == k]
        total += ((member - member.mean(axis=0)) ** 2).sum()
    return total


def test_kmeans_stable_and_near_best(spark):
    pts = ml.model_features(jobs._active(spark, SF())).persist()
    cols = [c for c in pts.columns if c != "customer_id"]
    got = ml.kmeans_segments(pts, k=5, n_init=10, seed=42).join(pts, "customer_id").toPandas()
    x = got[cols].to_numpy()
    lab = got["ml_cluster"].to_numpy()
    assert sorted(np.unique(lab)) == [0, 1, 2, 3, 4]
    centers = np.stack([x[lab == k].mean(axis=0) for k in range(5)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == lab).all()
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(pts)
    best = min(KMeans(k=5, seed=100 + i).fit(vec).summary.trainingCost for i in range(10))
    assert _wcss(x, lab) <= 1.05 * best


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(7)
    centers = np.array([[0, 0], [10, 0], [0, 10], [10, 10], [20, 20]], dtype=float)
    rows = [(int(i), float(c[0] + rng.normal(0, .3)), float(c[1] + rng.normal(0, .3)), int(j))
            for i, (j, c) in enumerate((j, centers[j]) for j in np.repeat(np.arange(5), 40))]
    df = spark.createDataFrame(rows, "customer_id long, a double, b double, truth int")
    got = ml.kmeans_segments(df.select("customer_id", "a", "b"), k=5, n_init=3).join(df, "customer_id")
    pairs = got.groupBy("truth").agg(F.countDistinct("ml_cluster").alias("n")).collect()
    assert all(r["n"] == 1 for r in pairs)
    assert got.select("ml_cluster").distinct().count() == 5


def test_stratified_split_sizes_and_partition_independence(spark):
    labels = ml.churn_labels(jobs._active(spark, SF()).persist()).persist()
    a = {r["customer_id"]: r["split"] for r in ml.stratified_split(labels.repartition(7)).collect()}
    b = {r["customer_id"]: r["split"] for r in ml.stratified_split(labels.repartition(2)).collect()}
    assert a == b
    n = labels.count()
    test = [c for c, s in a.items() if s == "test"]
    assert len(test) == -(-3 * n // 10)
    for cls in (0, 1):
        ids = {r["customer_id"] for r in labels.where(F.col("is_churned") == cls).collect()}
        t = sum(1 for c in test if c in ids)
        assert (3 * len(ids)) // 10 <= t <= -(-3 * len(ids) // 10)


def test_churn_forest_quality(spark):
    ev = jobs.churn_model_evaluation(spark, SF()).first()
    assert ev["accuracy"] >= 0.97
    imp = jobs.churn_feature_importance(spark, SF()).orderBy("rank").collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert imp[0]["feature"] == "days_since_last_order"
    free = jobs.churn_model_no_recency(spark, SF()).first()
    assert 0.0 <= free["accuracy"] <= 1.0 and free["top_feature"] != "days_since_last_order"


def test_churn_scores_rank_churners_first(spark):
    scores = jobs.churn_scores(spark, SF())
    labels = ml.churn_labels(jobs._active(spark, SF()))
    pdf = scores.join(labels, "customer_id").select("churn_probability", "is_churned").toPandas()
    assert pdf["churn_probability"].between(0, 1).all()
    pos = pdf[pdf.is_churned == 1].churn_probability.to_numpy()
    neg = pdf[pdf.is_churned == 0].churn_probability.to_numpy()
    # Area under the ROC curve by pair counting (ties count half).
    order = np.sort(neg)
    below = np.searchsorted(order, pos, side="left")
    equal = np.searchsorted(order, pos, side="right") - below
    auc = (below + 0.5 * equal).sum() / (len(pos) * len(neg))
    assert auc >= 0.95


def test_empty_cluster_is_reseeded(spark):
    # Five tight groups, but one clustering start that leaves a label unused.
    rows = [(i, float(g * 10 + (i % 3) * 0.01), 0.0) for g in range(5) for i in range(g * 20, g * 20 + 20)]
    pts = spark.createDataFrame(rows, "customer_id long, a double, b double")
    assigned = pts.withColumn("ml_cluster", F.when(F.col("a") < 15, 0).when(F.col("a") < 35, 1)
                              .otherwise(2).cast("int"))
    centers = ml._centroids(assigned, ["a", "b"], 5, "ml_cluster")
    assert len(centers) == 5 and len({tuple(c) for c in centers}) == 5
    got = ml.kmeans_segments(pts, k=5, n_init=2)
    assert got.select("ml_cluster").distinct().count() == 5


def test_silhouettes_match_all_pairs(spark):
    points = ml.model_features(jobs._active(spark, os.path.join(data_root(), "odd"))).persist()
    labels = points.select("customer_id", F.when(F.col("z_total_orders") > 3, 7).otherwise(F.pmod(F.xxhash64("customer_id"), F.lit(3))).cast("int").alias("ml_cluster"))
    alone = points.agg(F.min("customer_id")).first()[0]
    labels = labels.withColumn("ml_cluster", F.when(F.col("customer_id") == alone, 9).otherwise(F.col("ml_cluster")))
    got = ml.cluster_silhouettes(points, labels).join(points, "customer_id").toPandas()
    x, lab = got[[c for c in points.columns if c != "customer_id"]].to_numpy(), got["ml_cluster"].to_numpy()
    far = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    for i in range(len(x)):
        n = (lab == lab[i]).sum()
        a = far[i, lab == lab[i]].sum() / max(1, n - 1)
        b = min(far[i, lab == k].mean() for k in np.unique(lab) if k != lab[i])
        assert abs(got["silhouette"][i] - (0 if n == 1 else (b - a) / max(a, b))) < 1e-6
    report = {r.ml_cluster: r.mean_silhouette for r in ml.silhouette_report(ml.cluster_silhouettes(points, labels)).collect()}
    assert abs(report[None] - got["silhouette"].mean()) < 1e-9 and set(report) == {None, *lab.tolist()}


def test_silhouettes_without_distances(spark):
    points = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 2.0), (4, 2.0)], "customer_id long, a double")
    for label in ("0", "customer_id % 2"):
        clusters = points.selectExpr("customer_id", f"cast({label} as int) ml_cluster")
        assert {r.silhouette for r in ml.cluster_silhouettes(points, clusters).collect()} == {0.0}


def test_drift_matches_whole_distributions(spark):
    rng = np.random.default_rng(4)
    old, new = rng.normal(0, 1, (700, 2)).round(1), rng.normal(0.3, 2, (900, 2)).round(1)
    frames = [spark.createDataFrame(x.tolist(), "a double, b double").repartition(5) for x in (old, new)]
    got = {r.feature: r for r in ml.feature_drift(*frames, ["a", "b"]).collect()}
    for i, c in enumerate("ab"):
        every = np.unique(np.r_[old[:, i], new[:, i]])
        gap = max(abs((old[:, i] <= v).mean() - (new[:, i] <= v).mean()) for v in every)
        assert abs(got[c].distribution_shift - gap) < 1e-12
        assert abs(got[c].trained_mean - old[:, i].mean()) < 1e-9 and abs(got[c].later_mean - new[:, i].mean()) < 1e-9


def test_saved_forest_scores_a_later_snapshot(spark):
    drift = jobs.churn_model_drift(spark, SF()).collect()
    assert {r.feature for r in drift} == set(ml.CHURN_FEATURES) and len({r.accuracy for r in drift}) == 1
    cut = spark.table("churn_drift_report").select("trained_threshold", "later_threshold").first()
    feed = read_table(spark, SF(), "purchase_feed")
    t = load_tables(spark, SF())
    later = features.active_customers(features.customer_features(t.replace(purchases=cleaning.upsert_feed(t.purchases, parse_feed(feed))), jobs.AS_OF))
    days = np.array([r[0] for r in later.select("days_since_last_order").collect()])
    same = ((days > cut[0]) == (days > cut[1])).mean()
    assert abs(drift[0].accuracy - same) <= 0.03
    before = ml.latest_churn_model(spark, jobs._model_root(spark, SF())).uid
    jobs.churn_model_drift(spark, SF())
    assert ml.latest_churn_model(spark, jobs._model_root(spark, SF())).uid == before


def test_forest_input_has_no_more_partitions_than_needed(spark, monkeypatch):
    """Each partition sends the statistics of every tree node, so their number sets the cost."""
    seen, fit = [], ml.RandomForestClassifier.fit
    monkeypatch.setattr(ml.RandomForestClassifier, "fit", lambda self, data: seen.append(data.rdd.getNumPartitions()) or fit(self, data))
    most = spark.sparkContext.defaultParallelism
    rows = spark.range(400).selectExpr("id customer_id", "cast(id % 20 as double) x", "int(id % 20 > 9) is_churned").repartition(3 * most)
    ml.train_churn_model(rows, ["x"], num_trees=2, max_depth=2)
    assert seen == [most]


def test_churn_models_cache_only_what_they_learn_from(spark, monkeypatch):
    monkeypatch.setattr(ml, "train_churn_model", lambda *_: None)
    run = jobs._ChurnRun(spark, SF())
    run.release()
    assert run.active.columns == ["customer_id", *ml.CHURN_FEATURES]

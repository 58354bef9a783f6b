"""The text operators applied to whole tables of a data folder.

Every function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``benchmark.parquet`` and
``labels.parquet``, and returns one result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import collocations, decontaminate, jaccard_join, language, packing, secrets, sharding, suffix_dedup, topk, toxicity, url_filter, warc

#: Host and path rules for web pages.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to: 4-word shingles, 85 percent alike."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"), width=4, share=85)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a third of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(documents, _table(spark, folder, "labels").where(_fold(3) != 1))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_spans")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(F.coalesce(finite, F.lit(False)))
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk.largest_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in training sequences of 2048 tokens, none with two near-duplicates: 5-word shingles, 80 percent alike."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source")
    groups = jaccard_join.near_duplicates(documents.select(packing.row_key().alias("doc_id"), "text"), width=5, share=80)
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("cluster")).distinct()
    return packing.pack_documents(documents, capacity=2048, clusters=groups)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read these back and list their records."""
    manifest = warc.write_archives(_table(spark, folder, "pages"), least_bytes=1000)
    return warc.read_archives(manifest, content=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each common kind, and where all of them are."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles that leave out a quarter of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    known = language.learn_languages(documents.where(F.coalesce(_fold(4) != 2, F.lit(True))))
    judged = language.identify_languages(documents.select("doc_id", "text"), known)
    return judged.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    kept = suffix_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_passages(documents, _table(spark, folder, "benchmark"), width=13, least_percent=5)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and the shard it would have among 25."""
    rows = _table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = rows.select("doc_id", (F.octet_length(text) + F.lit(8).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(rows, 24).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language in the documents."""
    return collocations.collocations(_table(spark, folder, "documents"), least=100, longest=5, top=2000)

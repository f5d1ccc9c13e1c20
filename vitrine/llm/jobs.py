"""Jobs over the tables of a data folder: pages, documents, benchmark items and labels.

Each takes ``(spark, data_dir)`` and returns one row for each row of its table unless it
says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    decontamination,
    filter_audit,
    html_extraction,
    lexical_search,
    license_scan,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from vitrine.workspace import run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
#: One in so many documents is held out when toxicity is learned.
HELD_OUT_SHARE = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page and its length in code points."""
    found = html_extraction.extract_articles(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of every document lie in training sequences; one row for each piece."""
    pieces = packing.pack(read(spark, data_dir, "documents"), tokenizer_path(), with_ids=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, and its place there, with shards of near-equal bytes."""
    placed = sharding.shard_documents(read(spark, data_dir, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items; one row for each document and item."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.simhash_components(read(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases."""
    found = license_scan.scan_licenses(read(spark, data_dir, "documents"))
    base = F.filter("places", lambda p: p["base"])

    def labels(places: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(base, lambda p: p["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels("places").alias("labels"),
        F.col("near").alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned without the held-out fifth."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    held_out = F.crc32(key) % HELD_OUT_SHARE == 0
    grammar = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.score_documents(docs, grammar)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of credentials in every document, counted by kind, with a digest of the base kinds."""
    found = secret_scan.scan_history(read(spark, data_dir, "documents"), run_dir(spark, "secret-ledger"))
    kinds = ("assign", "access", "hex")

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure on every document, and whether it is kept."""
    judged = quality_rules.judge(read(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        F.col("broken_rule").isNull().alias("kept"),
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return lexical_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    mixed = mixing.plan_mix(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "passage")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove per language, in every order in which they may run."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))

"""Each operator over a whole sample folder, with digests of what it returns.

Every function takes the session and a folder with ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.decontamination import find_leaks
from basketry.llm.fill_in_middle import fill_in_middle, restore_text
from basketry.llm.filter_audit import audit_filters
from basketry.llm.html_text import extract_text
from basketry.llm.language_id import identify_languages, train_language_model
from basketry.llm.license_scan import find_licenses
from basketry.llm.line_dedup import line_verdicts
from basketry.llm.ngram_join import ngram_components
from basketry.llm.packing import pack_documents
from basketry.llm.quality_rules import judge_documents
from basketry.llm.secret_scan import BASE_KINDS, scan_secrets
from basketry.llm.sharding import hilbert_shards


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles and the smallest id of its group of near copies."""
    return ngram_components(_documents(spark, data_dir))


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and slot on the Hilbert curve; shards differ by at most one row."""
    shards = hilbert_shards(_documents(spark, data_dir))
    first = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    out = shards.withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))
    return out.select(*first, *[c for c in out.columns if c not in first])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets: counts of the kinds without a checksum, their digest, and all spans."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return scan_secrets(_documents(spark, data_dir)).select(
        "doc_id", *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test item that a document holds, question and answer."""
    return find_leaks(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each piece of a document's tokens, with a digest of its ids; every piece is a sequence."""
    return pack_documents(_documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and whether it is kept."""
    out = judge_documents(_documents(spark, data_dir))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, "distance")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of each document, its group of similar lines and whether it stays."""
    return line_verdicts(_documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; a fifth of the documents, by id, is held out of training."""
    docs = _documents(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = train_language_model(docs.where(fold != 0).select("text", "lang"))
    out = identify_languages(docs, model)
    return out.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's main text and its length."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes at each step of every order, per language."""
    return audit_filters(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def rearranged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fill-in-the-middle form, with digests of the output and of the text restored from it."""
    restored = restore_text(F.col("output"), F.col("form"))
    return fill_in_middle(_documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's license labels and where its license phrases stand."""
    found = find_licenses(_documents(spark, data_dir))
    joined = [F.array_join(c, ",").alias(name) for c, name in (("phrase_labels", "base_labels"), ("labels", "labels"))]
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word", *joined, "score", "spans")

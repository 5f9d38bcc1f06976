"""Jobs over a folder with the tables documents, pages, benchmark and labels, one Parquet dataset each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import (
    byte_pairs,
    decontamination,
    fingerprints,
    licenses,
    passages,
    quality_rules,
    sampled_pieces,
    site_quality,
    surrogates,
    url_filter,
    warc,
)
from ordersmith.session import checkpoint_root, fresh_folder

URL_RULES = (
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
)
#: Passages are windows of this many words, near duplicates fingerprints this many bits apart.
PASSAGE_WORDS = 35
FINGERPRINT_SHINGLE = 3
FINGERPRINT_BITS = 3
#: Key of the surrogates when the caller gives none; a production run passes its own secret.
DEFAULT_KEY = "ordersmith"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def piece_model(folder: str | None = None) -> str:
    """Path of the SentencePiece model in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_ranks(folder: str | None = None) -> str:
    """Path of the byte-level BPE ranks in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words, removed words and the digest of what is left of each document without repeated passages."""
    found = passages.repeated_passages(_table(spark, source_dir, "documents"), PASSAGE_WORDS)
    kept = passages.without_passages(found, PASSAGE_WORDS)
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict for the url of each page."""
    found = url_filter.judge_urls(_table(spark, source_dir, "pages"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "distrust_share")


def sampled_encoding(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sampled SentencePiece ids of each document, and whether they decode to the very text."""
    with open(piece_model(tokenizer_dir), "rb") as file:
        model = file.read()
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    decoded = sampled_pieces.decode_documents(sampled_pieces.encode_documents(docs, model), model)
    return decoded.select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless")
    )


def byte_pair_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of the byte-level BPE ids of each document, and the digest of what they decode to."""
    with open(byte_ranks(tokenizer_dir), "rb") as file:
        ranks = file.read()
    docs = _table(spark, source_dir, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks).drop("text"), ranks)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan(_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")


def surrogate_texts(spark: SparkSession, source_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Documents with personal data replaced by surrogates."""
    return replace_personal_data(_table(spark, source_dir, "documents"), key).select("doc_id", "text", "n_entities")


def replace_personal_data(docs: DataFrame, key: str = DEFAULT_KEY, text_col: str = "text") -> DataFrame:
    checkpoint_root(docs.sparkSession)
    return surrogates.replace_entities(docs, surrogates.distinct_key(docs, key, text_col), text_col)


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages written as WARC archives into the shared work folder and read back, one row per record."""
    folder = fresh_folder(spark, "warc")
    archives = warc.write_archives(warc.with_revisits(_table(spark, source_dir, "pages")), folder)
    response = F.col("record_type") == "response"
    return warc.read_archives(archives, folder).select(
        "page_id",
        F.when(response, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the verdict of the base rules and the learned ones for each document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, _table(spark, source_dir, "labels")).select(
        "doc_id", *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "base_failed", "kept", "rule"
    )


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return quality_rules.judge(docs, quality_rules.rules_from_labels(docs, labels))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of each document from its text and the record of its source and language there."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    return site_quality.judge_documents(docs, labels, "source", "lang").withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of each document; groups are linked by fingerprints a few bits apart."""
    checkpoint_root(spark)
    prints = fingerprints.with_fingerprints(_table(spark, source_dir, "documents"), FINGERPRINT_SHINGLE).checkpoint()
    groups = fingerprints.near_groups(prints, FINGERPRINT_BITS)
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, F.lit("0"))).alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item, its place and the similarity."""
    return decontamination.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))

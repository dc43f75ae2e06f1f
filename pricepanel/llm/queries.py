"""Queries that run each corpus operator with default settings on a table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.chat import format_chats
from pricepanel.llm.decontamination import contamination_report
from pricepanel.llm.line_dedup import dedup_lines
from pricepanel.llm.lm_scoring import score_texts, train_language_model
from pricepanel.llm.packing import estimate_lane_count, pack_pieces
from pricepanel.llm.quality import quality_report
from pricepanel.llm.sharding import assign_shards
from pricepanel.llm.simhash import near_duplicate_groups
from pricepanel.llm.substring_dedup import remove_repeated_words
from pricepanel.llm.suffix_dedup import remove_repeated_bytes
from pricepanel.llm.tokenizing import tokenize_into_pieces
from pricepanel.sources.storage import join_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` Parquet table."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def tokenize_with_defaults(docs: DataFrame) -> DataFrame:
    """Return checksummed 2,048-token pieces, using the word tokenizer in ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenize_into_pieces(docs, tokenizer_file, by_word=True).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_corpus_table(spark, data_dir), n_shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir)).withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a passage of a benchmark item, and of which."""
    return contamination_report(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on an 80% split."""
    docs = read_corpus_table(spark, data_dir)
    held_out = F.expr("crc32(binary(string(doc_id))) % 5 <=> 1")
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles in each conversation and format it as ChatML."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    docs = read_corpus_table(spark, data_dir)
    return pack_pieces(
        tokenize_with_defaults(docs).drop("ids"), estimate_lane_count(docs)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from the documents, keeping the first occurrence."""
    return dedup_lines(read_corpus_table(spark, data_dir))


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remainder."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters."""
    return quality_report(read_corpus_table(spark, data_dir))


def deduplicated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 50-word windows and hash the remainder."""
    return remove_repeated_words(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )

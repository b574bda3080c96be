"""Corpus processing jobs over a data directory with `documents`, `labels`, `benchmark` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from buyerpulse.llm.decontamination import find_contamination
from buyerpulse.llm.documents import read_corpus_table
from buyerpulse.llm.line_dedup import delete_repeated_lines
from buyerpulse.llm.lm_scoring import score_texts
from buyerpulse.llm.near_dedup import find_near_duplicate_groups
from buyerpulse.llm.neighbours import BitIndex
from buyerpulse.llm.packing import split_into_pieces, pack_pieces
from buyerpulse.llm.quality import classify_quality
from buyerpulse.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from buyerpulse.llm.substring_dedup import remove_repeated_passages


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with their positions."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    return delete_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate passages (50+ bytes) and a digest of the remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and its quality filter result."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return classify_quality(
        _read_documents(spark, data_dir),
        select_trusted_ids(labels),
        toxic=select_toxic_ids(labels),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each vector whose id is divisible by `every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return BitIndex.build(vectors).search(vectors.filter(col("vec_id") % every == 0), k)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split of the corpus."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(_read_documents(spark, data_dir), held_out)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets in each document, with counts and a digest of the pattern-based matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents, replacing each piece's token ids with a checksum to avoid shuffling them."""
    return pack_pieces(
        split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled high quality and not labelled toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def select_toxic_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled toxic."""
    return labels.filter("toxic = 1").select("doc_id")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")

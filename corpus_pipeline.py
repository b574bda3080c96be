"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Every stage except the last returns the retained documents with their input schema. Rows with a null id are dropped,
rows are deduplicated by id, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from buyerpulse.llm.decontamination import drop_contaminated
from buyerpulse.llm.documents import read_corpus_table
from buyerpulse.llm.jobs import (
    build_packing_manifest,
    select_toxic_ids,
    select_trusted_ids,
)
from buyerpulse.llm.line_dedup import drop_repeated_lines
from buyerpulse.llm.near_dedup import drop_near_duplicates
from buyerpulse.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from buyerpulse.llm.quality import drop_low_quality
from buyerpulse.session import build_session
from buyerpulse.sinks.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those classified as low quality or toxic based on the labelled examples."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(
        docs, select_trusted_ids(labels), toxic=select_toxic_ids(labels)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that become empty as a result."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the manifest that assigns each document piece a position in a 1,024-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Run the stages in order on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_training_set(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the retained `documents` and their packed `sequences` of token ids to a new directory."""
    docs = run(spark, data_dir, STAGES[:-1])
    docs.write.parquet(f"{out_dir}/documents")
    assemble_sequences(pack_pieces(split_into_pieces(docs))).write.parquet(
        f"{out_dir}/sequences"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "out_dir", help="a new folder for the kept documents and the sequences"
    )
    chosen = parser.parse_args()
    write_training_set(build_session(), chosen.data_dir, chosen.out_dir)

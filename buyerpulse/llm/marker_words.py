"""Marker words for toxicity detection. Toxic documents may be fluent, so perplexity alone does not identify them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    ln,
    lower,
    min_by,
    regexp_extract_all,
    size,
    try_divide,
    when,
)

from buyerpulse.operators.relational import compute_once
from buyerpulse.sinks.scratch import materialize

_SHINGLE_WORDS = 5


def learn_markers(
    toxic: DataFrame, trusted: DataFrame, lift: float = 20.0, min_evidence: float = 7.0
) -> list[str]:
    """Return the words that are far more common in toxic documents than in trusted ones.

    Both inputs have `doc_id`, `text` and `lang`, and the caller must limit their size. A word's evidence is the
    log-likelihood ratio of a relative document frequency of `lift` versus one, so the false positive rate per word is
    at most about exp(-`min_evidence`). Documents are compared within each language, and a language with only one class
    contributes no evidence. Near-duplicates with the same minimum shingle hash (MinHash) are counted once.
    """
    examples = toxic.withColumn("toxic", lit(True)).unionByName(
        trusted.withColumn("toxic", lit(False))
    )
    examples = _with_words(examples).withColumn("lang", coalesce("lang", lit("")))
    minhash = expr(
        f"array_min(transform(words, (_, place) -> xxhash64(slice(words, place + 1, {_SHINGLE_WORDS}))))"
    )
    groups = examples.withColumn("size", size(array_distinct("words"))).groupBy(
        "lang", "toxic", minhash.alias("key")
    )
    deduped_df = materialize(
        groups.agg(
            F.min("doc_id").alias("doc_id"), min_by("size", "doc_id").alias("size")
        )
    )

    base_rates = deduped_df.groupBy("lang").agg(
        expr("try_divide(sum(if(toxic, size, 0)), sum(size))").alias("share")
    )
    words_df = examples.join(deduped_df, ["doc_id", "toxic"], "left_semi")
    words_df = words_df.select(
        "lang", "toxic", explode(array_distinct("words")).alias("word")
    ).join(base_rates, "lang")
    evidence = ln(
        when(col("toxic"), lift).otherwise(1.0) / (1 + (lift - 1) * col("share"))
    )
    markers = (
        words_df.groupBy("word")
        .agg(F.sum(evidence).alias("evidence"))
        .filter(col("evidence") >= min_evidence)
    )
    return sorted(row.word for row in markers.collect())


def compute_marker_ratios(
    docs: DataFrame, markers: list[str], min_matches: int = 2
) -> DataFrame:
    """Return `doc_id` and `marker_share` (markers / total words) for documents with at least `min_matches` matches."""
    n_matches = size(F.filter("words", lambda word: word.isin(markers)))
    counts_df = _with_words(docs.filter(lit(bool(markers)))).select(
        "doc_id", array(n_matches, size("words")).alias("n")
    )
    n_matches, n_words = col("n")[0], col("n")[1]
    flagged_df = compute_once(counts_df, "n", col("n")).filter(n_matches >= min_matches)
    return flagged_df.select(
        "doc_id", try_divide(n_matches, n_words).alias("marker_share")
    )


def _with_words(docs: DataFrame) -> DataFrame:
    """Add a `words` column of lowercase alphanumeric tokens, so adjacent punctuation does not prevent a match."""
    return docs.withColumn(
        "words", regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )

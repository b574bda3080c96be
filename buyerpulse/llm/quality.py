"""Quality filter that drops documents with unusually high perplexity under a language model trained on trusted text."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    every,
    expr,
    greatest,
    lit,
    octet_length,
    when,
    xxhash64,
)

from buyerpulse.llm.documents import deduplicate_by_key, texts
from buyerpulse.llm.kneser_ney import KneserNeyModel
from buyerpulse.llm.marker_words import learn_markers, compute_marker_ratios
from buyerpulse.llm.storage import store
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sources.tables import create_local_dataframe

# Metrics are rounded up into this many bins per unit, so that a quantile needs only a small histogram.
_BINS = 1000
_TRAINING_BYTES_PER_TASK = 1 << 20


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    quantile: float = 0.99,
    tolerance: float = 2.0,
    min_calibration: int = 20,
    max_repeats: int | None = 2,
    max_training_documents: int = 10_000,
    max_training_bytes: int = 16 << 20,
    toxic: DataFrame | None = None,
    min_toxicity_threshold: float = 0.005,
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `max_perplexity`, `keep` and `toxic` for every document.

    `trusted` holds the `doc_id` of known-good documents. A Kneser-Ney model is trained on a hash-based sample of up to
    half of them, capped by `max_training_documents` and `max_training_bytes`. The rest are held out for calibration:
    a document is kept if its perplexity is at most `tolerance` times the held-out `quantile` for its language, so the
    rejection rate follows data quality rather than being fixed. A null language is its own group. Languages with fewer
    than `min_calibration` held-out documents use the global threshold; if there are too few overall, none is applied.

    N-gram models give repeated words high probability, so a word counts as unknown after `max_repeats` in a row.
    A null or blank text is scored as a single end token and is always rejected.

    `toxic` optionally holds the `doc_id` of known-toxic documents, which are excluded from the trusted set. Marker
    words are learned from a sample of them with the same caps. A document is toxic, and rejected regardless of
    perplexity, if it has at least two marker occurrences and its marker ratio exceeds both `min_toxicity_threshold`
    and a threshold calibrated like the perplexity one. Without toxic examples, no document is flagged.
    """
    docs = texts(docs, col("lang"))
    labels = trusted.select("doc_id", lit(True).alias("trusted"))
    if toxic is not None:
        labels = labels.union(toxic.select("doc_id", lit(False)))
    metadata = docs.select(
        "doc_id",
        "lang",
        octet_length("text").alias("size"),
        xxhash64("text").alias("draw"),
    )
    metadata = materialize(
        metadata.join(
            labels.groupBy("doc_id").agg(every("trusted").alias("trusted")),
            "doc_id",
            "left",
        )
    )

    # Duplicate texts share a hash, so no copy of a training text leaks into the calibration set.
    sample_limits = max_training_documents, max_training_bytes
    training_docs, is_held_out = _sample_documents(
        docs, metadata.filter("trusted AND draw < 0"), *sample_limits
    )
    markers = (
        []
        if toxic is None
        else learn_markers(
            _sample_documents(docs, metadata.filter("NOT trusted"), *sample_limits)[0],
            training_docs,
        )
    )
    scores = metadata.join(
        materialize(compute_marker_ratios(docs, markers)), "doc_id", "left"
    ).fillna({"marker_share": 0.0})
    scores = scores.join(
        KneserNeyModel.fit(training_docs, order).score(docs, max_repeats), "doc_id"
    )
    scores = store(
        scores.withColumn("surprise", -col("log_probability") / col("n_tokens")),
        metadata.count(),
    )

    def calibration_quantile(metric: str) -> Column:
        value = expr(
            f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY ceil({metric} * {_BINS}) / {_BINS})"
        )
        return when(count("*") >= min_calibration, value).alias(f"usual_{metric}")

    held_out = scores.filter("trusted").filter(is_held_out)
    quantile_exprs = [
        calibration_quantile("surprise"),
        calibration_quantile("marker_share"),
    ]
    lang_quantiles = materialize(
        held_out.groupBy(col("lang").alias("limit_lang")).agg(*quantile_exprs)
    )
    global_quantiles = held_out.agg(*quantile_exprs).first().asDict()
    baseline_log_perplexity, baseline_marker_ratio = (
        coalesce(name, lit(value)) for name, value in global_quantiles.items()
    )
    perplexity = F.pow(10.0, "surprise")
    max_perplexity = tolerance * F.pow(10.0, baseline_log_perplexity)
    is_fluent = (col("n_tokens") > 1) & coalesce(
        perplexity <= max_perplexity, lit(True)
    )
    is_toxic = col("marker_share") > greatest(
        tolerance * baseline_marker_ratio, lit(min_toxicity_threshold)
    )
    return scores.join(
        lang_quantiles, col("lang").eqNullSafe(col("limit_lang")), "left"
    ).select(
        "doc_id",
        "lang",
        "n_tokens",
        perplexity.alias("perplexity"),
        max_perplexity.alias("max_perplexity"),
        (is_fluent & ~is_toxic).alias("keep"),
        is_toxic.alias("toxic"),
    )


def drop_low_quality(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """Return the documents that pass `classify_quality`, preserving all columns."""
    rejected = classify_quality(docs, trusted, **options).filter("NOT keep")
    return deduplicate_by_key(docs).join(
        rejected.select("doc_id"), "doc_id", "left_anti"
    )


def _sample_documents(
    docs: DataFrame, metadata: DataFrame, max_documents: int, max_bytes: int
) -> tuple[DataFrame, Column]:
    """Sample the distinct texts listed in `metadata` in ascending hash order, up to the document and byte limits.

    Returns the sample and a predicate matching all rows with a higher hash.
    """
    candidates = (
        metadata.filter(col("size") <= max_bytes)
        .groupBy("draw", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    rows = candidates.orderBy("draw", "doc_id").limit(max_documents).collect()
    rows = rows[
        : sum(
            cumulative_bytes <= max_bytes
            for cumulative_bytes in accumulate(row.size for row in rows)
        )
    ]
    sampled_ids = create_local_dataframe(
        docs.sparkSession, [(row.doc_id,) for row in rows], "doc_id long"
    )
    num_partitions = sum(row.size for row in rows) // _TRAINING_BYTES_PER_TASK + 1
    sample = docs.join(broadcast(sampled_ids), "doc_id", "left_semi").repartition(
        num_partitions, "doc_id"
    )
    return materialize(sample), col("draw") > rows[-1].draw if rows else lit(True)

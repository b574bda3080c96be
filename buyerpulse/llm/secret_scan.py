"""Detect credentials in text, using regex patterns for known formats and randomness tests for other strings."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    create_map,
    explode,
    greatest,
    length,
    lit,
    log10,
    try_element_at,
)

from buyerpulse.llm.documents import texts
from buyerpulse.llm.randomness import run_randomness_tests
from buyerpulse.sinks.scratch import materialize

# Regex patterns for known secret formats, keyed by kind.
SECRET_PATTERNS = {
    "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
RANDOM_KIND = "random"
_MIN_VALUE_LENGTH = 12
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,})={0,2}")
_WORDS_OR_NUMBERS = re.compile(r"(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?(?:[+/_-]|\Z))++")
# Histogram bins per power of ten, and the lower bound to which p-values are clamped.
_BINS, _SMALLEST_P = 20, 1e-30
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encoding": pa.string(),
        "p_value": pa.float64(),
    }
)


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return `doc_id` and the detected secret `spans` for every document; a null or empty text has no spans.

    Each span has a `kind`, a `start` and an exclusive `end`, in code points. Spans are ordered by start, then by kind
    in the order below. Spans of different kinds may overlap.

    - `assign`: a password, secret, token or API key that is assigned a value of 12 or more characters.
    - `access`: a cloud access key id.
    - `hex`: 16 or more lowercase hexadecimal digits.
    - `random`: 16 or more characters of one encoding that pass the randomness tests, with `encoding` and `p_value`.
      Plain words and numbers, and delimited sequences of them, are not tested.

    The Benjamini-Hochberg procedure is applied to all candidates in the corpus, stratified by encoding and
    power-of-two length range, so the many short, inconclusive identifiers do not reduce the power to detect long keys.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                sorted(_find_spans(text.as_py()), key=lambda span: span[1])
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                }
            )

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, encoding: string, p_value: double>>"
    candidates = materialize(texts(docs).mapInArrow(scan_batches, schema))
    cutoffs = _compute_fdr_cutoffs(
        candidates.select(explode("spans").alias("span")), false_discovery_rate
    )

    def is_secret(span: Column) -> Column:
        return (span["kind"] != RANDOM_KIND) | (
            _p_value_bin(span) <= try_element_at(cutoffs, _stratum(span))
        )

    return candidates.withColumn("spans", F.filter("spans", is_secret))


def _find_spans(text: str) -> Iterator[tuple]:
    for kind, pattern in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if kind != "assign" or len(match["value"]) >= _MIN_VALUE_LENGTH:
                yield kind, *match.span(), None, None
    for match in _CANDIDATE.finditer(text):
        if not _WORDS_OR_NUMBERS.fullmatch(match[1]) and (
            result := run_randomness_tests(match[1])
        ):
            yield RANDOM_KIND, *match.span(), result.encoding, result.p_value


def _stratum(span: Column) -> Column:
    return concat_ws(" ", span["encoding"], length(F.bin(span["end"] - span["start"])))


def _p_value_bin(span: Column) -> Column:
    return ceil(log10(greatest(span["p_value"], lit(_SMALLEST_P))) * _BINS)


def _compute_fdr_cutoffs(spans: DataFrame, fdr: float) -> Column:
    """Return a map from each stratum to its highest significant p-value bin. There are at most a few hundred strata."""
    span = col("span")
    stratum_window = Window.partitionBy("stratum")
    tested_spans = spans.filter(span["kind"] == RANDOM_KIND)
    bin_counts = tested_spans.groupBy(
        _stratum(span).alias("stratum"), _p_value_bin(span).alias("bin")
    ).count()
    cumulative_fraction = F.sum("count").over(stratum_window.orderBy("bin")) / F.sum(
        "count"
    ).over(stratum_window)
    significant_bins = bin_counts.withColumn("share", cumulative_fraction).filter(
        F.pow(10.0, col("bin") / _BINS) <= fdr * col("share")
    )
    cutoffs = significant_bins.groupBy("stratum").agg(F.max("bin")).collect()
    return create_map(*(lit(value) for row in cutoffs for value in row)).cast(
        "map<string, long>"
    )

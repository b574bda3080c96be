"""Describe and evaluate a fitted topic model: term weights, keywords, labels and held-out perplexity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    ln,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    zip_with,
)

from buyerpulse.functions.text import append_bigrams
from buyerpulse.operators.relational import drop_blank_rows, top_k
from buyerpulse.sinks.scratch import materialize
from buyerpulse.topics.corpus import KEYWORDS, modelled_sizes, token_list
from buyerpulse.topics.lda import LDA

TOPIC_KEY = ["category", "lda_topic"]
LABEL_KEYWORDS = 3


def _probabilities() -> Column:
    return zip_with("counts", "totals", lambda count, total: count / total)


def term_weights(model: DataFrame) -> DataFrame:
    """Return one row per category, topic and term, with the term's probability within the topic as `weight`."""
    weights = model.select(
        "category", "term", posexplode(_probabilities()).alias("lda_topic", "weight")
    )
    return weights.select(*TOPIC_KEY, "term", "weight")


def describe_topics(
    model: DataFrame, names: DataFrame | None = None, keywords: int = KEYWORDS
) -> DataFrame:
    """Return each topic's top `terms`, their `weights`, a comma-separated `keywords` string and a `topic_label`.

    The label comes from `names`, a DataFrame of (category, lda_topic, topic_label), and defaults to the top keywords.
    """
    top_terms = top_k(
        term_weights(model), TOPIC_KEY, [desc("weight"), "term"], keywords, "place"
    )
    ranked = sort_array(collect_list(struct("place", "term", "weight")))
    topics = top_terms.groupBy(*TOPIC_KEY).agg(
        ranked["term"].alias("terms"), ranked["weight"].alias("weights")
    )
    label = array_join(F.slice("terms", 1, LABEL_KEYWORDS), ", ")
    topics = topics.withColumns(
        {"keywords": array_join("terms", ", "), "topic_label": label}
    )
    return (
        topics if names is None else apply_topic_names(topics, names).drop("is_named")
    )


def apply_topic_names(df: DataFrame, names: DataFrame | str) -> DataFrame:
    """Override each row's `topic_label` with its topic's name, if any, and add an `is_named` flag.

    `names` is a DataFrame or Parquet path with (category, lda_topic, topic_label). Duplicates use the minimum name.
    """
    names = df.sparkSession.read.parquet(names) if isinstance(names, str) else names
    name_lookup = (
        drop_blank_rows(names, "topic_label")
        .groupBy(*TOPIC_KEY)
        .agg(F.min("topic_label").alias("_name"))
    )
    joined = df.join(materialize(name_lookup), TOPIC_KEY, "left")
    joined = joined.withColumn("topic_label", coalesce("_name", "topic_label"))
    return joined.select(*df.columns, col("_name").isNotNull().alias("is_named"))


def attach_keywords(df: DataFrame, topics: DataFrame) -> DataFrame:
    """Add `lda_topic_keywords` and `topic_label` to each row by joining a stored `describe_topics` table."""
    topic_lookup = topics.select(
        *TOPIC_KEY, col("keywords").alias("lda_topic_keywords"), "topic_label"
    )
    return df.join(topic_lookup, TOPIC_KEY)


def completion_scores(
    held_out: DataFrame, model: DataFrame, id_cols: Sequence[str], num_topics: int
) -> DataFrame:
    """Score document completion per category: predict the second half of each held-out review from its first half.

    Lower `perplexity` is better. Scores are comparable between models with the same vocabulary.
    """
    tokens = token_list()
    midpoint = shiftright(size(tokens), 1)
    split_documents = held_out.select(
        "category",
        *id_cols,
        array_join(F.slice(tokens, 1, midpoint), " ").alias("tokens"),
        append_bigrams(F.slice(tokens, midpoint + 1, size(tokens))).alias("withheld"),
    )
    mixtures = LDA(num_topics).infer(
        split_documents, id_cols, modelled_sizes(held_out, model), model
    )
    held_out_terms = mixtures.select(
        "category", "mixture", explode("withheld").alias("term")
    )
    probability = sum(
        col("mixture")[k] * col("counts")[k] / col("totals")[k]
        for k in range(num_topics)
    )
    return (
        held_out_terms.join(model, ["category", "term"])
        .groupBy("category")
        .agg(
            F.count("*").alias("held_out_terms"),
            exp(-avg(ln(probability))).alias("perplexity"),
        )
    )

"""Topic modelling stage: tag categorised reviews with their dominant topic and infer topic names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, min_by, split, struct

from buyerpulse.operators.relational import drop_blank_rows, union_all
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sources.stop_lists import StopLists
from buyerpulse.topics.corpus import (
    Corpus,
    TopicSettings,
    document_terms,
    is_document,
    topic_documents,
)
from buyerpulse.topics.describe import TOPIC_KEY, attach_keywords, describe_topics
from buyerpulse.topics.lda import LDA

TOPIC_COLUMNS = (
    "lda_text",
    "lda_topic",
    "lda_topic_confidence",
    "lda_topic_keywords",
    "topic_label",
)


def tag_reviews(
    reviews: DataFrame,
    row_id: Sequence[str],
    stop_lists: StopLists,
    outputs: Outputs,
    seed: int = 42,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Return the reviews in eligible categories with the `TOPIC_COLUMNS` added.

    Also saves the model, each category's `review_topics`, and the `skipped_categories` with their skip reasons.
    """
    corpus = Corpus.of(topic_documents(reviews, stop_lists), row_id, settings)
    lda = LDA(settings.topics, seed=seed)
    model = outputs.save("review_topic_model", lda.fit(corpus))
    topics = describe_topics(model, keywords=settings.keywords)
    topics, _ = outputs.save_all(
        {"review_topics": topics, "skipped_categories": corpus.skipped()}
    )
    tagged = attach_keywords(
        lda.infer(corpus.documents, row_id, corpus.eligible(), model), topics
    )
    return tagged.select(*reviews.columns, *TOPIC_COLUMNS)


def union_untagged_reviews(tagged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union the output of `tag_reviews` with the `reviews` it skipped, which get a null topic.

    Either all or none of a category's documents are tagged, so an anti-join on category avoids a shuffle by review key.
    """
    tagged_categories = materialize(
        tagged.select(col("category").alias("_modelled")).distinct()
    )
    return union_all(
        tagged,
        reviews.join(
            tagged_categories,
            is_document() & (col("category") == col("_modelled")),
            "anti",
        ),
    )


def infer_topic_names(
    tagged: DataFrame, examples: DataFrame, stop_lists: StopLists
) -> DataFrame:
    """Assign each topic the `topic_label` whose cleaned example reviews in the same category use its keywords most.

    Ties go to the label that sorts first. Topics whose keywords appear in no example are omitted.
    """
    documents = topic_documents(drop_blank_rows(examples, "topic_label"), stop_lists)
    example_terms = documents.select(
        "category", "topic_label", explode(document_terms()).alias("term")
    )
    topics = tagged.select(*TOPIC_KEY, "lda_topic_keywords").distinct()
    keywords = materialize(
        topics.select(
            *TOPIC_KEY, explode(split("lda_topic_keywords", ", ")).alias("term")
        )
    )
    match_counts = (
        example_terms.join(keywords, ["category", "term"])
        .groupBy(*TOPIC_KEY, "topic_label")
        .count()
    )
    top_label = min_by("topic_label", struct(-col("count"), "topic_label"))
    return match_counts.groupBy(*TOPIC_KEY).agg(top_label.alias("topic_label"))

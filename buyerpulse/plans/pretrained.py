"""Jobs that run user-supplied pretrained models, each loaded from a directory; see `buyerpulse.models.neural`.

Text longer than a model's context window is processed in chunks rather than truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, md5

from buyerpulse.functions.text import combine_text, is_blank
from buyerpulse.models.neural import (
    EntailmentScorer,
    NeuralSentimentScorer,
    OnnxModel,
    SentenceEncoder,
)
from buyerpulse.operators.relational import repartition_for_parallelism, union_all
from buyerpulse.operators.sentiment import score_sentiment
from buyerpulse.plans.inputs import Inputs
from buyerpulse.plans.reviews import classify_product_names
from buyerpulse.plans.search import build_vector_index
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sources.responses import ENTRY_KEY, NEWS, POSTS, PRODUCTS, Feed

# Text columns to concatenate for each feed; the first is the title.
_TEXT_FIELDS = {
    NEWS: ["title", "description", "content"],
    POSTS: ["title", "selftext"],
    PRODUCTS: ["review_title", "review_text"],
}


def _score_feed(inputs: Inputs, feed: Feed, scorer: NeuralSentimentScorer) -> DataFrame:
    fields = _TEXT_FIELDS[feed]
    key = ("asin", md5("review_text")) if feed == PRODUCTS else ENTRY_KEY
    df = repartition_for_parallelism(
        inputs.fetched(feed).withColumn("item_id", concat_ws(":", *key)),
        "run_id",
        "item_id",
    )
    scored_df = score_sentiment(
        df,
        combine_text(". ", *fields),
        scorer,
        blank=is_blank(combine_text("", *fields)),
    )
    return scored_df.select(
        lit(feed.name).alias("feed"),
        "run_id",
        "item_id",
        "category",
        col(fields[0]).alias("title"),
        "sentiment_label",
        "sentiment_score",
        "sentiment_numeric",
    )


def pretrained_sentiment_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str,
    post_model_dir: str | None = None
) -> DataFrame:
    """Score all articles, posts and product API reviews with a three-class model. Posts can use a separate model."""
    inputs = Inputs(spark, data_dir)
    scorer = NeuralSentimentScorer(OnnxModel(spark, model_dir))
    post_scorer = (
        NeuralSentimentScorer(OnnxModel(spark, post_model_dir))
        if post_model_dir
        else scorer
    )
    scores = union_all(
        *[
            _score_feed(inputs, feed, post_scorer if feed == POSTS else scorer)
            for feed in _TEXT_FIELDS
        ]
    )
    return Outputs(spark, out_dir).save("model_sentiment", scores)


def pretrained_zero_shot_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, model_dir: str
) -> DataFrame:
    """Classify each distinct shop product name into the taxonomy with an entailment model."""
    scorer = EntailmentScorer(
        OnnxModel(spark, model_dir), Inputs(spark, data_dir).category_scorer.labels
    )
    return Outputs(spark, out_dir).save(
        "model_categories", classify_product_names(spark, data_dir, scorer=scorer)
    )


def pretrained_document_embedding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, model_dir: str
) -> DataFrame:
    """Build the vector store and embed analyst questions (keyed as 'question:<id>') with the same sentence encoder."""
    outputs = Outputs(spark, out_dir)
    encoder = SentenceEncoder(OnnxModel(spark, model_dir))
    documents = build_vector_index(spark, data_dir, outputs.folder, encoder=encoder)
    questions = Inputs(spark, data_dir).table("analyst_questions")
    embeddings = questions.select(
        concat_ws(":", lit("question"), "question_id").alias("doc_id"),
        lit("question").alias("source"),
        encoder.embed(col("question")).alias("embedding"),
    )
    return union_all(
        documents.select(*embeddings.columns),
        outputs.save("question_embeddings", embeddings),
    )

"""Jobs that train models on the labelled archive, for teams without pretrained models.

Each job saves its model as a table and reloads it for inference. The classifier jobs also report accuracy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from buyerpulse.functions.sentiment import LABELS
from buyerpulse.functions.text import is_blank
from buyerpulse.models.naive_bayes import NaiveBayes
from buyerpulse.models.word_vectors import embed_texts, learn_word_vectors
from buyerpulse.operators import learning
from buyerpulse.plans.inputs import Inputs
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.scratch import materialize


def _report_accuracy(outputs: Outputs, name: str, confusion: DataFrame) -> DataFrame:
    confusion = outputs.save(f"{name}/confusion", confusion)
    outputs.report(name, **learning.accuracy(confusion).first().asDict())
    return confusion


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on the archive and predict labels for the workbook reviews from text alone."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    name = "sentiment_classifier"
    model = NaiveBayes.from_table(
        outputs.save(
            f"{name}/model", learning.train_sentiment(inputs.archive(spread=True))
        )
    )
    predictions = learning.predict_sentiment(
        inputs.table("sheet_reviews", spread=True), "user_review", model
    )
    actual_label = when(
        col("sentiment").isin(*LABELS) & ~is_blank("user_review"), col("sentiment")
    )
    predictions = predictions.select(
        "review_id", "predicted_label", "probability", actual_label.alias("actual")
    )
    predictions = outputs.save(f"{name}/predictions", predictions)
    _report_accuracy(
        outputs,
        name,
        learning.confusion_counts(predictions, "actual", "predicted_label"),
    )
    return predictions.drop("actual")


def train_category_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a category classifier on categorised product names and return leave-one-out predictions."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    name = "category_classifier"
    training_df = materialize(
        learning.get_known_categories(
            inputs.archive(), inputs.table("category_keywords")
        )
    )
    model = NaiveBayes.from_table(
        outputs.save(f"{name}/model", learning.train_categories(training_df))
    )
    predictions = outputs.save(
        f"{name}/predictions",
        learning.predict_categories(training_df, model, held_out=True),
    )
    confusion = learning.confusion_counts(
        predictions, "known_category", "predicted_category"
    )
    outputs.save(
        f"{name}/accuracy",
        learning.accuracy(_report_accuracy(outputs, name, confusion), "actual"),
    )
    return predictions


def train_topic_labeller(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on manually assigned topic labels and impute missing ones. Predictions are leave-one-out."""
    archive = Inputs(spark, data_dir).archive(spread=True)
    outputs = Outputs(spark, out_dir)
    name = "topic_labeller"
    model = NaiveBayes.from_table(
        outputs.save(f"{name}/model", learning.train_topic_labels(archive))
    )
    predictions = learning.fill_topic_labels(archive, model, held_out=True)
    predictions = predictions.select(
        "review_id", "predicted_topic", "was_filled", "topic_label"
    )
    predictions = outputs.save(f"{name}/predictions", predictions)
    evaluation_df = predictions.filter(~col("was_filled"))
    _report_accuracy(
        outputs,
        name,
        learning.confusion_counts(evaluation_df, "topic_label", "predicted_topic"),
    )
    return predictions


def train_review_encoder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train word vectors on review text alone and use them to embed every review.

    Pass the saved `review_encoder` table to `embed_texts` or `WordVectorEncoder.from_table` to embed questions
    in the same vector space.
    """
    archive = Inputs(spark, data_dir).archive(spread=True)
    vectors = Outputs(spark, out_dir).save(
        "review_encoder", learn_word_vectors(archive, "review_text")
    )
    return embed_texts(
        archive.select("review_id", "review_text"), "review_text", vectors
    )

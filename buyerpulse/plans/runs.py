"""Scheduler entry points for the review and news pipelines. Both resume from where a previous call stopped."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from buyerpulse.functions.dates import utc_day
from buyerpulse.models.categories import CategoryScorer
from buyerpulse.models.sentiment import SentimentScorer
from buyerpulse.operators import feed_runs, feeds, reviews
from buyerpulse.operators.alerts import (
    ALERT_ORDER,
    FEED_THRESHOLDS,
    REVIEW_THRESHOLD,
    category_alerts,
)
from buyerpulse.operators.categories import categorize_reviews
from buyerpulse.operators.relational import (
    min_max_filter,
    count_table_rows,
    rows_in,
    null_safe_anti_join,
    union_all,
)
from buyerpulse.operators.reviews import REVIEW_KEY
from buyerpulse.operators.trends import TrendSettings
from buyerpulse.plans.inputs import INGESTED_TABLES, Inputs, ingested_runs
from buyerpulse.session import run_concurrently
from buyerpulse.sinks.outputs import Outputs
from buyerpulse.sinks.scratch import materialize
from buyerpulse.sinks.writers import TEXT_CODEC
from buyerpulse.sources.responses import NEWS, select_failures, response_outcomes
from buyerpulse.sources.schemas import check_columns
from buyerpulse.sources.tables import create_local_dataframe
from buyerpulse.topics.corpus import TopicSettings
from buyerpulse.topics.describe import apply_topic_names
from buyerpulse.topics.tagging import tag_reviews, union_untagged_reviews

_LEDGER_COUNT_COLUMNS = (
    "requests",
    "failed_requests",
    "articles_fetched",
    "articles_kept",
    "alert_count",
)

# (required input columns, options that affect the output, transform function)
Stage = tuple[Sequence[str], object, Callable[[DataFrame], DataFrame]]


def _build_review_stages(
    inputs: Inputs,
    outputs: Outputs,
    scorer: CategoryScorer | None,
    ratio: float | None,
    settings: TopicSettings,
    seed: int,
) -> dict[str, Stage]:
    """Build the stages that transform the exports into tagged reviews. Sampling is skipped if `ratio` is None."""
    sample = partial(reviews.sample_reviews, ratio=ratio, seed=seed)
    return {
        "merged": (
            [],
            inputs.review_fingerprint(scorer),
            lambda _: inputs.merged_reviews(),
        ),
        **(
            {}
            if ratio is None
            else {
                "reduced": ([*REVIEW_KEY, "product", "rating"], (ratio, seed), sample)
            }
        ),
        "categorized": (
            ["source", "product", "category"],
            None,
            lambda df: categorize_reviews(df, scorer or inputs.category_scorer),
        ),
        "labelled": (
            [*REVIEW_KEY, "rating", "sentiment_label", "review_date"],
            seed,
            lambda df: reviews.impute_dates(reviews.label_from_ratings(df), seed=seed),
        ),
        "topic": (
            [*REVIEW_KEY, "category", "cleaned_text"],
            settings,
            lambda df: tag_reviews(
                df, REVIEW_KEY, inputs.stop_lists, outputs, seed, settings
            ),
        ),
    }


def _run_stages(
    inputs: Inputs, outputs: Outputs, stages: dict[str, Stage]
) -> dict[str, DataFrame]:
    """Run the stages whose output is missing or stale. Return the exports and each stage's stored table, in order."""
    df = union_all(inputs.table("shop_reviews"), inputs.table("sheet_reviews"))
    tables, lineage = {"exported": df}, ""
    for name, (required_columns, options, transform) in stages.items():
        stage_table = outputs.versioned(f"stages/{name}", codec=TEXT_CODEC)
        lineage += f"{name}: {options}\n"
        if stage_table.note() != lineage:
            check_columns(df, required_columns, f"The input of the {name} stage")
            stage_table.replace(transform(df), note=lineage)
        df = tables[name] = stage_table.read()
    return tables


def review_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scorer: CategoryScorer | None = None,
    ratio: float | None = 0.3,
    settings: TopicSettings = TopicSettings(),
    threshold: float = REVIEW_THRESHOLD,
    trend: TrendSettings = TrendSettings(),
    seed: int = 42,
) -> DataFrame:
    """Merge, sample, categorise and label reviews, model topics and detect alerts. Return each stage's row count.

    Each stage reads the previous stage's stored table. Stages already completed in `out_dir` are skipped unless the
    input tables, their options or upstream options have changed. The `audit` table records rows in and out per stage.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    stages = _build_review_stages(inputs, outputs, scorer, ratio, settings, seed)
    stages["alert"] = (
        ["category", "review_date", "sentiment_label"],
        (threshold, trend),
        lambda df: category_alerts(df, threshold, trend).orderBy(*ALERT_ORDER),
    )
    row_counts = count_table_rows(_run_stages(inputs, outputs, stages))
    audit = [
        (name, row_counts[previous_name], row_counts[name])
        for previous_name, name in pairwise(row_counts)
    ]
    audit = outputs.save(
        "audit",
        create_local_dataframe(
            spark, audit, "stage string, rows_in bigint, rows_out bigint"
        ),
    )
    return (
        audit.groupBy()
        .pivot("stage", list(stages))
        .sum("rows_out")
        .toDF(*[f"{name}_rows" for name in stages])
    )


def publish_review_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scorer: CategoryScorer | None = None,
    names: DataFrame | str | None = None,
    ratio: float | None = None,
    settings: TopicSettings = TopicSettings(),
    seed: int = 42,
) -> DataFrame:
    """Categorise, label and tag all merged reviews, and publish them to `out_dir` as the archive for downstream jobs.

    Reviews without a topic model get no topic. Custom `names` for the `review_topics` are applied without
    refitting. The new archive is published atomically, and existing reviews keep their original `loaded_at`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    tables = _run_stages(
        inputs,
        outputs,
        _build_review_stages(inputs, outputs, scorer, ratio, settings, seed),
    )
    tagged_reviews = (
        tables["topic"] if names is None else apply_topic_names(tables["topic"], names)
    )
    all_reviews = union_untagged_reviews(tagged_reviews, tables["labelled"])
    archive = outputs.versioned("labelled_reviews.parquet", codec=TEXT_CODEC)
    archive.replace(
        reviews.to_archive_schema(
            all_reviews, archive.read() if archive.exists() else None
        )
    )
    return archive.read()


def _process_news_runs(
    responses: DataFrame,
    pending_runs: DataFrame,
    outputs: Outputs,
    label_articles: Callable[[DataFrame], DataFrame],
    find_alerts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run idempotent quarantine, ingest, alert and notification steps for `pending_runs` and return ledger rows."""
    run_filter = min_max_filter(pending_runs, "run_id")
    responses = rows_in(responses.filter(run_filter), pending_runs, ["run_id"])

    def validate_responses() -> DataFrame:
        outcomes = materialize(response_outcomes(responses, NEWS))
        outputs.quarantine(INGESTED_TABLES[NEWS], select_failures(outcomes))
        return outcomes.select(
            "run_id",
            col("reason").isNotNull().cast("int").alias("failed_requests"),
            col("entry_count").alias("articles_fetched"),
        )

    def ingest_and_notify() -> DataFrame:
        articles = label_articles(feeds.distinct_articles(responses))
        history = outputs.append(
            INGESTED_TABLES[NEWS], articles, feeds.ARTICLE_KEY, within=run_filter
        )
        totals = materialize(
            feed_runs.aggregate_run_totals(
                NEWS, rows_in(history.filter(run_filter), pending_runs, ["run_id"])
            )
        )
        alerts = materialize(find_alerts(totals))
        notifications = feed_runs.build_run_notifications(
            feed_runs.find_polled_runs(NEWS, pending_runs), totals, alerts
        )
        run_concurrently(
            outputs.spark,
            lambda: outputs.append(
                "outbox", notifications, feed_runs.RUN_KEY, within=run_filter
            ),
            lambda: outputs.append(
                "run_alerts", alerts, feed_runs.RUN_ALERT_KEY, within=run_filter
            ),
        )
        return notifications.select(
            "run_id", col("row_count").alias("articles_kept"), "alert_count"
        )

    run_metrics = union_all(
        pending_runs,
        *run_concurrently(outputs.spark, validate_responses, ingest_and_notify),
    )
    return run_metrics.groupBy("run_id").agg(
        F.min("run_day").alias("run_day"),
        *[F.sum(name).alias(name) for name in _LEDGER_COUNT_COLUMNS],
    )


def news_run_days(responses: DataFrame) -> DataFrame:
    """Return each run's `run_day` (the UTC date of its first request) and its count of landed `requests`."""
    request_count = count_distinct("request_seq").alias("requests")
    return responses.groupBy("run_id").agg(
        utc_day(F.min("collected_at")).alias("run_day"), request_count
    )


def run_news_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | str,
    scorer: SentimentScorer | None = None,
    window: int | None = feeds.MODEL_WINDOW,
    threshold: float = FEED_THRESHOLDS[NEWS.name],
    trend: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Ingest, validate and report on every news run up to `day` that is not in the ledger, and return the ledger.

    The ledger is written last, so runs from an interrupted call are retried. Runs with late-arriving responses
    are also reprocessed: their articles and counts are updated, but no second notification is queued.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    ledger = outputs.versioned("news_ledger", ["run_id"])
    responses = inputs.responses(NEWS)
    pending_runs = news_run_days(responses).filter(
        col("run_day") <= lit(day).cast("date")
    )
    pending_runs = materialize(
        null_safe_anti_join(pending_runs, ledger.read(), ["run_id", "requests"])
        if ledger.exists()
        else pending_runs
    )
    if not ledger.exists() or not pending_runs.isEmpty():
        label_articles = partial(
            feeds.label_articles,
            scorer=scorer or inputs.sentiment_scorer,
            window=window,
        )
        find_alerts = partial(
            feed_runs.run_alerts, thresholds={NEWS.name: threshold}, trend=trend
        )
        ledger_rows = _process_news_runs(
            responses, pending_runs, outputs, label_articles, find_alerts
        )
        ingested_runs(outputs, NEWS).update(pending_runs.select("run_id", "requests"))
        ledger.update(ledger_rows)
    return ledger.read()


def daily_news_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: Sequence[date | str] = (),
) -> DataFrame:
    """Call `run_news_day` for each scheduled date in `days` and return the final ledger.

    By default, process the earliest run date, catch up to the latest run date, then rerun the latest date,
    which is a no-op.
    """
    out_dir = Outputs(spark, out_dir).folder
    if not days:
        run_days = news_run_days(Inputs(spark, data_dir).responses(NEWS))
        first_day, last_day = run_days.agg(F.min("run_day"), F.max("run_day")).first()
        days = (first_day, last_day, last_day)
    for day in days:
        ledger = run_news_day(spark, data_dir, out_dir, day=day)
    return ledger

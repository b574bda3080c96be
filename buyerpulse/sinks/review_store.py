"""The long-term review store: a Parquet table partitioned by review month and source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    url_encode,
)

from buyerpulse.functions.dates import subtract_days, month_start, parse_day
from buyerpulse.sinks.writers import append_missing
from buyerpulse.sources.schemas import SCHEMAS

# Partition values cannot distinguish '' from null, so the data files also keep the original `source` column.
_PARTITION_COLUMNS = ("month_start", "source_folder")
_SCHEMA = f"{SCHEMAS['labelled_reviews']}, load_no int, month_start date, source_folder string"


def split_history_and_recent(
    archive: DataFrame, days: int
) -> tuple[DataFrame, DataFrame]:
    """Split an archive into the reviews loaded more than `days` before the latest `loaded_at`, and the rest."""
    is_recent = (
        col("loaded_at")
        >= archive.agg(subtract_days(F.max("loaded_at"), days)).scalar()
    )
    return archive.filter(~is_recent), archive.filter(is_recent)


def append_reviews(reviews: DataFrame, path: str, load_no: int) -> None:
    """Append a load of reviews to the store. Late-arriving reviews go to the partition for their review month.

    Only partitions with new rows are written. A rerun or resumed load is deduplicated against the existing rows
    loaded in the same period, so no review is appended twice.
    """
    enriched = reviews.withColumns(
        {
            "load_no": lit(load_no),
            "source_folder": url_encode("source"),
            "month_start": month_start(parse_day("review_date")),
        }
    )
    in_load_period = col("loaded_at") >= reviews.agg(F.min("loaded_at")).scalar()
    append_missing(
        enriched, path, ["review_id"], _PARTITION_COLUMNS, within=in_load_period
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(path)


def summarize_store(store: DataFrame) -> DataFrame:
    """Return the review count, second-load review count and total text length per source and month."""
    return store.groupBy("source", "month_start").agg(
        count("*").alias("review_count"),
        count_if(col("load_no") == 2).alias("second_load_count"),
        coalesce(F.sum(length("review_text")), lit(0)).alias("text_chars"),
    )

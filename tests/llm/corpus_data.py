"""Small test corpora. All texts are synthetic and use generated words."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï côdé 👍 x y\x85z\x00",
    "a\r\nb\x0bc\x0cd",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row rest rank runs line count shard size draw keep held_out fingerprint component_id n_removed_lines length"


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefgh"
) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    word_ids = (int(2000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(alphabet[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    )


def documents(
    spark, texts: list[str | None], langs: list[str | None] | None = None
) -> DataFrame:
    """Create a multi-partition documents DataFrame, using each text's list index as its `doc_id`."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, (text, lang) in enumerate(zip(texts, langs or ["en"] * len(texts)))
    ]
    return table(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(3)


def add_dirty_data(docs: DataFrame) -> DataFrame:
    """Add duplicate rows, rows with a null id or text, and columns with conflicting names."""
    rows = (
        docs.union(docs)
        .union(docs.withColumn("doc_id", lit(None)))
        .union(docs.withColumn("text", lit(None)))
    )
    return rows.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS.split()}
    ).coalesce(3)

import random

import corpus_pipeline
from buyerpulse.sinks.scratch import materialize
from tests.llm.corpus_data import documents, generate_text, add_dirty_data
from tests.support import table, to_sorted_tuples


def write_corpus(
    spark, corpus_dir, texts: list[str | None], trusted_ids: range, items: list[str]
) -> str:
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in trusted_ids]
    tables = {
        "documents": add_dirty_data(documents(spark, texts)),
        "labels": table(
            spark, "doc_id bigint, quality int, toxic int", [*labels, *labels[:3], {}]
        ),
        "benchmark": table(
            spark,
            "item_id bigint, text string",
            [{"item_id": 0, "text": text} for text in items],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    item = generate_text(rng, 30)
    unique_text = generate_text(rng, 100)
    long_text = generate_text(rng, 20_000)
    texts = [*(generate_text(rng, 200) for _ in range(100)), long_text]
    texts += [
        generate_text(rng, 200, "#$%&*+=?"),
        None,
        texts[0],
        f"{unique_text}\n{texts[1]}",
    ]
    texts += [f"{long_text} b", f"{generate_text(rng, 90)} {item}"]
    corpus_dir = write_corpus(spark, tmp_path, texts, range(100), [item])
    docs, expected_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), set(
        range(len(texts))
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{101, 102}, {103}, {105}, {106}]
    ):
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, corpus_dir))
        expected_ids -= dropped_ids
        assert (docs.dtypes, to_sorted_tuples(docs, "doc_id")) == (
            input_dtypes,
            [(doc_id,) for doc_id in sorted(expected_ids)],
        )
    assert to_sorted_tuples(
        docs.filter("doc_id = 104"), "text", "n_chars", "n_removed_lines"
    ) == [(unique_text, len(unique_text), "extra")]
    assert {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            corpus_pipeline.pack(spark, docs, corpus_dir), "doc_id"
        )
    } == expected_ids


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        to_sorted_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], range(0), []))
        )
        == []
    )


def test_training_set_contains_retained_documents(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, ["a b", "A b", "c"], range(0), [])
    corpus_pipeline.write_training_set(spark, corpus_dir, f"{corpus_dir}/out")
    assert to_sorted_tuples(
        spark.read.parquet(f"{corpus_dir}/out/documents"), "doc_id"
    ) == [(0,), (2,)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{corpus_dir}/out/sequences"), "doc_ids", "lengths"
    ) == [([0, 2], [3, 2])]

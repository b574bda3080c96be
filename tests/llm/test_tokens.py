import json
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, substring_index
from tokenizers import Tokenizer

from buyerpulse.llm import jobs, tokenizing
from buyerpulse.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from buyerpulse.llm.packing_plan import pack_best_fit, plan_sequences
from buyerpulse.llm.token_counts import count_tokens, read_token_blocks
from buyerpulse.llm.tokenizing import DEFAULT_TOKENIZER, BatchEncoder
from tests.llm.corpus_data import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_dirty_data,
)
from tests.support import to_sorted_tuples

FRAGMENTS = [*"  \n\t\x1c\x85\xa0 　aZ9'.<é字👍\x00", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")


@pytest.fixture(scope="module", params=["by word", "specials as text", "whole texts"])
def encoder(request, definition):
    if request.param == "whole texts":
        return BatchEncoder(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "Lowercase"}})
        )
    return BatchEncoder(definition, request.param == "specials as text")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_batch_encoding_matches_per_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_BYTES", 300)
        ids, lengths = encoder.encode(pa.array(texts, pa.binary()))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize(
    ("id_type", "block_bytes"), [("<u2", 8), (">u4", 64), ("<u2", 1 << 20)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, id_type, block_bytes):
    rng, eos_id = random.Random(1), 0x0101
    lengths_by_file = {
        "a b%.bin": [0, 0, 3, 2, 900, *rng.choices(range(9), k=40), 0],
        "cut.bin": [7, 50],
        "empty.bin": [0],
    }
    expected = []
    for name, lengths in lengths_by_file.items():
        # Adjacent non-EOS tokens can form the EOS byte pattern at an unaligned offset.
        ids = [
            token
            for length in lengths
            for token in [*rng.choices([0x0001, 0x0100], k=length), eos_id]
        ][:-1]
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x01" * (name == "cut.bin")
        )
        starts = accumulate((length + 1 for length in lengths), initial=0)
        rows = [
            (name, doc_index, *span, doc_index < len(lengths) - 1)
            for doc_index, span in enumerate(zip(starts, lengths))
        ]
        expected += rows if lengths[-1] else rows[:-1]
    blocks = read_token_blocks(spark, str(tmp_path), block_bytes)
    dirty_df = (
        blocks.union(blocks)
        .union(blocks.withColumn("uri", lit(None)))
        .withColumn("ends", lit("extra"))
    )
    assert (
        to_sorted_tuples(
            count_tokens(dirty_df, eos_id, id_type).withColumn(
                "file", substring_index("file", "/", -1)
            )
        )
        == expected
    )


def test_reads_token_files_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(np.array([5] * 9 + [0, 5, 0], "<u2").tobytes())
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tokens.link./files", tmp_path.as_uri()
    )
    counts_df = count_tokens(
        read_token_blocks(spark, "viewfs://tokens/files", block_bytes=8), 0
    )
    assert to_sorted_tuples(counts_df, "document", "n_tokens") == [(0, 9), (1, 1)]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert (
        to_sorted_tuples(count_tokens(read_token_blocks(spark, str(tmp_path)), 0)) == []
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=40)
)
def test_packing_plan_assigns_each_piece_exactly_once(counts):
    plan = plan_sequences(np.array([0, *counts]))
    assigned_counts = Counter()
    for pattern, count in plan.items():
        assert 0 < sum(pattern) <= len(counts) and count > 0
        assigned_counts.update(
            {length: count * pattern.count(length) for length in pattern}
        )
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))
    assert plan.total() <= pack_best_fit([0, *counts], Counter()).total()


def test_linear_program_uses_fewer_sequences_than_best_fit():
    demand = np.bincount([51, 27, 26, 23], [6e9, 6e9, 6e9, 12e9], 101).astype(int)
    assert pack_best_fit(demand.tolist(), Counter()).total() == 11e9
    assert plan_sequences(demand).total() == 9e9


@pytest.mark.parametrize("size", [0, 80])
def test_documents_round_trip_through_packed_sequences(spark, definition, size):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(definition)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        generate_text(rng, 9000),
        *(generate_text(rng, i % 25) for i in range(size)),
    ][:size]
    packed_df = pack_pieces(
        split_into_pieces(add_dirty_data(documents(spark, texts)), 32), 32
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids, *_ in to_sorted_tuples(assemble_sequences(packed_df))
    }
    reconstructed = defaultdict(list)
    for doc_id, piece_index, start, length, sequence_id, offset in to_sorted_tuples(
        packed_df.drop("ids")
    ):
        assert (
            start == len(reconstructed[doc_id])
            and (length == 32 or piece_index == 0)
            and len(sequences[sequence_id]) <= 32
        )
        reconstructed[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert list(reconstructed.values()) == expected
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed.values()))


def test_packs_sample_corpus_with_high_utilization(spark, data_dir, definition):
    texts = dict(
        to_sorted_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    encodings = Tokenizer.from_str(definition).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    sequence_lengths = Counter()
    columns = "sequence_id", "offset", "doc_id", "start", "length", "ids_crc32"
    for sequence_id, offset, doc_id, start, length, checksum in to_sorted_tuples(
        jobs.packed_pieces(spark, data_dir), *columns
    ):
        assert (offset, checksum) == (
            sequence_lengths[sequence_id],
            zlib.crc32(ids[doc_id][start : start + length]),
        )
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 1024 and sequence_lengths.total() == sum(
        map(len, ids.values())
    ) > 0.997 * 1024 * len(sequence_lengths)

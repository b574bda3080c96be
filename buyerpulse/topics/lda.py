"""Train and apply one latent Dirichlet allocation (LDA) model per category.

A model is a table with one row per category and term, holding the term's per-topic pseudo-`counts` and the topic
`totals`. It is never collected to the driver, so the vocabulary can be arbitrarily large. Documents are partitioned
into blocks, and each block receives counts only for the terms it contains.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    ceil,
    col,
    collect_list,
    flatten,
    lit,
    rint,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from buyerpulse.functions.columns import arg_max, seeded_choice
from buyerpulse.models.arrays import scatter_add_rows, from_matrix, to_matrix
from buyerpulse.operators.relational import deal, join_aggregate, union_all
from buyerpulse.sinks.scratch import cached, materialize
from buyerpulse.topics.blocks import (
    BLOCK_KEY,
    Blocks,
    encode,
    sort_rows,
    term_index_dtype,
)
from buyerpulse.topics.corpus import TOPICS, Corpus
from buyerpulse.topics.variational import (
    DocumentBlock,
    decorrelate_topics,
    term_affinity,
    topic_overlap,
)

_TERM_KEY = ["category", "term"]
_COUNTS_SCHEMA = "category string, term string, counts array<double>"
_PACKED_BLOCK_SCHEMA = "category string, block int, lengths binary, words binary"
_BLOCK_SHARD_SCHEMA = (
    "category string, block int, shard int, places array<int>, counts array<double>"
)
_SHARD_UPDATE_SCHEMA = f"{_BLOCK_SHARD_SCHEMA}, summary array<double>"
_FITTED_SCHEMA = "category string, shard int, place int, counts array<double>"

# Number of (block, term) partial counts one task aggregates per pass: 10 MB of counts with five topics.
_SUMMED_TERMS_PER_TASK = 250_000


@dataclass(frozen=True)
class LDA:
    """LDA trained with batch variational Bayes, with both priors set to 1 / `topics`.

    A category with at most `unsplit_terms` tokens is fitted as a single block, which runs all passes in one task.
    Larger categories are split into as few blocks of that size as possible, because each block costs one task and
    two copies of its term counts per pass. Inference processes full review rows, so it uses smaller blocks of
    `block_terms` tokens. The vocabulary has one shard per `shard_blocks` inference blocks.
    """

    topics: int = TOPICS
    passes: int = 20
    seed: int = 42
    block_terms: int = 500_000
    unsplit_terms: int = 5_000_000
    shard_blocks: int = 16

    @property
    def prior(self) -> float:
        return 1 / self.topics

    def fit(self, corpus: Corpus) -> DataFrame:
        """Fit a model for every eligible category. Materialize the result before using it more than once."""
        is_small = col("term_total") <= self.unsplit_terms
        small = corpus.eligible().filter(is_small)
        large = corpus.eligible().filter(~is_small)
        model = self._fit_unsplit(corpus, small)
        return (
            model
            if large.isEmpty()
            else model.unionByName(self._fit_split(corpus, large))
        )

    def infer(
        self,
        documents: DataFrame,
        row_id: Sequence[str],
        sizes: DataFrame,
        model: DataFrame,
    ) -> DataFrame:
        """Infer topics for documents whose category is in `sizes`, a materialized `category_sizes` table.

        Replaces `tokens` with the `known_terms` count, the topic `mixture`, the most likely topic `lda_topic`
        (lowest index on ties) and `lda_topic_confidence`.
        """

        def infer_block(rows: pa.Table, terms: pa.Table) -> pa.Table:
            rows = sort_rows(rows, row_id)
            lengths, words = encode(rows, terms["term"])
            affinity = term_affinity(
                self._matrix(terms["counts"]), self._matrix(terms["totals"])
            )
            result = rows.drop_columns(["task", "block", "tokens"]).append_column(
                "known_terms", pa.array(lengths)
            )
            return result.append_column(
                "mixture",
                from_matrix(
                    DocumentBlock(lengths, words).mixtures(affinity, self.prior)
                ),
            )

        blocks = Blocks.cut(documents, row_id, sizes, self.block_terms)
        added_fields = StructType.fromDDL("known_terms bigint, mixture array<double>")
        schema = StructType([*documents.drop("tokens").schema, *added_fields])
        # Force a sort-merge join: Spark would otherwise broadcast the model, collecting it on the driver first.
        block_counts = blocks.terms().join(model.hint("merge"), _TERM_KEY)
        return blocks.apply(infer_block, block_counts, schema).withColumns(
            {
                "lda_topic": arg_max("mixture"),
                "lda_topic_confidence": array_max("mixture"),
            }
        )

    def _fit_unsplit(self, corpus: Corpus, sizes: DataFrame) -> DataFrame:
        row_id = corpus.row_id

        def fit_block(rows: pa.Table, terms: pa.Table) -> pa.Table:
            terms = terms.sort_by("term")
            block = DocumentBlock(*encode(rows, terms["term"], row_id))
            counts = to_matrix(terms["counts"])
            for pass_no in range(self.passes):
                counts = self.prior + self._count(
                    pass_no, block, counts, counts.sum(axis=0), topic_overlap(counts)
                )
            fitted = terms.select(_TERM_KEY).append_column(
                "counts", from_matrix(counts)
            )
            return fitted.append_column(
                "totals", from_matrix(np.tile(counts.sum(axis=0), (len(counts), 1)))
            )

        blocks = Blocks.cut(
            corpus.tokens(),
            row_id,
            sizes,
            self.unsplit_terms,
            task_terms=self.block_terms,
        )
        initial = self._start(corpus, sizes).withColumn("block", lit(0))
        return blocks.apply(
            fit_block, initial, f"{_COUNTS_SCHEMA}, totals array<double>"
        )

    def _fit_split(self, corpus: Corpus, sizes: DataFrame) -> DataFrame:
        """Fit multi-block categories. Each pass needs two shuffles of one array per (block, shard) and no join.

        Each vocabulary shard sums the blocks' partial counts and sends every block the sums for its terms, indexed
        by position in the shard. The packed blocks are not reshuffled.
        """
        blocks = Blocks.cut(corpus.tokens(), corpus.row_id, sizes, self.unsplit_terms)
        shards = sizes.select(
            "category",
            ceil(col("term_total") / self.block_terms / self.shard_blocks).alias("n"),
        )
        term_index = (
            row_number().over(Window.partitionBy("category", "shard").orderBy("term"))
            - 1
        )
        initial = self._start(corpus, sizes).join(shards, "category")
        initial = materialize(
            initial.withColumn("shard", seeded_choice(col("n"), 0, "term")).withColumn(
                "place", term_index
            )
        )
        # The materialized vocabulary looks small enough to broadcast, which would collect it on the driver first.
        vocab_index = initial.select(*_TERM_KEY, "shard", "place").hint("merge")
        block_vocab = materialize(blocks.terms().join(vocab_index, _TERM_KEY))
        packed_rows = materialize(
            blocks.apply(
                partial(_pack_block, corpus.row_id), block_vocab, _PACKED_BLOCK_SCHEMA
            )
        )
        packed = Blocks.of(packed_rows, blocks.tasks)

        # Assign the random initial counts to a dummy block (-1); the real blocks start at zero.
        zero_counts = block_vocab.withColumn(
            "counts", array_repeat(lit(0.0), self.topics)
        )
        random_counts = initial.withColumns(
            {"block": lit(-1), "counts": transform("counts", lambda n: n - self.prior)}
        )
        # A block needs the partial totals of every shard, even if it uses none of that shard's terms.
        block_shards = packed_rows.select(*BLOCK_KEY).join(
            initial.select("category", "shard").distinct(), "category"
        )
        entries = sort_array(
            collect_list(when(col("place").isNotNull(), struct("place", "counts")))
        )
        partials = union_all(zero_counts, random_counts, block_shards).groupBy(
            *BLOCK_KEY, "shard"
        )
        partials = partials.agg(
            entries["place"].alias("places"), flatten(entries["counts"]).alias("counts")
        )

        # Aggregation is much cheaper than the E-step, and each extra task adds reporting overhead to every pass.
        num_reducers = min(
            block_vocab.count() // _SUMMED_TERMS_PER_TASK + 1, blocks.tasks
        )

        def group_by_shard(rows: DataFrame):
            return deal(rows, ["category"], "shard", num_reducers).groupBy(
                "task", "category", "shard"
            )

        with cached(packed.rows):
            for pass_no in range(self.passes):
                updates = group_by_shard(partials).applyInArrow(
                    lambda group: self._offer(group), _SHARD_UPDATE_SCHEMA
                )
                # Truncate the lineage after each pass, because a task reports metrics for its entire upstream plan.
                partials = materialize(
                    packed.apply(
                        partial(self._count_packed, pass_no),
                        updates,
                        _BLOCK_SHARD_SCHEMA,
                    )
                )
        fitted = group_by_shard(partials).applyInArrow(
            lambda group: self._fitted_terms(group), _FITTED_SCHEMA
        )
        model = materialize(vocab_index.join(fitted, ["category", "shard", "place"]))
        totals = model.groupBy("category").agg(
            _deterministic_array_sum("counts", self.topics).alias("totals")
        )
        return join_aggregate(model.select(*_TERM_KEY, "counts"), totals, ["category"])

    def _start(self, corpus: Corpus, sizes: DataFrame) -> DataFrame:
        """Generate random initial counts for the vocabulary of each category in `sizes`."""
        random_counts = [
            1000.0 + seeded_choice(1000, self.seed, lit(topic), "term")
            for topic in range(self.topics)
        ]
        return corpus.vocabulary.join(sizes, "category", "semi").select(
            *_TERM_KEY, array(*random_counts).alias("counts")
        )

    def _matrix(self, per_topic: pa.ChunkedArray) -> np.ndarray:
        return to_matrix(per_topic.drop_null()).reshape(-1, self.topics)

    def _count(
        self,
        pass_no: int,
        block: DocumentBlock,
        counts: np.ndarray,
        totals: np.ndarray,
        overlap: np.ndarray,
    ) -> np.ndarray:
        """Run one E-step on a block. Topics are decorrelated during the first half of the passes."""
        is_early = pass_no <= self.passes // 2
        affinity = (
            decorrelate_topics(counts, totals, overlap)
            if is_early
            else term_affinity(counts, totals)
        )
        return block.topic_counts(affinity, self.prior)

    def _shard_counts(self, partials: pa.Table) -> np.ndarray:
        partials = partials.sort_by("block")
        indices = _flatten_lists(partials["places"])
        block_counts = _flatten_lists(partials["counts"]).reshape(-1, self.topics)
        return self.prior + scatter_add_rows(
            block_counts, np.arange(len(indices)), indices, indices.max() + 1
        )

    def _offer(self, partials: pa.Table) -> pa.Table:
        """Build a shard's update for each block: the block's term counts and the shard's partial totals and overlap."""
        counts = self._shard_counts(partials)
        real_blocks = partials.filter(pc.field("block") >= 0)
        summary = np.append(counts.sum(axis=0), topic_overlap(counts))
        updates = _with_counts(
            real_blocks, counts[_flatten_lists(real_blocks["places"])]
        )
        return updates.append_column(
            "summary", from_matrix(np.tile(summary, (len(real_blocks), 1)))
        )

    def _count_packed(
        self, pass_no: int, packed: pa.Table, updates: pa.Table
    ) -> pa.Table:
        """Run one E-step on a packed block. `updates` must contain a row from every shard."""
        updates = updates.sort_by("shard")
        summary = to_matrix(updates["summary"]).sum(axis=0).reshape(-1, self.topics)
        counts = _flatten_lists(updates["counts"]).reshape(-1, self.topics)
        lengths, words = (packed[name][0].as_buffer() for name in ("lengths", "words"))
        block = DocumentBlock(
            np.frombuffer(lengths, np.int32),
            np.frombuffer(words, term_index_dtype(len(counts))),
        )
        return _with_counts(
            updates, self._count(pass_no, block, counts, summary[0], summary[1:])
        )

    def _fitted_terms(self, partials: pa.Table) -> pa.Table:
        counts = self._shard_counts(partials)
        shard_keys = partials.select(["category", "shard"]).take(
            np.zeros(len(counts), int)
        )
        indices = pa.array(range(len(counts)), pa.int32())
        return shard_keys.append_column("place", indices).append_column(
            "counts", from_matrix(counts)
        )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _with_counts(block_shards: pa.Table, counts: np.ndarray) -> pa.Table:
    """Replace the `counts` column from a matrix with one row per entry of the flattened `places` column."""
    offsets = (
        np.append(0, np.cumsum(pc.list_value_length(block_shards["places"])))
        * counts.shape[1]
    )
    lists = pa.ListArray.from_arrays(offsets.astype(np.int32), counts.ravel())
    return block_shards.select([*BLOCK_KEY, "shard", "places"]).append_column(
        "counts", lists
    )


def _pack_block(row_id: Sequence[str], rows: pa.Table, terms: pa.Table) -> pa.Table:
    """Encode a block as a single row of binary arrays, so its text is not reprocessed on every pass."""
    lengths, words = encode(rows, sort_rows(terms, ["shard", "place"])["term"], row_id)
    lengths = lengths.astype(np.int32).tobytes()
    words = words.tobytes()
    return pa.table(
        {
            **{name: rows[name][:1] for name in BLOCK_KEY},
            "lengths": [lengths],
            "words": [words],
        }
    )


def _deterministic_array_sum(column: str, width: int) -> Column:
    """Sum arrays element-wise across rows, rounding to multiples of 2^-24 so the result is order-independent."""
    return array(*[F.sum(rint(col(column)[i] * 2**24)) / 2**24 for i in range(width)])

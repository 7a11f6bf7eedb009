"""A Katz backoff language model (Katz 1987), trained on a corpus and used to score documents.

    P(w | h) = c*(h w) / c(h)            if h w was seen, where c* is the Good-Turing discounted count
    P(w | h) = alpha(h) * P(w | h')      otherwise, where h' is h without its first word

alpha(h) is the leftover probability mass from discounting in context h, divided by the mass that h' assigns to
words never seen after h, so every distribution sums to one. Leftover unigram mass goes to the unknown word.
A context with no leftover mass, because all its counts are too large to discount, gets one pseudocount instead.

No n-grams are pruned. The tables are partitioned, and neither they nor the vocabulary are collected or broadcast.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.files import Folder
from tillhouse.frames import union_all
from tillhouse.llm import ngrams
from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.ngram_keys import get_partition_ids
from tillhouse.llm.ngrams import (
    LookupRequest,
    lookup_values,
    extract_ngrams,
    suffixes,
    sum_by_key,
)
from tillhouse.llm.packed import (
    STORAGE,
    PackedTable,
    Records,
    zip_partitions,
    scatter,
    shuffles_released,
    map_partitions_to_df,
)
from tillhouse.scratch import materialize

# Number of passes for joining blocks to their lookup results. A single shuffle would drive peak disk usage.
WAVES = 2
# Discounts are quantized to multiples of 1 / STEPS, so sums of discounted counts are exact in any order.
STEPS = 1 << 16
CONTEXT_VALUES = ("count", "spare", "backoff")

SCORES_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)
COUNT_OF_COUNTS_SCHEMA = pa.schema(
    {"count": pa.int64(), "ngrams": pa.int64(), "occurrences": pa.int64()}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: the maximum n-gram order, the largest count to discount, and tokens per partition."""

    order: int = 3
    max_discounted: int = 5
    part_tokens: int = 1_000_000

    def __post_init__(self):
        if self.order < 1:
            raise ValueError("The order of a model is at least 1.")


@dataclass(frozen=True)
class Estimates:
    """Statistics needed by every task: the number of training `tokens` and distinct `words`, and discounts by order.

    `discounts[n - 1][c]` is the fraction of count c that an n-gram retains; the last entry applies to all larger
    counts. `freed` is the total count removed from unigrams by discounting.
    """

    tokens: int
    words: int
    freed: float
    discounts: Sequence[Sequence[float]]

    @property
    def word_total(self) -> int:
        """The token count, plus one pseudocount if no unigram is discounted."""
        return self.tokens + (not self.freed)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts c* for n-grams of the given order."""
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return P(w) for words with the given counts. A count of 0 denotes the unknown word."""
        return (
            np.where(counts > 0, self.discounted(1, counts), self.freed or 1)
            / self.word_total
        )


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz model, where `tables[n - 1]` stores the `count` of each n-gram.

    Below the highest order, tables also store each context's `spare` (pseudocount) and `backoff` (log10 alpha,
    in single precision). Each partition holds the n-grams of about `part_tokens` tokens.
    """

    vocabulary: PackedTable
    tables: Sequence[PackedTable]
    estimates: Estimates
    part_tokens: int

    def save(self, path: str) -> None:
        """Save the model to a new directory. Metadata is written last, so a partial write can't be loaded."""
        for name, table in zip(
            _table_names(len(self.tables)), [self.vocabulary, *self.tables]
        ):
            table.parcels.write.options(**STORAGE).parquet(f"{path}/{name}")
        metadata = {
            "parts": self.vocabulary.parts,
            "part_tokens": self.part_tokens,
            **asdict(self.estimates),
        }
        Folder(self.vocabulary.parcels.sparkSession, path).create(
            "model.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a model written by `save`."""
        metadata = json.loads(Folder(spark, path).read("model.json"))
        num_partitions = metadata.pop("parts")
        part_tokens = metadata.pop("part_tokens")
        names = _table_names(len(metadata["discounts"]))
        vocabulary, *tables = [
            PackedTable(spark.read.parquet(f"{path}/{name}"), num_partitions)
            for name in names
        ]
        return cls(vocabulary, tables, Estimates(**metadata), part_tokens)


def train_katz(
    docs: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> KatzModel:
    """Train a Katz backoff model on all n-grams in `docs`.

    Each text is tokenized into words, with A-Z lowercased, plus an end token. A null text yields only the end
    token. Duplicate rows are each counted. For empty input, all probability goes to the unknown word.
    """
    with _train_with_encoded_corpus(
        docs, lit(True), training, id_column, text_column
    ) as (model, *_):
        return model


def score_documents(
    docs: DataFrame,
    model: KatzModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, `n_tokens`, `n_known`, and the log10 probability of its full text.

    `score` comes from the Katz model, and `base_score` from a unigram baseline with add-one smoothing.
    Both are always finite. A null text is scored as empty, rows with a null or duplicate id are scored
    normally, empty input returns no rows, and other columns are ignored regardless of their names.
    """
    with shuffles_released(docs.sparkSession), ExitStack() as temp_tables:
        with ngrams.word_blocks(docs, id_column, text_column, lit(False)) as (
            blocks,
            num_tokens,
        ):
            # Replicate model partitions for a corpus much larger than the training set, so lookups overload none.
            num_replicas = 1 + num_tokens // (
                2 * model.vocabulary.parts * model.part_tokens
            )
            corpus = temp_tables.enter_context(
                ngrams.encode(blocks, model.vocabulary, num_replicas).stored_for_now(
                    "corpus"
                )
            )
        return _score(corpus, model, num_replicas).withColumnRenamed("id", id_column)


def train_and_score(
    docs: DataFrame,
    learns_from: Column,
    training: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[KatzModel, DataFrame]:
    """Combine `train_katz` on rows matching `learns_from` with `score_documents` on all rows, reading texts once."""
    with _train_with_encoded_corpus(
        docs, learns_from, training, id_column, text_column, replying=True
    ) as (model, corpus, responses):
        return model, _score(corpus, model, top_replies=responses).withColumnRenamed(
            "id", id_column
        )


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Compute Katz's discounts from `count_of_counts[c]`, the number of n-grams seen c times, for c up to cutoff + 1.

    A count is left undiscounted if the formula gives no ratio between 0 and 1, as can happen on tiny corpora.
    """
    min_reliable = len(count_of_counts) - 1
    discounts = [1.0] * len(count_of_counts)
    if count_of_counts[1] > min_reliable * count_of_counts[min_reliable]:
        correction = min_reliable * count_of_counts[min_reliable] / count_of_counts[1]
        for count in range(1, min_reliable):
            if count_of_counts[count]:
                ratio = (
                    (count + 1)
                    * count_of_counts[count + 1]
                    / (count * count_of_counts[count])
                    - correction
                ) / (1 - correction)
                discounts[count] = (
                    math.ceil(ratio * STEPS) / STEPS if 0 < ratio < 1 else 1.0
                )
    return discounts


@contextmanager
def _train_with_encoded_corpus(
    docs: DataFrame,
    learns_from: Column,
    training: TrainingConfig,
    id_column: str,
    text_column: str,
    replying: bool = False,
) -> Iterator[tuple[KatzModel, PackedTable, PackedTable | None]]:
    """Yield the trained model and all documents encoded as vocabulary ids. The corpus is released on exit.

    The third item holds the documents' highest-order n-gram counts if `replying` is set and the order is
    above 1. Otherwise it is None.
    """
    with shuffles_released(docs.sparkSession), ExitStack() as corpus_tables:
        with ngrams.word_blocks(docs, id_column, text_column, learns_from) as (
            blocks,
            num_tokens,
        ):
            num_partitions = max(1, -(-num_tokens // training.part_tokens))
            vocabulary = ngrams.count_words(blocks, num_partitions).stored("vocabulary")
            corpus = corpus_tables.enter_context(
                ngrams.encode(blocks, vocabulary).stored_for_now("corpus")
            )

        if training.order == 1:
            top_table, responses = (
                zip_partitions([vocabulary], _word_counts).stored("ngrams"),
                None,
            )
        elif replying:
            with ngrams.count_and_lookup_ngrams(
                corpus, training.order, num_partitions
            ) as (counts, lookup_results):
                top_table, responses = counts.stored(
                    "ngrams"
                ), corpus_tables.enter_context(lookup_results.stored_for_now("replies"))
        else:
            top_table, responses = (
                ngrams.count_ngrams(corpus, training.order, num_partitions).stored(
                    "ngrams"
                ),
                None,
            )

        with ExitStack() as temp_tables:
            tables, suffix_counts = [top_table], {}
            for length in reversed(range(1, training.order)):
                lower_order, suffix_counts[length] = temp_tables.enter_context(
                    ngrams.count_lower_order_ngrams(tables[0], corpus, length)
                )
                tables.insert(0, lower_order)
            estimates = _compute_estimates(tables, training.max_discounted)
            for length in range(1, training.order):
                tables[length - 1] = _with_backoff_weights(
                    tables, length, suffix_counts[length], estimates
                )
        yield KatzModel(
            vocabulary, tables, estimates, training.part_tokens
        ), corpus, responses


def _score(
    corpus: PackedTable,
    model: KatzModel,
    num_replicas: int = 1,
    top_replies: PackedTable | None = None,
) -> DataFrame:
    estimates = model.estimates
    order = len(model.tables)
    requests = [
        _build_ngram_lookup(
            length, CONTEXT_VALUES if length < order else ("count",), table.parts
        )
        for length, table in enumerate(model.tables, 1)
    ]

    def score_block(part: int, block: Records, *responses: Records) -> pa.Table:
        (words, _), *higher_orders = extract_ngrams(block, order)
        ngram_values = list(
            map(
                LookupRequest.answers_for,
                requests,
                [(words, np.arange(words.size)), *higher_orders],
                responses,
            )
        )
        counts = ngram_values[0]["count"]
        stream = block["stream"].astype(np.intp)
        ngram_values[0] = {
            name: word_values.take(stream)
            for name, word_values in ngram_values[0].items()
        }
        per_token = [
            (counts > 0).take(stream[1:]),
            np.log10((counts + 1.0) / (estimates.tokens + estimates.words + 1)).take(
                stream[1:]
            ),
            _log_probabilities(np.arange(1, len(stream)), ngram_values, estimates),
        ]
        sums = [
            np.add.reduceat(values, lengths_to_offsets(block["lengths"])[:-1])
            for values in per_token
        ]
        return pa.table(
            [pa.array(block["ids"], mask=~block["has_id"]), block["lengths"], *sums],
            schema=SCORES_SCHEMA,
        )

    with ExitStack() as temp_tables:
        # The highest order needs the largest shuffle, so run it before other lookup results take up disk space.
        responses = [top_replies] if top_replies else []
        for level in reversed(range(order - len(responses))):
            lookup_results = lookup_values(
                requests[level], corpus, model.tables[level], num_replicas
            )
            responses.append(
                temp_tables.enter_context(lookup_results.stored_for_now("replies"))
            )
        waves = [
            [table.every(WAVES, wave) for table in (corpus, *reversed(responses))]
            for wave in range(WAVES)
        ]
        return union_all(
            [
                materialize(
                    map_partitions_to_df(tables, score_block, SCORES_SCHEMA), "scores"
                )
                for tables in waves
            ]
        )


def _build_ngram_lookup(
    length: int, value_columns: Sequence[str], num_partitions: int
) -> LookupRequest:
    return LookupRequest(
        lambda block: extract_ngrams(block, length)[-1], value_columns, num_partitions
    )


def _log_probabilities(
    positions: np.ndarray,
    ngram_values: Sequence[Mapping[str, np.ndarray]],
    estimates: Estimates,
) -> np.ndarray:
    """Return log10 P of the tokens at `positions`. `ngram_values[n - 1]` holds n-gram values by end position."""
    counts = ngram_values[-1]["count"][positions]
    if len(ngram_values) == 1:
        return np.log10(estimates.word_probability(counts))
    context, is_seen = ngram_values[-2], counts > 0
    context_positions = positions[is_seen] - 1
    unseen_positions = positions[~is_seen]
    log_probs = np.empty(len(positions))
    totals = context["count"][context_positions] + context["spare"][context_positions]
    log_probs[is_seen] = np.log10(
        estimates.discounted(len(ngram_values), counts[is_seen]) / totals
    )
    log_probs[~is_seen] = context["backoff"][unseen_positions - 1] + _log_probabilities(
        unseen_positions, ngram_values[:-1], estimates
    )
    return log_probs


def _with_backoff_weights(
    tables: Sequence[PackedTable],
    length: int,
    suffix_counts: PackedTable,
    estimates: Estimates,
) -> PackedTable:
    """Add backoff weights to the contexts of the given `length`. Shorter contexts must already have theirs.

    `suffix_counts` holds the counts looked up in that context table for the suffixes of the next higher order.
    """
    contexts = tables[length - 1]
    higher_order = tables[length]
    num_partitions = tables[0].parts
    suffix_lookup = LookupRequest(suffixes, ("count",), num_partitions)
    context_lookup = LookupRequest(suffixes, ("count", "spare"), num_partitions)

    def sum_by_context(
        records: Records, responses: Records
    ) -> Mapping[str, np.ndarray]:
        leftover_mass = records["count"] - estimates.discounted(
            length + 1, records["count"]
        )
        seen_mass = estimates.discounted(
            length, suffix_lookup.answers(records, responses)["count"]
        )
        # Within a partition, n-grams with the same context are contiguous.
        keys = records["key"][:-1]
        starts = np.flatnonzero(np.diff(keys, prepend=np.int32(-1)).any(axis=0))
        prefix_sums = [
            lengths_to_offsets((mass * STEPS).astype(np.int64))
            for mass in (leftover_mass, seen_mass)
        ]
        keys = keys.take(starts, axis=1)
        masses = np.diff([sums[np.append(starts, -1)] for sums in prefix_sums])
        return {
            "key": keys,
            "masses": masses,
            "to": get_partition_ids(keys, num_partitions),
        }

    def compute_weights(
        part: int, records: Records, sums: Records, *responses: Records
    ) -> Mapping[str, np.ndarray]:
        masses = (
            sum_by_key(sums, "masses", records["key"])
            if sums
            else np.zeros((2, len(records["count"])))
        )
        leftover_mass, seen_mass = masses / STEPS
        lower_order_total = (
            sum(context_lookup.answers(records, *responses).values())
            if responses
            else estimates.word_total
        )
        is_context = seen_mass > 0
        pseudocount = (is_context & (leftover_mass == 0)).astype(np.int32)
        alpha = np.where(
            is_context,
            (leftover_mass + pseudocount)
            / (records["count"] + pseudocount)
            / (1 - seen_mass / lower_order_total),
            1.0,
        )
        return {
            **records,
            "spare": pseudocount,
            "backoff": np.log10(alpha).astype(np.float32),
        }

    sums = scatter([higher_order, suffix_counts], sum_by_context, num_partitions)
    totals = (
        [lookup_values(context_lookup, contexts, tables[length - 2])]
        if length > 1
        else []
    )
    return zip_partitions([contexts, sums, *totals], compute_weights).stored("contexts")


def _word_counts(part: int, vocabulary: Records) -> Mapping[str, np.ndarray]:
    id_order = np.argsort(vocabulary["id"])
    return {
        "key": vocabulary["id"][id_order][None],
        "count": vocabulary["count"][id_order],
    }


def _compute_estimates(tables: Sequence[PackedTable], max_discounted: int) -> Estimates:
    histograms, totals = zip(
        *[_compute_count_of_counts(table, max_discounted + 2) for table in tables]
    )
    discounts = [good_turing_discounts(histogram[:-1]) for histogram in histograms]
    leftover_mass = sum(
        count * histograms[0][count] * (1 - ratio)
        for count, ratio in enumerate(discounts[0])
    )
    return Estimates(totals[0], sum(histograms[0]), leftover_mass, discounts)


def _compute_count_of_counts(
    table: PackedTable, max_count: int
) -> tuple[list[int], int]:
    """Return a histogram of n-gram counts clipped to `max_count`, and the sum of the unclipped counts."""

    def build_histogram(part: int, records: Records) -> pa.Table:
        bins = records["count"].clip(max=max_count)
        sums = [np.bincount(bins), np.bincount(bins, records["count"])]
        return pa.table([np.arange(len(sums[0])), *sums], schema=COUNT_OF_COUNTS_SCHEMA)

    rows = (
        map_partitions_to_df(
            [table.only("count")], build_histogram, COUNT_OF_COUNTS_SCHEMA
        )
        .groupBy("count")
        .sum("ngrams", "occurrences")
        .collect()
    )
    histogram = {count: num_ngrams for count, num_ngrams, _ in rows}
    return [histogram.get(count, 0) for count in range(max_count + 1)], sum(
        occurrences for *_, occurrences in rows
    )


def _table_names(order: int) -> list[str]:
    return ["vocabulary", *[f"{length}-grams" for length in range(1, order + 1)]]

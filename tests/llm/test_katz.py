import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    generate_zipf_text,
    read_sample_table,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.rows import collect_rows
from tests.support.work import measure_shuffle_writes
from tillhouse.llm import ngram_keys, packed
from tillhouse.llm.katz import (
    KatzModel,
    TrainingConfig,
    good_turing_discounts,
    score_documents,
    train_and_score,
    train_katz,
)
from tillhouse.llm.queries import language_model_scores

START, END = "<start of text>", "<end of text>"


class ReferenceKatzModel:
    """Dictionary-based Katz model that computes each backoff weight by summing over the full vocabulary."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for offset in range(len(history) + 1):
                    self.followers[history[offset:]][word] += 1
        count_of_counts = Counter(
            (len(history), n)
            for history, counts in self.followers.items()
            for n in counts.values()
        )
        self.discounts = [
            good_turing_discounts([count_of_counts[length, n] for n in range(7)])
            for length in range(order)
        ]
        self.vocabulary = [*self.followers[()], None]
        self.distribution = cache(self._distribution)

    def events(self, text):
        tokens = (START, *split_on_whitespace(lowercase_ascii(text)), END)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def score(self, text):
        predictions = [
            (self.distribution(history), word) for history, word in self.events(text)
        ]
        return sum(
            math.log10(probs.get(word, probs[None])) for probs, word in predictions
        )

    def _distribution(self, history):
        counts = self.followers[history]
        backoff_probs = self.distribution(history[1:]) if history else {None: 1.0}
        discounted = {
            word: count * self.discounts[len(history)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        alpha = (1 - sum(discounted.values()) / total) / sum(
            p for word, p in backoff_probs.items() if word not in counts
        )
        return {
            word: (
                discounted[word] / total
                if word in counts
                else alpha * backoff_probs[word]
            )
            for word in self.vocabulary
        }


def generate_markov_texts(seed, count):
    """Generate texts from a noisy second-order Markov chain."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [0, 0]
        for _ in range(rng.randrange(40)):
            words.append(
                (3 * words[-2] + words[-1] + 1) % 11
                if rng.random() < 0.8
                else int(400 ** rng.random())
            )
        texts.append(" ".join(f"W{word}" for word in words[2:]))
    return texts


TRAINING_TEXTS = [
    *generate_markov_texts(1, 400),
    *EDGE_CASE_TEXTS,
    *["always the same words"] * 20,
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[:20],
    *EDGE_CASE_TEXTS,
    *generate_markov_texts(2, 60),
    "always the other way",
    "unheard of w1 w2",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_katz(
        documents(spark, enumerate(TRAINING_TEXTS)).repartition(3),
        TrainingConfig(part_tokens=2_500),
    )


def score_texts(spark, texts, model):
    scores = score_documents(documents(spark, enumerate(texts)), model)
    return [score for _, score in sorted(collect_rows(scores, "doc_id", "score"))]


def test_discounts_match_good_turing_formula():
    assert good_turing_discounts([0, 100, 30, 10]) == pytest.approx(
        [1, 0.3 / 0.7, 0.2 / 0.7, 1], abs=2**-16
    )
    assert (
        good_turing_discounts([0, 0, 3, 1])
        == good_turing_discounts([0, 5, 9, 0])
        == [1, 1, 1, 1]
    )


def test_reloaded_model_scores_match_reference(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    scores = score_texts(
        spark, SCORING_TEXTS, KatzModel.load(spark, str(tmp_path / "model"))
    )
    assert scores == pytest.approx(
        list(map(ReferenceKatzModel(TRAINING_TEXTS, 3).score, SCORING_TEXTS)), rel=1e-6
    )


def test_every_stored_distribution_sums_to_one(model):
    tables = [
        packed.deserialize_records(table.parcels.toArrow()["arrays"])
        for table in model.tables
    ]
    key_indexes = [
        {key: i for i, key in enumerate(zip(*table["key"].tolist()))}
        for table in tables
    ]
    word_index = {word: i for (word,), i in key_indexes[0].items()}
    distributions = {
        (): model.estimates.word_probability(np.append(tables[0]["count"], 0))
    }
    for length, (contexts, ngrams) in enumerate(zip(tables, tables[1:]), 1):
        for history, i in key_indexes[length - 1].items():
            distributions[history] = (
                10.0 ** float(contexts["backoff"][i]) * distributions[history[1:]]
            )
        discounted = model.estimates.discounted(length + 1, ngrams["count"])
        totals = contexts["count"] + contexts["spare"]
        for key, i in key_indexes[length].items():
            distributions[key[:-1]][word_index[key[-1]]] = (
                discounted[i] / totals[key_indexes[length - 1][key[:-1]]]
            )
    assert len(distributions) > 1_000 and tables[1]["spare"].any()
    assert [probs.sum() for probs in distributions.values()] == pytest.approx(
        [1] * len(distributions), abs=1e-6
    )


def test_model_beats_unigram_baseline_on_held_out_text(spark, model):
    scores = score_documents(
        documents(spark, enumerate(generate_markov_texts(3, 100))), model
    )
    base_score, score = np.sum(collect_rows(scores, "base_score", "score"), axis=0)
    assert score > 0.8 * base_score


@pytest.mark.parametrize("order", [1, 2])
def test_multi_stage_shuffle_and_partition_replication_preserve_scores(
    spark, monkeypatch, order
):
    monkeypatch.setattr(packed, "FAN_OUT", 4)
    small_model = train_katz(
        documents(spark, enumerate(TRAINING_TEXTS[:40])),
        TrainingConfig(order, part_tokens=150),
    )
    reference = ReferenceKatzModel(TRAINING_TEXTS[:40], order)
    assert score_texts(spark, SCORING_TEXTS, small_model) == pytest.approx(
        list(map(reference.score, SCORING_TEXTS)), rel=1e-6
    )


@pytest.mark.parametrize(("order", "fan_out"), [(1, 1024), (2, 4), (3, 4), (4, 1024)])
def test_train_and_score_matches_reference_on_training_and_held_out_texts(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr(packed, "FAN_OUT", fan_out)
    training_texts = [*TRAINING_TEXTS[:40], *EDGE_CASE_TEXTS, *TRAINING_TEXTS[-8:]]
    texts = [*training_texts, *SCORING_TEXTS]
    config = TrainingConfig(order, part_tokens=300)
    docs = documents(spark, enumerate(texts)).repartitionByRange(5, "doc_id")
    model, scores = train_and_score(docs, col("doc_id") < len(training_texts), config)

    reference = ReferenceKatzModel(training_texts, order)
    assert dict(collect_rows(scores, "doc_id", "score")) == pytest.approx(
        dict(enumerate(map(reference.score, texts))), rel=1e-6
    )
    for length, table in enumerate(model.tables):
        expected_counts = [
            n
            for history, counts in reference.followers.items()
            if len(history) == length
            for n in counts.values()
        ]
        assert sorted(
            packed.deserialize_records(table.parcels.toArrow()["arrays"])["count"]
        ) == sorted(expected_counts)


def test_train_and_score_does_not_reshuffle_highest_order_ngrams(spark):
    rng = random.Random(5)
    docs = documents(
        spark,
        [
            (doc_id, generate_zipf_text(rng, 1_000, vocabulary=100))
            for doc_id in range(200)
        ],
    ).coalesce(1)
    models = []
    training_shuffle = measure_shuffle_writes(
        spark, lambda: models.append(train_katz(docs))
    )
    scoring_shuffle = measure_shuffle_writes(
        spark, lambda: score_documents(docs, models[0])
    )
    combined_shuffle = measure_shuffle_writes(
        spark, lambda: train_and_score(docs, lit(True))
    )
    arrays = models[0].tables[-1].parcels.first()["arrays"]
    trigram_bytes = sum(
        len(plane) for array in arrays for plane in array["planes"] if plane
    )
    # Standalone scoring shuffles the trigrams twice: once as lookup keys and once as the lookup table.
    assert (
        combined_shuffle.size
        < training_shuffle.size + scoring_shuffle.size - 2 * trigram_bytes
    )


def test_scoring_handles_null_ids_duplicate_rows_and_long_text(spark, model):
    long_text = generate_zipf_text(random.Random(4), 200_000, vocabulary=12)
    docs = with_conflicting_columns(
        documents(spark, [(None, "w1"), (-7, None), (-7, None), (2**40, long_text)])
    )
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    assert sorted(
        collect_rows(score_documents(docs, model), "n_tokens", "doc_id", "score")
    ) == [
        (n_tokens, doc_id, pytest.approx(reference.score(text), rel=1e-6))
        for n_tokens, doc_id, text in [
            (1, -7, ""),
            (1, -7, ""),
            (2, None, "w1"),
            (200_001, 2**40, long_text),
        ]
    ]


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    _, scores = train_and_score(
        documents(spark, [(1, "any text")]), learns_from=lit(None).cast("boolean")
    )
    assert collect_rows(scores) == [(1, 3, 0, 0.0, 0.0)]


@pytest.mark.parametrize("largest", [3, 2**22, 2**62])
def test_distinct_handles_keys_of_any_bit_width(largest):
    rng = np.random.default_rng(6)
    keys = rng.choice(rng.integers(0, largest, 12), (3, 5_000))
    unique_keys, inverse = ngram_keys.distinct(keys)
    assert unique_keys.shape == np.unique(keys, axis=1).shape and np.array_equal(
        unique_keys[:, inverse], keys
    )


@pytest.mark.parametrize("bits", [24, 25, 26, 27])
def test_distinct_handles_packed_key_and_index_near_64_bit_limit(bits):
    rng = np.random.default_rng(7)
    keys = np.stack(
        [
            rng.choice([0, 1, 2 ** (width - 1), 2**width - 1], 5_000)
            for width in (bits, 25)
        ]
    )
    unique_keys, inverse = ngram_keys.distinct(keys)
    assert unique_keys.shape == (2, 16) and np.array_equal(
        unique_keys[:, inverse], keys
    )


def test_hot_context_does_not_cause_partition_skew():
    n_partitions, next_words = 50, np.arange(100_000)
    for context in ([n_partitions], [n_partitions, n_partitions + 1], [0, 0]):
        keys = np.vstack(
            [np.tile(np.array(context)[:, None], len(next_words)), next_words]
        )
        assert (
            np.bincount(ngram_keys.get_partition_ids(keys, n_partitions)).max()
            < 1.2 * len(next_words) / n_partitions
        )


def test_query_trains_on_six_of_seven_folds(spark, small_tables):
    rows = read_sample_table(small_tables, "documents").to_pylist()
    tokens = {
        row["doc_id"]: [*split_on_whitespace(lowercase_ascii(row["text"])), END]
        for row in rows
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()

    def build_expected_row(doc_id):
        token_counts = np.array([counts[token] for token in tokens[doc_id]])
        base_score = np.log10((token_counts + 1) / (total + len(counts) + 1)).sum()
        return (
            doc_id,
            doc_id in held_out,
            len(token_counts),
            (token_counts > 0).sum(),
            total,
            pytest.approx(base_score, rel=1e-12),
        )

    scores = sorted(collect_rows(language_model_scores(spark, small_tables)))
    assert [row[:6] for row in scores] == [
        build_expected_row(doc_id) for doc_id in sorted(tokens)
    ]
    assert all(-math.inf < row[6] < 0 for row in scores)

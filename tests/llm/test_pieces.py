import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_zipf_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.rows import bag, create_df, collect_rows
from tillhouse.llm.pieces import DEFAULT_MODEL, PieceModel, decode_pieces, encode_pieces
from tillhouse.llm.queries import document_pieces
from tillhouse.llm.suffix_array import Patterns


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def build_synthetic_model(model_type, scores, kind="NORMAL"):
    pieces = [
        {"piece": piece, "score": score, "type": kind}
        for piece, score in scores.items()
    ]
    return sentencepiece_model_pb2.ModelProto(
        pieces=[{"piece": "<unk>", "type": "UNKNOWN"}, *pieces],
        trainer_spec={"model_type": model_type},
        normalizer_spec={"name": "identity"},
    ).SerializeToString()


def test_suffix_array_finds_all_occurrences():
    rng = random.Random(8)
    text = rng.choices([1, 2, 5_000], [12, 1, 1], k=2_000)
    patterns = [
        text[start : start + length]
        for length in range(1, 20)
        for start in (7, 900, 2_000 - length)
    ]
    patterns += [[3], [*text[-9:], 1]]
    expected = {
        (n, pos)
        for n, pattern in enumerate(patterns)
        for pos in range(2_000)
        if text[pos : pos + len(pattern)] == pattern
    }
    assert sorted(zip(*Patterns(patterns).occurrences(np.array(text)))) == sorted(
        expected
    )


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_character_runs(
    model, library
):
    rng = random.Random(9)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(10_000)]
    texts += [
        "".join(rng.choice(" -=*.a\n_😀𐍈") * rng.randrange(40) for _ in range(4))
        for _ in range(3_000)
    ]
    encoded = model.encode(texts)
    assert encoded.to_pylist() == library.encode(texts)
    assert model.decode(encoded) == texts


@pytest.mark.parametrize("model_type", ["BPE", "UNIGRAM"])
@pytest.mark.parametrize("seed", range(5))
def test_encode_matches_sentencepiece_with_score_ties_and_cross_word_pieces(
    model_type, seed
):
    rng = random.Random(seed)
    pieces = [
        *"ab▁",
        *["".join(rng.choices("aab▁", k=rng.randint(2, 5))) for _ in range(90)],
    ]
    serialized = build_synthetic_model(
        model_type, {piece: -rng.randint(1, 12) for piece in pieces}
    )
    texts = ["".join(rng.choices("aaabb ?", k=rng.randrange(30))) for _ in range(1_000)]
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert PieceModel(serialized).encode(texts).to_pylist() == expected


def test_encode_matches_sentencepiece_on_very_long_words(model, library):
    rng = random.Random(10)
    alphabetic_pieces = [
        piece
        for piece in map(library.id_to_piece, range(259, 4_000))
        if piece.isalpha()
    ]
    runs = [
        unit * length
        for unit in ("a", " ", "ab", "=-")
        for length in (1_023, 1_024, 1_025, 70_001)
    ]
    runs += [
        "".join(rng.choices(alphabet, k=70_000))
        for alphabet in ("acgt", "aeilnorst", alphabetic_pieces)
    ]
    texts = [*runs, f"short {runs[3]} words {runs[-2]} between 😀", None]
    assert model.encode(texts).to_pylist() == [*library.encode(texts[:-1]), None]


@pytest.mark.parametrize("model_type", ["BPE", "UNIGRAM"])
def test_tie_breaking_matches_sentencepiece_on_very_long_words(model_type):
    rng = random.Random(11)
    pieces = [
        *"ab▁",
        *["".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(40)],
    ]
    serialized = build_synthetic_model(
        model_type, {piece: -rng.randint(1, 4) for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aab", k=length)) for length in (9, 2_000, 40_000, 3)
    ] + ["?" * 5_000]
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert PieceModel(serialized).encode(texts).to_pylist() == expected


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(build_synthetic_model("BPE", {"a": 0}, kind="USER_DEFINED"))


def test_document_pieces_matches_sentencepiece_on_sample_data(
    spark, medium_tables, library
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(medium_tables, "documents").to_pylist()
    }
    encoded = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(encoded.items())
    ]
    assert sorted(collect_rows(document_pieces(spark, medium_tables))) == expected


def test_edge_case_rows_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_zipf_text(random.Random(1), 700_000),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts])),
        model,
    )
    result = encoded_df.toArrow()
    for row in result.to_pylist():
        assert row["piece_ids"] == (
            None if row["text"] is None else library.encode(row["text"])
        )
        assert (row["n_pieces"], row["lossless"]) == (
            len(row["piece_ids"] or ()),
            "▁" not in (row["text"] or ""),
        )
    assert preserves_conflicting_columns(result)
    decoded_df = decode_pieces(encoded_df.drop("text"), model)
    assert bag(decoded_df, "text") == Counter(
        (text and text.replace("▁", " "),) for text in texts
    )


def test_decode_handles_control_pieces_invalid_bytes_and_unknown_ids(
    spark, model, library
):
    word_id, space_id, lead_byte_id = (
        library.piece_to_id(piece) for piece in ("▁a", "▁", "<0xE2>")
    )
    known_ids = [
        [1, space_id, word_id, 2],
        [],
        [1],
        [0, word_id],
        [lead_byte_id, lead_byte_id + 1, word_id],
        [library["<0x20>"], word_id],
    ]
    decoded_df = decode_pieces(
        create_df(spark, "piece_ids array<int>", zip([*known_ids, [None, -1, 10**6]])),
        model,
    )
    assert collect_rows(decoded_df, "text") == list(
        zip([*map(library.decode, known_ids), library.decode([0, 0, 0])])
    )

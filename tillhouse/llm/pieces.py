"""SentencePiece encoding and decoding by suffix-array matching.

Texts are split into words between any two characters that are never adjacent in a piece. The distinct words of a
batch are concatenated and indexed by a suffix array. A binary search per piece finds all its occurrences, which form
the edges of a lattice. The edges are sorted by position and relaxed: by score for a unigram model, and by whether a
piece may follow the previous one for a BPE model. In both cases the ids match the SentencePiece library, which
is used only to read the model and apply its normalisation table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tillhouse.llm.batches import lengths_to_offsets, sliced_udf, iter_slices
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.lattice import Lattice, WindowedLattice
from tillhouse.llm.merges import PairValidator
from tillhouse.llm.suffix_array import Patterns

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker, and its score penalty for unknown characters relative to the rarest piece.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10
# Reserved symbols in the indexed text. Vocabulary characters are numbered after them.
SEPARATOR, UNKNOWN = 1, 2
PAIR_HASH_BUCKETS = 1 << 20
# Bytes of UTF-32 per suffix array. This bounds the lattice size regardless of text length.
INDEXED_BYTES = 2 << 20
# Longer words, such as a run of one character, use a windowed lattice that produces the same ids.
LONG_WORD_BYTES = 4 << 10


def encode_pieces(
    docs: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Tokenize `docs`, adding `piece_ids`, `n_pieces` and `lossless` (whether the ids decode to the same text).

    Texts are encoded without truncation or a shuffle. An empty text has no pieces. A null text has null ids
    and 0 pieces, and counts as lossless. Strings that look like control pieces are treated as ordinary text.
    Duplicate rows are encoded identically, and empty input returns no rows. Other columns, null or not, pass
    through unless their name collides with an output column.
    """

    def encode(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        ids = model.encode(strings)
        lossless = [
            decoded == text for decoded, text in zip(model.decode(ids), strings)
        ]
        counts = ids.value_lengths().fill_null(0).cast(pa.int64())
        return pa.StructArray.from_arrays(
            [ids, counts, pa.array(lossless)], ["piece_ids", "n_pieces", "lossless"]
        )

    encode_udf = sliced_udf(
        encode, "piece_ids array<int>, n_pieces long, lossless boolean"
    )
    return with_struct_fields(
        docs, encode_udf(make_valid_utf8(col(text_column).cast("string")))
    )


def decode_pieces(
    encoded: DataFrame,
    model: PieceModel,
    *,
    ids_column: str = "piece_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode `ids_column` into `text_column`. A null array decodes to null.

    Control pieces are dropped, a null or unknown id becomes the model's unknown-text marker, and each
    invalid UTF-8 byte becomes U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(model.decode(ids), pa.string())

    return encoded.withColumn(
        text_column, sliced_udf(decode, "string")(col(ids_column))
    )


class PieceModel:
    """A unigram or BPE model, built once and shipped to the tasks. Its size scales with the vocabulary."""

    def __init__(self, serialized: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        types = spec.SentencePiece
        trainer = spec.trainer_spec
        ids = {
            piece.piece: piece_id
            for piece_id, piece in enumerate(spec.pieces)
            if piece.type == types.NORMAL
        }
        alphabet = sorted(set("".join(ids)))
        has_special_pieces = any(
            piece.type in (types.USER_DEFINED, types.UNUSED) for piece in spec.pieces
        )
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or has_special_pieces
            or alphabet - ids.keys()
        ):
            raise ValueError(
                "Only unigram and byte-pair models without user-defined or unused pieces are supported."
            )

        self._normalizer = SentencePieceProcessor(model_proto=serialized)
        self._adds_space = spec.normalizer_spec.add_dummy_prefix
        self._unknown = self._normalizer.unk_id()
        self._separator = len(spec.pieces)
        self._byte_ids = np.array(
            [i for i, piece in enumerate(spec.pieces) if piece.type == types.BYTE],
            np.int32,
        )
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, trainer.unk_surface) for piece in spec.pieces]
        )
        self._opens_word = np.array(
            [piece.piece.startswith(SPACE_MARK) for piece in spec.pieces]
        )

        self._scores = np.array([*[piece.score for piece in spec.pieces], 0.0])
        self._scores[self._unknown] = (
            self._scores[list(ids.values())].min() - UNKNOWN_PENALTY
        )
        self._pair_test = (
            PairValidator(ids, self._scores, len(self._scores))
            if trainer.model_type == trainer.BPE
            else None
        )
        if self._pair_test:
            ids = {
                piece: piece_id
                for piece, piece_id in ids.items()
                if piece_id not in self._pair_test.unreachable
            }
        self._prepare_search(ids, alphabet)

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a `.model` file. Defaults to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Encode a batch of texts into lists of piece ids."""
        normalized = [self._normalizer.normalize(text or "") for text in texts]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.int32)
        text_starts = lengths_to_offsets([len(text) for text in normalized])
        is_word_start = np.ones(len(code_points) + 1, bool)
        is_word_start[1:-1] = ~self._joinable[
            _hash_symbol_pairs(self._symbols.take(code_points, mode="clip"))
        ]
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)

        buffers = [
            None,
            pa.py_buffer(word_starts * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_starts) - 1, buffers
        ).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids_per_word.offsets.take(np.searchsorted(word_starts, text_starts))
        is_null = pa.array([text is None for text in texts], pa.bool_())
        return pa.ListArray.from_arrays(offsets, ids_per_word.values, mask=is_null)

    def decode(self, encoded: pa.ListArray) -> list[str | None]:
        """Decode a batch of piece id lists into texts."""
        ids = encoded.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        _, offsets, data = self._surfaces.take(ids).buffers()
        byte_starts, data = np.frombuffer(offsets, np.int32, len(ids) + 1), memoryview(
            data or b""
        )
        starts = byte_starts[
            lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ]
        # The dummy prefix space added during encoding belongs to the first non-empty piece.
        first_pieces = np.append(ids, self._unknown)[
            np.searchsorted(byte_starts, starts[:-1], side="right") - 1
        ]
        has_prefix = (self._opens_word[first_pieces] & self._adds_space).tolist()
        return [
            _decode_utf8(data[start + skip : end]) if is_valid else None
            for (start, end), skip, is_valid in zip(
                pairwise(starts.tolist()), has_prefix, encoded.is_valid().to_pylist()
            )
        ]

    def _prepare_search(self, ids: dict[str, int], alphabet: list[str]) -> None:
        symbols = {
            character: symbol for symbol, character in enumerate(alphabet, UNKNOWN + 1)
        }
        self._symbols = np.full(ord(alphabet[-1]) + 2, UNKNOWN, np.int32)
        self._symbols[list(map(ord, symbols))] = list(symbols.values())
        piece_symbols = [[symbols[character] for character in piece] for piece in ids]
        self._patterns = Patterns([[SEPARATOR], [UNKNOWN], *piece_symbols])
        self._pattern_ids = np.array(
            [self._separator, self._unknown, *ids.values()], np.int32
        )
        self._lengths = np.zeros(len(self._scores), np.int32)
        self._lengths[self._pattern_ids] = self._patterns.lengths

        # Without byte fallback, consecutive unknown characters also form a single piece.
        seqs = (
            piece_symbols
            if len(self._byte_ids)
            else [*piece_symbols, [UNKNOWN, UNKNOWN]]
        )
        self._joinable = np.zeros(PAIR_HASH_BUCKETS, bool)
        self._joinable[
            _hash_symbol_pairs(
                np.array(
                    [symbol for seq in seqs for symbol in (*seq, SEPARATOR)], np.int32
                )
            )
        ] = True

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode each UTF-32 word into a list of piece ids."""
        is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
        encoded = [
            self._encode_together(batch, find_path)
            for mask, find_path in (
                (~is_long, self._path_through_short),
                (is_long, self._path_through_long),
            )
            for batch in iter_slices(words.filter(mask), INDEXED_BYTES)
        ]
        indices = (
            np.where(is_long, (~is_long).sum() + is_long.cumsum(), (~is_long).cumsum())
            - 1
        )
        return (
            pa.chunked_array(encoded, pa.list_(pa.int32()))
            .combine_chunks()
            .take(indices)
        )

    def _encode_together(
        self, words: pa.Array, find_path: Callable[[np.ndarray], np.ndarray]
    ) -> pa.ListArray:
        _, offsets, data = words.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset) // 4
        code_points = np.frombuffer(data, np.int32, bounds[-1])[bounds[0] :]
        word_ends = bounds[1:] - bounds[0]
        symbols = self._symbols.take(code_points, mode="clip")
        path = self._spell_unknown(
            find_path(np.insert(symbols, word_ends, SEPARATOR)),
            code_points[symbols == UNKNOWN],
        )
        ends = np.flatnonzero(path == self._separator) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), path[path != self._separator]
        )

    def _path_through_short(self, text: np.ndarray) -> np.ndarray:
        lattice = Lattice(text, self._occurrences, self._lengths)
        validator = self._pair_test
        return (
            lattice.allowed_path(validator.allows, self._separator)
            if validator
            else lattice.best_path(self._scores)
        )

    def _path_through_long(self, text: np.ndarray) -> np.ndarray:
        lattice = WindowedLattice(text, self._occurrences, self._lengths)
        validator = self._pair_test
        return (
            lattice.allowed_path(validator.one_by_one(), self._separator)
            if validator
            else lattice.best_path(self._scores)
        )

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        patterns, starts = self._patterns.occurrences(text)
        return self._pattern_ids[patterns], starts

    def _spell_unknown(self, path: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Apply byte fallback to unknown characters. Without byte pieces, collapse each run into one unknown piece."""
        is_unknown = path == self._unknown
        if not len(self._byte_ids):
            return path[~(is_unknown & np.roll(is_unknown, 1))]
        widths = np.ones(len(path), np.int64)
        widths[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        expanded = np.repeat(path, widths)
        utf8 = code_points.tobytes().decode("utf-32-le").encode()
        expanded[expanded == self._unknown] = self._byte_ids[
            np.frombuffer(utf8, np.uint8)
        ]
        return expanded


def _hash_symbol_pairs(symbols: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent symbols. A collision only makes a word longer than necessary."""
    return (symbols[:-1] * 7_919 + symbols[1:]) & (PAIR_HASH_BUCKETS - 1)


def _piece_to_bytes(
    piece: sentencepiece_model_pb2.ModelProto.SentencePiece, unk_surface: str
) -> bytes:
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    special_surfaces = {piece.UNKNOWN: unk_surface, piece.CONTROL: ""}
    return special_surfaces.get(
        piece.type, piece.piece.replace(SPACE_MARK, " ")
    ).encode()


def _decode_utf8(utf8: memoryview) -> str:
    try:
        return str(utf8, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(utf8, "utf-8", "surrogateescape"))

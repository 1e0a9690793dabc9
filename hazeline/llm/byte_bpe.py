"""Byte-level BPE tokenization using a SentencePiece model serialized directly from a rank table.

Each byte maps to a unique character, so each token becomes a piece. SentencePiece merges the
highest-scoring pair first, so scoring each piece by its negative rank reproduces the merge order of
the ranks. No training or normalization is performed.
"""

import base64
import struct
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import iter_text_slices
from hazeline.llm.frames import pack_row, unpack_row
from hazeline.llm.pre_tokens import make_splitter

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map each byte to a character that has no special meaning to SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}
_PRE_TOKEN_CACHE_SIZE = 2**19
_MAX_CACHED_LENGTH = 64
_DECODE_BATCH_SIZE = 256

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class Vocabulary:
    """A serialized SentencePiece model whose token ids are the BPE ranks, plus its pre-tokenization pattern."""

    model: bytes
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from ranks, which must be contiguous from 0 and cover all 256 single bytes."""
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError("ranks must be gapless from 0 and cover all 256 bytes")
        pieces = [
            _encode_protobuf_field(_PIECE, _token_to_piece(token).encode())
            + _encode_protobuf_field(_SCORE, -float(ranks[token]))
            for token in sorted(ranks, key=ranks.get)
        ]
        # SentencePiece requires an unknown piece, even though the vocabulary covers every input.
        pieces.append(
            _encode_protobuf_field(_PIECE, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
        )
        disabled_flags = (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
        normalizer = _encode_protobuf_field(_NAME, b"identity") + b"".join(
            _encode_protobuf_field(flag, 0) for flag in disabled_flags
        )
        specs = _encode_protobuf_field(
            _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE)
        ) + _encode_protobuf_field(_NORMALIZER_SPEC, normalizer)
        return cls(
            b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces)
            + specs,
            pattern,
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        """Load the model into a SentencePiece processor."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def tokens(self) -> list[bytes]:
        """Return the bytes of each token in id order by inverting the byte-to-character mapping."""
        processor = self.processor()
        return [
            _piece_to_token(piece)
            for piece in processor.id_to_piece(list(range(processor.unk_id())))
        ]


class _PreTokenCache(dict):
    """Size-bounded cache mapping pre-tokens to packed token ids, computed on first access."""

    def __init__(self, vocabulary: Vocabulary):
        self._processor = vocabulary.processor()
        self._ranks = {token: rank for rank, token in enumerate(vocabulary.tokens())}

    def __missing__(self, pre_token: str) -> bytes:
        # A pre-token in the vocabulary encodes as a single token, even if no merge sequence produces it.
        rank = self._ranks.get(data := pre_token.encode())
        ids = array(
            "i",
            self._processor.encode(_token_to_piece(data)) if rank is None else [rank],
        ).tobytes()
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        if len(data) <= _MAX_CACHED_LENGTH:
            self[pre_token] = ids
        return ids


def _encode_batches(
    batches: Iterator[pa.Array],
    vocabulary: Vocabulary,
    pre_tokenize: Callable[[str], list[str]],
) -> Iterator[pa.Array]:
    """Yield the token ids of each text in input order, in small slices to limit task memory."""
    lookup_ids = _PreTokenCache(vocabulary).__getitem__
    for batch in batches:
        for _, texts in iter_text_slices(batch):
            ids, offsets = bytearray(), [0]
            for text in texts.to_pylist():
                ids += b"".join(
                    map(lookup_ids, pre_tokenize(text.decode(errors="replace")))
                )
                offsets.append(len(ids) // 4)
            yield pa.ListArray.from_arrays(offsets, np.frombuffer(ids, np.int32))


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` of each row into a ``token_ids`` column, without a shuffle.

    Each match of the vocabulary's pattern is encoded independently, and tied merges are applied leftmost
    first. There are no special tokens. Null or empty text yields an empty list, and invalid UTF-8 is
    treated as U+FFFD. All rows are preserved, including duplicates. Empty input yields empty output.
    """
    pre_tokenize = make_splitter(vocabulary.pattern)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary, pre_tokenize)

    return unpack_row(
        pack_row(documents, ids=encode_udf(F.col("text").cast("binary"))),
        token_ids=F.col("ids"),
    )


def _concat_tokens(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    lengths = id_lists.value_lengths()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    offsets = np.append(0, np.cumsum(lengths.fill_null(0)))
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, tokens.take(valid_ids), mask=lengths.is_null()
        ),
        b"",
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Cast it to a string to get the text.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    tokens = pa.array(vocabulary.tokens(), pa.binary())

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        batches = (
            id_lists.slice(start, _DECODE_BATCH_SIZE)
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays([_concat_tokens(batch, tokens) for batch in batches])

    return unpack_row(
        pack_row(df).withColumn("bytes", decode_udf("row.token_ids")),
        decoded=F.col("bytes"),
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python process per task instead of two."""
    pre_tokenize = make_splitter(vocabulary.pattern)

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens(), pa.binary())
        for ids in _encode_batches(batches, vocabulary, pre_tokenize):
            yield pa.StructArray.from_arrays(
                [ids, _concat_tokens(ids, tokens)], ["token_ids", "decoded"]
            )

    packed_df = pack_row(documents, both=round_trip_udf(F.col("text").cast("binary")))
    return unpack_row(
        packed_df, token_ids=F.col("both.token_ids"), decoded=F.col("both.decoded")
    )

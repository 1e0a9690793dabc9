"""Test BPE encoding against tiktoken and the encode/decode round trip. The garbled texts are synthetic."""

import base64
import hashlib
import os
import random
import struct
import sys
from pathlib import Path

import pytest
import regex
import tiktoken

from hazeline.llm import queries
from hazeline.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    read_table_rows,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import collect_dicts, make_df, collect_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def load_ranks(filename):
    lines = (Path(os.environ["TOKENIZER_DIR"]) / filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_edge_case_texts():
    rng = random.Random(1)
    alphabet = "ab 'stdl\n\t\r\0\x1c\x85\xa0 ▁﻿09²½.,<>|éßİ漢字😀́"
    random_texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(200)]
    fixed_texts = [
        None,
        "",
        " ",
        "<|endoftext|> <unk> <s>",
        "it's  I'LL   go\n\n",
        "a" * 5001,
        "=" * 777,
        generate_text(1, 100_000),
    ]
    return fixed_texts + random_texts


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    vocabulary = Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"]) / name)
    rows = [*enumerate(make_edge_case_texts()), (None, "twice"), (None, "twice")]
    documents_df = with_conflicting_columns(
        make_text_df(spark, rows), "ids", "token_ids", "decoded"
    )
    result = collect_dicts(decode(encode(documents_df, vocabulary), vocabulary))
    tiktoken_encode = make_tiktoken_encoder(load_ranks(name))
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    for row in result:
        assert row["token_ids"] == tiktoken_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_all_unicode_letters_and_digits_split_like_tiktoken(spark):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The apostrophe starts a contraction after a letter or digit, but is grouped with any other character.
    rows = [(n, "'s ".join(characters[n::50])) for n in range(50)]
    tiktoken_encode = make_tiktoken_encoder(load_ranks("byte_bpe_50k.tiktoken"))
    encoded = collect_dicts(
        encode(make_text_df(spark, rows), queries.load_standard_vocabulary())
    )
    assert [
        row["doc_id"]
        for row in encoded
        if row["token_ids"] != tiktoken_encode(row["text"])
    ] == []


def test_merges_by_rank_then_position_and_keeps_known_pre_tokens_whole(spark):
    vocabulary = Vocabulary.from_ranks(
        {**BYTE_RANKS, b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    encoded_df = encode(
        make_text_df(spark, list(enumerate(["abc", "aaa", "xyz", "xyzx"]))), vocabulary
    )
    assert collect_tuples(encoded_df, "doc_id", "token_ids") == [
        (0, [97, 256]),
        (1, [258, 97]),
        (2, [259]),
        (3, list(b"xyzx")),
    ]


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [[104, 255], [], None, [None], [256], [-1], [105]]
    decoded_df = decode(
        make_df(spark, "n int, token_ids array<int>", list(enumerate(token_id_lists))),
        Vocabulary.from_ranks(BYTE_RANKS),
    )
    assert [row[1] for row in collect_tuples(decoded_df, "n", "decoded")] == [
        b"h\xff",
        b"",
        None,
        None,
        None,
        None,
        b"i",
    ]


@pytest.mark.parametrize("ranks", [{b"a": 0}, {**BYTE_RANKS, b"ab": 300}])
def test_rejects_incomplete_vocabularies(ranks):
    with pytest.raises(ValueError):
        Vocabulary.from_ranks(ranks)


def test_empty_table(spark):
    vocabulary = Vocabulary.from_ranks(BYTE_RANKS)
    assert (
        collect_dicts(decode(encode(make_text_df(spark, []), vocabulary), vocabulary))
        == []
    )


def test_query_digests_match_tiktoken(spark, medium_data):
    expected = []
    tiktoken_encode = make_tiktoken_encoder(load_ranks("byte_bpe_50k.tiktoken"))
    for row in read_table_rows(medium_data, "documents"):
        ids = tiktoken_encode(text := row["text"] or "")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_tuples(queries.bpe_round_trip(spark, medium_data)) == sorted(
        expected
    )

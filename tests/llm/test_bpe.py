import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firstlight.llm import bpe, queries
from firstlight.llm.bpe_codec import Codec, read_vocabulary
from tests.llm.support import row_multiset, make_numbered_documents, get_executed_plan

TEXT_FRAGMENTS = [
    *"ab é1'.<\n\t\x1c\x85\xa0 　😀語",
    " ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(bpe.get_tokenizer_path()))


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec(**read_vocabulary(bpe.get_tokenizer_path()))


def encode_with_codec(codec: Codec, texts: list[str]) -> list[list[int]]:
    packed = codec.encode(pa.array(texts, pa.string())).to_pylist()
    return [np.frombuffer(ids, "<u4").tolist() for ids in packed]


def encode_with_library(library: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_query_matches_tokenizers_library(spark, corpus_dir, corpus_rows, library):
    expected = Counter(
        (
            row[0],
            len(ids),
            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for row, ids in zip(
            corpus_rows, encode_with_library(library, [r[1] or "" for r in corpus_rows])
        )
    )
    result_df = queries.token_round_trip(spark, corpus_dir)
    assert (
        row_multiset(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
    assert "Exchange" not in get_executed_plan(result_df)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
    )
)
def test_encoding_matches_library_and_round_trips(codec, library, texts):
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)
    assert codec.decode(codec.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_edge_case_tokenization_matches_library(codec, library):
    fragments = [*"s1'. \n\xa0é", "re", "<|endoftext|>"]
    texts = ["".join(parts) for parts in product(fragments, repeat=5)]
    assert encode_with_codec(codec, texts) == encode_with_library(library, texts)


def test_unicode_character_classes_match_library(codec, library):
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    texts = [f"{character}'s" for character in characters]
    comparisons = zip(
        characters, encode_with_codec(codec, texts), encode_with_library(library, texts)
    )
    assert [
        hex(ord(character))
        for character, actual, expected in comparisons
        if actual != expected
    ] == []


def test_verification_rejects_exactly_the_incorrect_speculative_encodings(
    codec, library
):
    rng = random.Random(0)
    words = [
        " " + "".join(rng.choices("aeinorst", k=rng.randint(1, 12)))
        for _ in range(5000)
    ]
    words += [symbol * length for symbol in "a0.-= " for length in range(1, 140)]
    candidates, failed = codec.speculate(pa.array(words))
    expected = [
        np.array(ids, "<u4").tobytes() for ids in encode_with_library(library, words)
    ]
    assert failed.tolist() == [
        candidate != ids for candidate, ids in zip(candidates.to_pylist(), expected)
    ]
    assert 0 < failed.sum() < len(words)
    assert codec.encode(pa.array(words)).to_pylist() == expected


def test_token_unreachable_by_merges_is_not_emitted():
    a, b, c = b"abc"
    tokens = [bytes([byte]) for byte in range(256)] + [b"ab", b"bc", b"abc"]
    merges = np.array([(a, b, 256), (b, c, 257), (a, 257, 258)])
    assert encode_with_codec(Codec(tokens, merges, {}), ["abc", "bc"]) == [
        [256, c],
        [257],
    ]


def test_decoding_token_id_arrays_matches_library(spark, library):
    texts = ["Hello, wörld!", None, "", "語<|endoftext|>"]
    tokenizer_path = bpe.get_tokenizer_path()
    encoded_df = bpe.encode(make_numbered_documents(spark, texts), tokenizer_path)
    assert [r.token_ids for r in encoded_df.collect()] == encode_with_library(
        library, [t or "" for t in texts]
    )
    partial_char_ids = encode_with_library(library, ["語"])[0][:1]
    edge_case_rows = [(4, None), (5, [None, 15496]), (6, partial_char_ids)]
    encoded_df = encoded_df.union(
        spark.createDataFrame(edge_case_rows, "doc_id long, token_ids array<int>")
    )
    assert [row.text for row in bpe.decode(encoded_df, tokenizer_path).collect()] == [
        *(text or "" for text in texts),
        "",
        "Hello",
        library.decode(partial_char_ids),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(bpe.get_tokenizer_path("word_bpe_49k.json"))

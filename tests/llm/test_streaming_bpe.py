"""Tests for streaming BPE. The texts, small merge lists and invalid token ID sequences are synthetic."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.compare import collect_sorted_rows
from wirekind.llm import queries
from wirekind.llm.arrays import lengths_to_offsets
from wirekind.llm.documents import resolve_tokenizer_path
from wirekind.llm.merge_list import MergeList, compute_safe_lookahead
from wirekind.llm.pre_tokens import PreTokenizer
from wirekind.llm.streaming_bpe import (
    StreamDecoder,
    StreamEncoder,
    decode,
    encode,
    transduce,
)
from wirekind.sources.tables import create_small_df

FRAGMENTS = [
    *"' s t re ve ll d a Z é 倉 🙂 1 ½ . <| endoftext |> <|endoftext|> \0 ́".split(),
    *" \n\t\xa0\x1c\x85",
]
EMPTY_END_OFFSETS = np.zeros(0, np.int64)


@pytest.fixture(scope="module")
def merges() -> MergeList:
    return MergeList.read(resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def decoder(merges) -> StreamDecoder:
    return StreamDecoder(merges)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def run(transducer, inputs: list, dtype: type, block_size: int) -> list[list[int]]:
    values = np.array([value for sequence in inputs for value in sequence], dtype)
    output, offsets = transduce(
        transducer,
        values,
        lengths_to_offsets([len(sequence) for sequence in inputs]),
        block_size,
    )
    return [output[start:stop].tolist() for start, stop in pairwise(offsets)]


def make_merge_list(pairs: list[tuple[bytes, bytes]]) -> MergeList:
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in pairs
    ]
    return MergeList({token: token_id for token_id, token in enumerate(tokens)}, pairs)


def test_lookahead_equals_longest_merge_chain():
    chained_merges = make_merge_list(
        [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    )
    assert chained_merges.lookahead == 4
    assert chained_merges.merge(b"abcd")[0] != chained_merges.merge(b"abcde")[0]
    assert (
        compute_safe_lookahead([(b"a", b"b"), (b"b", b"c"), (b"c", b"d"), (b"d", b"e")])
        == 1
    )
    with pytest.raises(ValueError, match="no lookahead"):
        compute_safe_lookahead([(b"ab", b"a"), (b"a", b"b")])


@pytest.mark.parametrize("seed", range(20))
def test_tokens_followed_by_full_lookahead_are_stable(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    pairs = []
    while len(pairs) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) <= 4:
            pairs.append((left, right))
            tokens.append(left + right)
    merge_list = make_merge_list(pairs)
    text = bytes(rng.choices(b"abc", k=200))
    expected_ids = merge_list.merge(text)
    end_offsets = np.cumsum(
        [len(merge_list.tokens[token_id]) for token_id in expected_ids]
    )
    for prefix_len in range(len(text)):
        num_stable = int((end_offsets <= prefix_len - merge_list.lookahead).sum())
        assert (
            merge_list.merge(text[:prefix_len])[:num_stable]
            == expected_ids[:num_stable]
        )
    assert merge_list.encode(text) == expected_ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()
    ),
    st.integers(1, 60),
)
def test_encoder_matches_reference_for_any_block_size(
    merges, library, texts, block_size
):
    actual = run(
        StreamEncoder(merges), [text.encode() for text in texts], np.uint8, block_size
    )
    assert actual == [reference_token_ids(library, text) for text in texts]


def test_pre_tokenizer_matches_reference_across_unicode(library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}." for code_point in code_points
    )
    lengths = [
        len(pre_token) for pre_token, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert np.array_equal(
        PreTokenizer().starts(text.encode(), EMPTY_END_OFFSETS),
        lengths_to_offsets(lengths),
    )


@pytest.mark.parametrize(
    "unit",
    [*"a \n-", "ÃÂ", "倉庫", "0123456789", random_text(1, 900).replace(" ", "")],
    ids=range(8),
)
def test_long_pre_token_is_streamed_with_bounded_buffer(merges, library, unit):
    text = unit * (20_000 // len(unit.encode()))
    encoder = StreamEncoder(merges)
    ids = []
    content = np.frombuffer(text.encode(), np.uint8)
    for start in range(0, len(content), 101):
        ids += encoder.feed(content[start : start + 101], EMPTY_END_OFFSETS)[0].tolist()
        assert len(encoder.held) <= merges.window + 64
    assert ids + encoder.feed(content[:0], np.zeros(1, np.int64))[
        0
    ].tolist() == reference_token_ids(library, text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(90, 260) | st.integers(0, 50_300))), st.integers(1, 9)
)
def test_decoder_matches_reference_for_arbitrary_ids(
    decoder, library, sequences, block_size
):
    actual = [
        bytes(text).decode() for text in run(decoder, sequences, np.int32, block_size)
    ]
    assert actual == [
        library.decode(ids, skip_special_tokens=False) for ids in sequences
    ]


def test_decoder_buffers_only_incomplete_utf8_character(decoder, library):
    chunks = [
        decoder.feed(np.array([token_id]), EMPTY_END_OFFSETS)[0].tobytes().decode()
        for token_id in reference_token_ids(library, "a倉 b")
    ]
    assert "".join(chunks) == "a倉 b" and chunks[:2] == ["a", ""]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        MergeList.read(resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE))


def test_edge_case_rows_round_trip(spark, merges, library, small_batches):
    rows = edge_case_rows() + [(doc_id, random_text(doc_id)) for doc_id in range(40)]
    encoded_df = encode(
        documents(spark, rows).selectExpr("*", "1 AS token_ids"),
        merges,
        block_size=5000,
    )
    expected = [
        (doc_id, reference_token_ids(library, text), text or "")
        for doc_id, text in rows
    ]
    decoded_df = decode(
        encoded_df.selectExpr("*", "token_ids AS ids", "1 AS decoded"),
        merges,
        block_size=777,
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        create_small_df(
            spark, expected, "doc_id bigint, ids array<int>, decoded string"
        )
    )
    assert decode(encode(documents(spark, []), merges), merges).isEmpty()


def test_null_and_unknown_ids_are_skipped(spark, merges):
    encoded_df = create_small_df(
        spark, [(None,), ([],), ([64, None, -1, 2**40, 65],)], "token_ids array<bigint>"
    )
    assert collect_sorted_rows(decode(encoded_df, merges)) == [("",), ("",), ("ab",)]


def test_query_digests_match_reference(spark, tables, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in pq.read_table(f"{tables}/documents.parquet").to_pylist():
        ids = reference_token_ids(library, row["text"])
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    assert collect_sorted_rows(
        queries.streamed_token_round_trip(spark, tables)
    ) == sorted(expected)

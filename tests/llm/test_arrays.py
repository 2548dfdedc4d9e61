import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wirekind.llm import arrays

TEXTS = st.lists(st.text("ab é\t\n\x0b\x1c ", max_size=12), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = arrays.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.vocabulary.take(words.codes[start:stop]).to_pylist()
        for start, stop in pairwise(words.offsets)
    ]
    assert actual == [re.findall(r"[^ \t-\r]+", text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=4), max_size=5))
def test_packed_segments_round_trip(segments):
    values = np.array([value for segment in segments for value in segment], np.uint32)
    packed = arrays.pack_segments(
        values, arrays.lengths_to_offsets([len(segment) for segment in segments])
    )
    unpacked, offsets = arrays.unpack_segments(
        pa.chunked_array([packed[1:2], packed[2:]]), np.uint32
    )
    assert [
        unpacked[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == segments[1:]


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 2**14), st.integers(0, 2**63 - 1))))
def test_varints_of_any_size_round_trip(counts):
    packed = arrays.pack_varints(
        np.array(counts, np.int64), np.array([0, len(counts) // 2, len(counts)])
    )
    assert arrays.unpack_varints(packed).tolist() == counts


def test_similar_strings_have_different_hashes():
    strings = ["", "\0", "\0\0", "ab", "ba", *map(str, range(100_000))]
    assert len(set(arrays.hash_strings(pa.array(strings)).tolist())) == len(strings)


def test_oversized_text_gets_its_own_chunk_without_splitting():
    batch = pa.record_batch({"text": ["aa", "bb", "c" * 50, None, "d"]})
    assert [
        chunk["text"].to_pylist() for chunk in arrays.chunks([batch], "text", 4)
    ] == [
        ["aa", "bb"],
        ["c" * 50],
        [None, "d"],
    ]


def test_caches_word_encodings_up_to_size_limit(monkeypatch):
    requested_words, cache = [], []

    def uppercase_words(words):
        requested_words.extend(words.to_pylist())
        return pa.array(
            [word.upper().encode() for word in words.to_pylist()], pa.binary()
        )

    def encode(*texts):
        return arrays.encode_words(
            arrays.split_words(pa.array(texts)), uppercase_words, cache
        ).to_pylist()

    assert encode("a b a", "b") + encode("c a") == [b"ABA", b"B", b"CA"]
    assert requested_words == ["a", "b", "c"]
    monkeypatch.setattr(arrays, "CACHE_BYTES", 40)
    assert encode("d e f g a") == encode("d e f g a") == [b"DEFGA"]
    assert 0 < sum(map(len, cache)) < 7

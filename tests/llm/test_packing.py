import random
import zlib
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.compare import collect_sorted_rows
from wirekind.llm import queries
from wirekind.llm.documents import resolve_tokenizer_path
from wirekind.llm.hilbert import hilbert_keys
from wirekind.llm.packing import (
    assemble_sequences,
    compute_curve_keys,
    pack_into_sequences,
)
from wirekind.llm.tokenizing import BulkTokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n.,!'7aJΣİ\u030c\u00a0\x1c",
    " The",
    "'s",
    "word",
    "<|endoftext|>",
    "<|Endoftext|>",
]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_sequences_contain_every_token_once_without_gaps(spark, name, end_id):
    rows = edge_case_rows() + [
        (doc_id, random_text(doc_id % 7, doc_id)) for doc_id in range(60)
    ]
    segments_df = pack_into_sequences(
        documents(spark, rows), resolve_tokenizer_path(name), end_id, sequence_length=64
    )
    segments = segments_df.orderBy("sequence_id", "offset").collect()
    rebuilt_docs = []
    position = 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 64)
        assert (
            0
            < segment.length
            == len(unpack_token_ids(segment.token_ids))
            <= 64 - segment.offset
        )
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(unpack_token_ids(segment.token_ids))
        position += segment.length

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        (i, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for i, text in rows
    ]
    assert Counter((i, size, tuple(ids)) for i, size, ids in rebuilt_docs) == Counter(
        (i, len(ids), ids) for i, ids in expected
    )

    sequences = (
        assemble_sequences(segments_df, pad_id=7, sequence_length=64)
        .orderBy("sequence_id")
        .collect()
    )
    padded_ids = [token for _, _, ids in rebuilt_docs for token in ids] + [7] * (
        -position % 64
    )
    assert [
        token
        for sequence in sequences
        for token in unpack_token_ids(sequence.token_ids)
    ] == padded_ids


@pytest.fixture(scope="module")
def both_tokenizers():
    tokenizer_json = Path(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    return BulkTokenizer(tokenizer_json, "<u2"), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=2))
        ).map("".join),
        min_size=1,
    )
)
def test_bulk_tokenizer_matches_reference_tokenizer(both_tokenizers, texts):
    bulk_tokenizer, reference_tokenizer = both_tokenizers
    ids, offsets = bulk_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark):
    topics = [
        words.split()
        for words in (
            "red green blue pink",
            "cat dog fox owl",
            "one two six ten",
            "sun fog ice",
        )
    ]
    rows = [
        (n, " ".join(random.Random(n).choices(topics[n % 4], k=200)))
        for n in range(200)
    ]
    packed_dfs = [
        queries.pack_documents(documents(spark, rows).repartition(num_partitions))
        for num_partitions in (1, 5)
    ]
    order, repartitioned_order = (
        collect_sorted_rows(df.where("start = 0"), "sequence_id", "offset", "doc_id")
        for df in packed_dfs
    )
    assert order == repartitioned_order
    assert (
        sum(previous[2] % 4 != current[2] % 4 for previous, current in pairwise(order))
        <= 15
    )


def test_documents_are_packed_in_hilbert_key_order(spark):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    texts = [random_text(i % 40, 30) for i in range(50)]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    keys = [
        compute_curve_keys(
            np.array([*encoding.ids, 1]), np.array([0, len(encoding.ids) + 1])
        )[0]
        for encoding in encodings
    ]
    first_segments_df = (
        pack_into_sequences(documents(spark, enumerate(texts)), path, 1, 64)
        .where("start = 0")
        .orderBy("sequence_id", "offset")
    )
    assert [segment.doc_id for segment in first_segments_df.collect()] == sorted(
        range(50), key=keys.__getitem__
    )


def test_empty_input_produces_no_segments(spark):
    assert queries.pack_documents(documents(spark, [])).isEmpty()


def test_query_returns_checksum_per_segment(spark, tiny_tables):
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    )
    rows = pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()
    ids_by_doc = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 1], "<u4")
        for row in rows
    }
    segments = queries.packed_sequences(spark, tiny_tables).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][segment.start : segment.start + segment.length]
        )

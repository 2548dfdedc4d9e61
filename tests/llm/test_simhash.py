import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import (
    components,
    documents,
    edge_case_rows,
    random_text,
    min_non_null,
)
from tests.support.compare import collect_sorted_rows
from wirekind.llm import queries, simhash
from wirekind.sources.tables import create_small_df


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_edges(
    fingerprints: set[int], max_distance: int = 4
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_dedup(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    groups = components(distinct_fingerprints, brute_force_edges(distinct_fingerprints))
    return Counter(
        (
            doc_id,
            fp,
            min_non_null(
                i for i, other_fp in doc_fingerprints if other_fp in groups[fp]
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (i, f"{random_text(1, 400)} {random_text(i, i % 9)}".title()) for i in range(30)
    ]
    return (
        edge_case_rows()
        + near_duplicates
        + [(100 + i, random_text(100 + i % 20)) for i in range(40)]
    )


def test_near_duplicate_groups_match_brute_force(spark, rows, small_batches):
    actual = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == brute_force_dedup(rows)
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, rows):
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert deduplicated_df.exceptAll(docs_df).isEmpty()
    distinct_fingerprints = {reference_fingerprint(text) for _, text in rows}
    groups = components(distinct_fingerprints, brute_force_edges(distinct_fingerprints))
    min_id_by_group = {
        min(groups[fp]): min_id for _, fp, min_id in brute_force_dedup(rows)
    }
    assert Counter(
        (min(groups[reference_fingerprint(row.text)]), row.doc_id)
        for row in deduplicated_df.collect()
    ) == Counter(min_id_by_group.items())


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(4, 2048), (4, 32), (2, 8), (0, 2)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_bucket)
    centres = [-1, 0, *(rng.getrandbits(64) - 2**63 for _ in range(30))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(7)))
        for centre in rng.choices(centres, [30] + [1] * 31, k=600)
    }
    nodes_df = create_small_df(spark, [(fp,) for fp in fingerprints], "node long")
    edges = collect_sorted_rows(
        simhash.build_fingerprint_edges(nodes_df, max_distance, max_bucket)
    )
    assert components(fingerprints, edges) == components(
        fingerprints, brute_force_edges(fingerprints, max_distance)
    )


def test_pivots_give_hamming_lower_bound_and_prune_unrelated_pairs():
    left, right = np.random.default_rng(0).integers(0, 2**64, (2, 5000), np.uint64)
    lower_bounds = np.abs(
        simhash.compute_pivot_distances(left) - simhash.compute_pivot_distances(right)
    ).max(axis=1)
    assert (lower_bounds <= np.bitwise_count(left ^ right)).all()
    assert (lower_bounds > simhash.MAX_HAMMING_DISTANCE).mean() > 0.999


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()
    ]
    expected = sorted(
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_dedup(rows)
    )
    assert (
        collect_sorted_rows(queries.simhash_duplicates(spark, tiny_tables)) == expected
    )

import random

import numpy as np

from tests.support.compare import collect_sorted_rows, run_sql
from wirekind.operators.device_groups import (
    contract_to_stars,
    find_device_groups,
    extract_local_edges,
)
from wirekind.plans.features import approx_feature_quantiles
from wirekind.plans.packets import approx_device_peers
from wirekind.sources.tables import create_small_df


def test_approx_peer_counts_are_close_to_exact_counts(spark, tables):
    approx = approx_device_peers(spark, tables).toPandas().set_index("mac").sort_index()
    exact = (
        run_sql("exact_device_peers", tables).to_pandas().set_index("mac").sort_index()
    )
    assert approx.packets.equals(exact.packets)
    assert ((approx - exact).abs() <= (0.05 * exact).clip(lower=1)).all(axis=None)
    assert (approx == 0).equals(exact == 0)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, tables):
    features = run_sql("training_features", tables).to_pandas()
    estimates = approx_feature_quantiles(spark, tables).collect()
    assert len(estimates) == features.label.nunique() * 4 * 6
    for row in estimates:
        values = np.sort(features[features.label == row.label][row.feature])
        if row.feature in ("ip_ttl", "tcp_window_size_value"):
            values = values[values != -1]
        ranks = np.flatnonzero(np.isclose(values, row.estimate, rtol=1e-12, atol=0)) + 1
        assert row.value_count == len(values)
        assert (
            np.abs(ranks - len(values) * row.quantile_percent / 100).min()
            <= 0.01 * len(values) + 1
        )


def test_device_groups_use_only_edges_between_distinct_local_addresses(spark):
    pairs = [("10.9", "10.10"), ("10.10", "10.9"), ("10.9", "10.2")]
    pairs += [("10.5", "10.5"), ("10.5", "100.1"), ("10.5", None)]
    frames_df = create_small_df(spark, pairs, "ip_src string, ip_dst string")
    expected = [
        ("10.10", "10.10", 3, 1),
        ("10.2", "10.10", 3, 1),
        ("10.9", "10.10", 3, 2),
    ]
    assert (
        collect_sorted_rows(find_device_groups(extract_local_edges(frames_df)))
        == expected
    )
    assert find_device_groups(extract_local_edges(frames_df, prefix="192.")).isEmpty()


def test_long_chain_and_hub_graphs_contract_to_stars(spark):
    chain = random.Random(0).sample([f"c{n:03d}" for n in range(60)], k=60)
    pairs = [*zip(chain, chain[1:]), *[("hub", f"h{n:03d}") for n in range(200)]]
    edges_df = create_small_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "high string, low string"
    )
    addresses = {address for pair in pairs for address in pair} - {"c000", "h000"}
    assert collect_sorted_rows(contract_to_stars(edges_df)) == sorted(
        (address, f"{address[0]}000") for address in addresses
    )

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import STRANGER, arp, frame, make_mapping_df, table
from wirekind.functions.protocols import TCP_FLAG_BITS
from wirekind.operators import features, gaps
from wirekind.schema import GAP_COLUMNS, INDICATOR_COLUMNS
from wirekind.sources.tables import create_small_df


def active_indicators(row) -> set[str]:
    return {name for name in INDICATOR_COLUMNS if row[name] == 1}


def test_displayed_time_delta_depends_on_filter(spark):
    frames_df = table(
        spark,
        "frames",
        [
            frame(1, 0),
            arp(2, 1),
            frame(3, 3, eth_src=STRANGER),
            frame(9, "6.000000001"),
        ],
    )
    first_deltas = (0.0, 0.0)
    assert collect_sorted_rows(
        gaps.filter_displayed_packets(frames_df), *GAP_COLUMNS
    ) == [first_deltas, (2.0, 3.0), (3.000000001, 3.000000001)]
    assert collect_sorted_rows(
        gaps.labelled_packets(frames_df, make_mapping_df(spark)), *GAP_COLUMNS
    ) == [first_deltas, (3.000000001, 6.000000001)]
    aligned_df = gaps.labelled_packets(
        frames_df, make_mapping_df(spark), gaps_as_in_scoring=True
    )
    assert collect_sorted_rows(aligned_df, *GAP_COLUMNS) == [
        first_deltas,
        (3.000000001, 3.000000001),
    ]


def test_indicators_match_whole_tokens_and_derive_icmp_from_protocol_stack(spark):
    cases = {
        ("6.0", "0x0012", "ETH:IP:TCP:SSL"): {"is_tcp", "tcp_syn", "tcp_ack", "is_tls"},
        ("17", None, "eth:ip:udp:mdns:dtls:icmpv6: dns"): {"is_udp"},
        ("1", "0x00c0", "eth:ip:data"): set(),
        ("x", "", "icmp:ssdp:dns"): {"is_icmp", "is_ssdp", "is_dns"},
        (None, None, None): set(),
    }
    packets_df = create_small_df(
        spark, cases, "ip_proto string, tcp_flags string, frame_protocols string"
    )
    assert [
        active_indicators(row) for row in features.encode_packets(packets_df).collect()
    ] == list(cases.values())


def test_missing_columns_encode_as_zero_and_preserve_existing_flags(spark):
    encoded_df = features.encode_packets(
        create_small_df(spark, [(1, 1)], "ip_proto int, tcp_syn tinyint")
    )
    assert sorted(encoded_df.columns) == sorted(INDICATOR_COLUMNS)
    assert active_indicators(encoded_df.first()) == {"tcp_syn"}


@pytest.mark.parametrize(
    ("fill_tcp_flags", "flags"), [(True, set(TCP_FLAG_BITS)), (False, set())]
)
def test_filling_nulls_before_encoding_sets_all_tcp_flags_on_udp_packets(
    spark, fill_tcp_flags, flags
):
    packets_df = table(spark, "frames", [frame(1, ip_proto=17, tcp_flags=None)])
    assert active_indicators(
        features.with_features(packets_df, fill_tcp_flags).first()
    ) == flags | {"is_udp"}


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    packets_df = create_small_df(
        spark,
        [(float("nan"), "", 0), (None, None, 1)],
        "`a.b` double, text string, whole int",
    )
    assert collect_sorted_rows(features.null_profile(packets_df)) == [
        ("a.b", 2, 2),
        ("text", 1, 2),
    ]
    assert collect_sorted_rows(features.fill_missing(packets_df)) == [
        (-1.0, "", 0),
        (-1.0, "-1", 1),
    ]
    assert features.null_profile(packets_df.limit(0)).isEmpty()


def test_split_context_ignores_missing_columns(spark):
    context_df, features_df = features.split_context(
        create_small_df(spark, [], "id int, ip_src string, x int"), ["id"]
    )
    assert (context_df.columns, features_df.columns) == (["id", "ip_src"], ["id", "x"])


def test_scaler_uses_population_stddev_and_transforms_unseen_rows(spark):
    scaler = features.Scaler.fit(
        create_small_df(spark, [(-1, 0.1), (-3, 0.1)] * 7, "x int, flat double"),
        ["x", "flat"],
    )
    unseen_df = create_small_df(spark, [(1, 5.0)], "x int, flat double")
    assert unseen_df.select(scaler.scaled()).first()[0] == pytest.approx([3, 0])

"""Traffic summaries per device and per class. Input packets must be deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wirekind.functions.sql import exprs
from wirekind.operators.features import FILL_VALUE, encode_packets
from wirekind.operators.labeling import IS_IPV4, with_sender_mac
from wirekind.schema import TCP, UDP

# 2**13 HyperLogLog registers keep the distinct count error near 1%, and sketches of low-traffic devices stay sparse.
SKETCH_BITS = 13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def filter_valid_mac_packets(frames: DataFrame) -> DataFrame:
    """Return the IPv4 packets whose sender has a valid ``mac``."""
    return with_sender_mac(frames.where(IS_IPV4)).where("mac IS NOT NULL")


def class_traffic_profile(packets: DataFrame) -> DataFrame:
    """Count packets, devices, bytes and the protocol mix per ``label``. No imputation, so only observed SYNs count."""
    protocol_counts = [
        f"sum(is_{name}) AS {name}_packets"
        for name in ("tcp", "udp", "dns", "tls", "ssdp")
    ]
    return (
        encode_packets(packets)
        .groupBy("label")
        .agg(
            *exprs(
                "count(*) AS packets",
                "count(DISTINCT mac) AS devices",
                "sum(frame_len) AS total_bytes",
                *protocol_counts,
                "sum(is_tcp * tcp_syn) AS syn_packets",
            )
        )
    )


def find_unmapped_devices(frames: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return traffic statistics for senders missing from the mapping. Many source addresses suggest a gateway."""
    # Pre-aggregate first: two distinct counts on the raw packets would expand them to three times the rows.
    traffic_by_source = (
        frames.where(IS_IPV4)
        .groupBy("eth_src", "source_file", "ip_src")
        .agg(
            *exprs(
                "count(*) AS packets",
                "sum(frame_len) AS total_bytes",
                "min(frame_time_epoch) AS first_seen",
                "max(frame_time_epoch) AS last_seen",
            )
        )
    )
    return (
        filter_valid_mac_packets(traffic_by_source)
        .groupBy("mac")
        .agg(
            *exprs(
                "sum(packets) AS packets",
                "sum(total_bytes) AS total_bytes",
                "count(DISTINCT source_file) AS captures",
                "count(DISTINCT ip_src) AS source_addresses",
                "min(first_seen) AS first_seen",
                "max(last_seen) AS last_seen",
            )
        )
        .join(mapping, "mac", "left_anti")
    )


def estimate_peers(packets: DataFrame) -> DataFrame:
    """Return the packet count and approximate distinct counts of destination addresses and services per ``mac``."""

    def approx_distinct_sql(*columns: str) -> str:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"hll_sketch_estimate(hll_sketch_agg(if({all_not_null}, xxhash64({', '.join(columns)}), NULL), {SKETCH_BITS}))"

    return (
        packets.selectExpr(
            "*",
            f"CASE ip_proto WHEN {TCP} THEN tcp_dstport WHEN {UDP} THEN udp_dstport END AS port",
        )
        .groupBy("mac")
        .agg(
            *exprs(
                "count(*) AS packets",
                f"{approx_distinct_sql('ip_dst')} AS peers",
                f"{approx_distinct_sql('ip_dst', 'ip_proto', 'port')} AS services",
            )
        )
    )


def estimate_quantiles(
    df: DataFrame,
    features: Sequence[str] = ("frame_len", "frame_time_delta"),
    filled_features: Sequence[str] = ("ip_ttl", "tcp_window_size_value"),
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate feature quantiles per class, treating ``FILL_VALUE`` as null in ``filled_features``."""
    value_exprs = {name: f"double({name})" for name in features}
    value_exprs |= {
        name: f"double(nullif({name}, {FILL_VALUE}))" for name in filled_features
    }
    fractions = ", ".join(f"{percent / 100!r}D" for percent in percents)
    summaries_sql = ", ".join(
        f"""struct('{name}' AS feature, count({value}) AS value_count,
                   percentile_approx({value}, array({fractions}), {QUANTILE_ACCURACY}) AS estimates)"""
        for name, value in value_exprs.items()
    )
    return (
        df.groupBy("label")
        .agg(*exprs(f"array({summaries_sql}) AS summaries"))
        .selectExpr("label", "inline(summaries)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "label",
            "feature",
            f"array({', '.join(map(str, percents))})[place] AS quantile_percent",
            "value_count",
            "estimate",
        )
    )

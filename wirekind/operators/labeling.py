"""Label packets and flows with the device class of their sender."""

from pyspark.sql import Column, DataFrame

from wirekind.errors import InputError
from wirekind.functions.addresses import normalize_mac
from wirekind.functions.sql import exprs, named_exprs, quoted
from wirekind.operators.joins import join_lookup
from wirekind.schema import ADDRESS_COLUMNS

# Excludes ARP, plain IPv6 and other non-IPv4 traffic.
IS_IPV4 = "ip_src IS NOT NULL"

# Default column names in flow files for the sender's MAC and the class added by labeling.
FLOW_MAC_COLUMN = "src_mac"
FLOW_LABEL_COLUMN = "klasa_urzadzen"


def with_sender_mac(packets: DataFrame) -> DataFrame:
    """Add ``mac``, the canonical form of ``eth_src``."""
    return packets.withColumn("mac", normalize_mac("eth_src"))


def with_label(packets: DataFrame, mapping: DataFrame, how: str = "left") -> DataFrame:
    """Add the sender's ``mac`` and ``label``. Unmapped senders get a null label, or an ``inner`` join drops them."""
    return join_lookup(
        with_sender_mac(packets), mapping.select("mac", "label"), ["mac"], how
    )


def known_device_packets(frames: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the IPv4 packets whose sender is in the mapping, unchanged."""
    ipv4_packets = with_sender_mac(frames.where(IS_IPV4))
    return join_lookup(ipv4_packets, mapping.select("mac"), ["mac"], "left_semi").drop(
        "mac"
    )


def label_packets(frames: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the IPv4 packets of mapped senders with their ``label``, dropping addresses to prevent label leakage."""
    return with_label(frames.where(IS_IPV4), mapping, "inner").drop(
        "mac", *ADDRESS_COLUMNS
    )


def with_flow_label(
    flows: DataFrame,
    mapping: DataFrame,
    mac_column: str = FLOW_MAC_COLUMN,
    label_column: str = FLOW_LABEL_COLUMN,
) -> DataFrame:
    """Normalize the MAC column of any table to uppercase and add its class, which is null for unmapped MACs."""
    if mac_column not in flows.columns:
        raise InputError(
            f"The flows have no column {mac_column!r}, only {flows.columns}."
        )
    flows_with_mac = flows.withColumn("_mac", normalize_mac(mac_column))
    return (
        join_lookup(
            flows_with_mac,
            mapping.selectExpr("mac AS _mac", "label AS _label"),
            ["_mac"],
            "left",
        )
        .withColumns(named_exprs(**{mac_column: "upper(_mac)", label_column: "_label"}))
        .drop("_mac", "_label")
    )


def coverage_aggregates(
    mac_column: str = FLOW_MAC_COLUMN, label_column: str = FLOW_LABEL_COLUMN
) -> list[Column]:
    """Return aggregates that count total, labeled, unlabeled and invalid-MAC rows in ``with_flow_label`` output."""
    return exprs(
        "count(*) AS total_rows",
        f"count({quoted(label_column)}) AS kept_rows",
        f"count(*) - count({quoted(label_column)}) AS removed_rows",
        f"count(*) - count({quoted(mac_column)}) AS invalid_mac_rows",
    )

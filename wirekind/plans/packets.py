"""Queries that filter, label and profile packets."""

from pyspark.sql import DataFrame, SparkSession

from wirekind.jobs.export import PACKETS, store_packets
from wirekind.operators import labeling, profiles
from wirekind.operators.device_groups import find_device_groups, extract_local_edges
from wirekind.plans import inputs
from wirekind.schema import ENCODED_COLUMNS, FRAME_KEY


def store_ipv4_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Store the IPv4 packets as a typed table and as CSV, and read the table back."""
    store = inputs.create_store(spark, "ipv4-packets")
    store_packets(inputs.read_ipv4_packets(spark, folder), store)
    return store.read(PACKETS)


def known_device_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IPv4 packets sent by devices in the inventory, including the address columns."""
    frames = inputs.read_raw_frames(spark, folder)
    return labeling.known_device_packets(
        frames, inputs.read_packet_mapping(spark, folder)
    ).distinct()


def label_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Label each IPv4 packet with its source device's class and drop the address columns."""
    frames = inputs.read_raw_frames(spark, folder)
    return labeling.label_packets(
        frames, inputs.read_packet_mapping(spark, folder)
    ).distinct()


def class_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic per device class: packets, devices, bytes and protocol mix."""
    packets = inputs.read_raw_frames(spark, folder).where(labeling.IS_IPV4)
    labelled_df = labeling.with_label(
        packets, inputs.read_packet_mapping(spark, folder), "inner"
    )
    return profiles.class_traffic_profile(
        labelled_df.selectExpr(
            *FRAME_KEY, "label", "mac", "frame_len", *ENCODED_COLUMNS
        ).distinct()
    )


def unlisted_devices(spark: SparkSession, folder: str) -> DataFrame:
    """List the source devices missing from the inventory, with the traffic that labelling drops for each."""
    packets = inputs.read_ipv4_packets(
        spark, folder, "frame_time_epoch", "frame_len", "eth_src", "ip_src"
    )
    return profiles.find_unmapped_devices(
        packets, inputs.read_packet_mapping(spark, folder)
    )


def approx_device_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct destination addresses and services per device."""
    destinations_df = profiles.filter_valid_mac_packets(
        inputs.read_raw_frames(spark, folder)
    ).selectExpr(*FRAME_KEY, "mac", "ip_dst", "ip_proto", "tcp_dstport", "udp_dstport")
    return profiles.estimate_peers(destinations_df.distinct())


def local_device_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the traffic graph between local addresses."""
    return find_device_groups(
        extract_local_edges(inputs.read_raw_frames(spark, folder))
    )

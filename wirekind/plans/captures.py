"""Queries on the raw capture files."""

from pyspark.sql import DataFrame, SparkSession

from wirekind.jobs.decode import Decoded, write_audit
from wirekind.jobs.export import export_packets
from wirekind.jobs.ingest import LOADED_CAPTURES, load_new_captures
from wirekind.operators.headers import decode_headers
from wirekind.operators.reassembly import reassemble_protocol_stacks
from wirekind.operators.tcp_streams import summarize_streams
from wirekind.plans import inputs
from wirekind.schema import FRAME_KEY
from wirekind.scratch import new_scratch_path
from wirekind.sources.captures import (
    IS_CAPTURE,
    build_manifest,
    read_records,
    require_captures,
)
from wirekind.sources.tables import read_table


def capture_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the packet captures, excluding sidecars and other files."""
    return build_manifest(inputs.captures(spark, folder))


def capture_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each capture into numbered, timestamped frames, stopping at the first corrupt record."""
    return (
        read_records(inputs.captures(spark, folder))
        .where("frame_number IS NOT NULL")
        .drop("frame_bytes", "damage")
    )


def capture_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the Ethernet, IPv4, TCP and UDP header fields of every frame."""
    return Decoded.of(inputs.captures(spark, folder)).frames().drop("frame_protocols")


def capture_protocol_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the protocol stack of each IPv4 frame from that frame alone."""
    frames = decode_headers(read_records(inputs.captures(spark, folder)))
    return frames.where("ip_header IS NOT NULL").select(*FRAME_KEY, "frame_protocols")


def reassembled_protocol_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the full protocol stack of every frame by tracking TCP connections and IP fragments."""
    return reassemble_protocol_stacks(read_records(inputs.captures(spark, folder)))


def trunk_protocol_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the full protocol stack of every frame from the site uplinks, where IPv6 and raw IP are common."""
    return reassemble_protocol_stacks(_read_uplink_records(spark, folder))


def follow_tcp_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each uplink TCP stream, counting retransmitted, out-of-order, missing and TLS data."""
    return summarize_streams(_read_uplink_records(spark, folder))


def export_raw_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the IPv4 packets of all captures as one CSV table, and read it back."""
    return export_packets(
        inputs.captures(spark, folder), new_scratch_path(spark, "raw-export")
    ).rows


def export_labeled_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the packets sent by inventoried devices as a training CSV without addresses, and read it back."""
    mapping = inputs.read_packet_mapping(spark, folder)
    return export_packets(
        inputs.captures(spark, folder),
        new_scratch_path(spark, "labelled-export"),
        mapping,
    ).rows


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each capture in a labelled export: frames read, rows kept, and whether it is empty or corrupt."""
    audit = Decoded.of(inputs.captures(spark, folder)).audit(
        inputs.read_packet_mapping(spark, folder)
    )
    return write_audit(audit, new_scratch_path(spark, "audit")).table


def incremental_capture_ingest(
    spark: SparkSession, folder: str, cutoff: str = "2026-03-16 00:00:00Z"
) -> DataFrame:
    """Load captures that arrived before a cutoff, then all captures twice, and report which load ingested each."""
    store = inputs.create_store(spark, "packet-table")
    captures = read_table(spark, folder, "capture_files").where(IS_CAPTURE)
    for batch in (
        captures.where(f"arrived_at < TIMESTAMP '{cutoff}'"),
        captures,
        captures,
    ):
        load_new_captures(batch, store)
    return store.read(LOADED_CAPTURES)


def _read_uplink_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(require_captures(read_table(spark, folder, "trunk_captures")))

"""Export captures as CSV tables of packets or flows, and store packet tables.

Each export writes its table and an ``audit`` of the captures to the output folder; neither may already exist.
A corrupt capture is read up to the corruption, or fails the export if ``strict`` is set. An empty result also fails it.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wirekind import scratch
from wirekind.jobs.decode import Audit, Decoded, audit_captures, write_audit
from wirekind.operators.flow_meter import flow_meter_features
from wirekind.operators.flows import IDLE_TIMEOUT_SECONDS, packet_flows
from wirekind.operators.inventory import build_device_mapping
from wirekind.operators.labeling import IS_IPV4
from wirekind.schema import CSV_NAMES, TCP, UDP
from wirekind.sources.captures import find_captures
from wirekind.sources.csv import write_csv
from wirekind.sources.store import Table, TableStore, retry_on_conflict
from wirekind.sources.workbooks import read_inventory

PACKETS = Table("packets", whole=True)


@dataclass(frozen=True)
class ExportResult:
    """A DataFrame that reads the exported CSV, and the audit of its source captures."""

    rows: DataFrame
    audit: Audit


def export_packets(
    captures: DataFrame,
    output: str,
    mapping: DataFrame | None = None,
    strict: bool = False,
    wanted: str = IS_IPV4,
) -> ExportResult:
    """Write matching packets to ``<output>/packets``. With a mapping, write only labelled packets, without addresses.

    ``wanted`` is a SQL predicate on the decoded fields, such as ``tcp_dstport = 443`` or ``true``.
    """
    with scratch.scope():
        decoded = Decoded.of(captures).staged()
        audit = write_audit(
            decoded.audit(mapping, wanted), f"{output}/audit"
        ).require_packets(strict)
        packets = (
            decoded.raw_packets(wanted)
            if mapping is None
            else decoded.labelled_packets(mapping, wanted)
        )
        return ExportResult(write_csv(packets, f"{output}/packets", CSV_NAMES), audit)


def export_flows(
    captures: DataFrame,
    output: str,
    idle_seconds: int = IDLE_TIMEOUT_SECONDS,
    full: bool = False,
    strict: bool = False,
) -> ExportResult:
    """Write flows to ``<output>/flows``, each tagged with its ``source_pcap``. ``full`` adds all flow meter features."""
    decoded = Decoded.of(captures).staged()
    has_ports = f"CASE ip_proto WHEN {TCP} THEN tcp_srcport WHEN {UDP} THEN udp_srcport END IS NOT NULL"
    audit = write_audit(
        audit_captures(decoded.rows, flow_packets=has_ports), f"{output}/audit"
    ).require_packets(strict)
    build_flows = (
        flow_meter_features if full else partial(packet_flows, drop_repeats=False)
    )
    flows = build_flows(decoded.frames(), idle_seconds)
    return ExportResult(
        write_csv(
            flows.withColumnRenamed("source_file", "source_pcap"), f"{output}/flows"
        ),
        audit,
    )


def export_packets_from_path(
    spark: SparkSession,
    capture_path: str,
    output: str,
    inventory_path: str | None = None,
    **options,
) -> ExportResult:
    """Run ``export_packets`` on a capture file or folder tree, labelling the packets if an inventory is given."""
    mapping = (
        None
        if inventory_path is None
        else build_device_mapping(read_inventory(spark, inventory_path))
    )
    return export_packets(
        find_captures(spark, capture_path), output, mapping, **options
    )


def export_flows_from_path(
    spark: SparkSession, capture_path: str, output: str, **options
) -> ExportResult:
    """Run ``export_flows`` on a capture file or folder tree."""
    return export_flows(find_captures(spark, capture_path), output, **options)


@retry_on_conflict
def store_packets(packets: DataFrame, store: TableStore) -> str:
    """Overwrite the store's ``PACKETS`` table with ``packets`` and return the folder of their CSV copy."""
    with store.commit() as commit:
        write_csv(commit.append(PACKETS, packets), f"{commit.folder}/csv")
    return f"{store.path}/batch={commit.number}/csv"

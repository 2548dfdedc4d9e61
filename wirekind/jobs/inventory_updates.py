"""Merge site update sheets into the stored device mapping, then propagate the changes to stored packet labels.

Each step is a single atomic commit, and relabelling writes only changed rows. An interrupted step leaves the existing
tables intact and is safe to rerun. Steps are idempotent.
"""

from pyspark.sql import DataFrame

from wirekind.operators.inventory import (
    diff_mappings,
    merge_updates,
    find_rejected_sheets,
    extract_sheet_mappings,
)
from wirekind.operators.joins import join_lookup
from wirekind.operators.labeling import IS_IPV4, label_packets, with_sender_mac
from wirekind.schema import FRAME_KEY
from wirekind.sources.store import Table, TableStore, retry_on_conflict

MAPPING = Table("mapping", whole=True, schema="mac string, label string")
LAST_MERGE = Table("last_merge", whole=True)
REJECTED_SHEETS = Table("rejected_sheets", whole=True)
LAST_RELABELLING = Table("last_relabelling", whole=True)

# A null label is a tombstone: the packet's label has been deleted.
_PACKET_LABELS = Table(
    "packet_labels",
    FRAME_KEY,
    schema="source_file string, frame_number bigint, label string",
)

# Snapshot of the mapping that was last applied to the stored packet labels.
_APPLIED_MAPPING = Table("applied_mapping", whole=True, schema=MAPPING.schema)


@retry_on_conflict
def store_mapping(mapping: DataFrame, store: TableStore) -> None:
    with store.commit() as commit:
        commit.append(MAPPING, mapping.select("mac", "label"))


@retry_on_conflict
def merge_sheets(sheets: DataFrame, store: TableStore) -> DataFrame:
    """Apply inserts, updates and deletes to the stored mapping, and return the action taken for each MAC.

    Sheets without a MAC or class column are quarantined in ``REJECTED_SHEETS``.
    """
    with store.commit() as commit:
        commit.append(REJECTED_SHEETS, find_rejected_sheets(sheets))
        merged = commit.append(
            LAST_MERGE,
            merge_updates(store.read(MAPPING), extract_sheet_mappings(sheets)),
        )
        commit.append(
            MAPPING,
            merged.selectExpr("mac", "new_label AS label").where("label IS NOT NULL"),
        )
    return store.read(LAST_MERGE, commit.number)


def read_packet_labels(store: TableStore) -> DataFrame:
    """Return the key and label of every labelled packet."""
    return store.read(_PACKET_LABELS).where("label IS NOT NULL")


@retry_on_conflict
def store_packet_labels(frames: DataFrame, store: TableStore) -> None:
    """Label ``frames`` using the stored mapping and replace all stored packet labels with the result."""
    with store.commit() as commit:
        mapping = commit.append(_APPLIED_MAPPING, store.read(MAPPING))
        labels = label_packets(frames, mapping).select(*FRAME_KEY, "label").distinct()
        if store.has(_PACKET_LABELS):
            labels = labels.join(
                read_packet_labels(store).drop("label"), list(FRAME_KEY), "full"
            )
        commit.append(_PACKET_LABELS, labels)


@retry_on_conflict
def relabel_packets(frames: DataFrame, store: TableStore) -> DataFrame:
    """Sync the stored packet labels with the stored mapping, and return the packets whose label changed."""
    with store.commit() as commit:
        mapping_diff = diff_mappings(
            store.read(_APPLIED_MAPPING),
            commit.append(_APPLIED_MAPPING, store.read(MAPPING)),
        )
        affected_packets = join_lookup(
            with_sender_mac(frames.where(IS_IPV4)), mapping_diff, ["mac"]
        )
        changes = affected_packets.select(
            *FRAME_KEY, "old_label", "new_label", "action"
        ).distinct()
        changes = commit.append(LAST_RELABELLING, changes)
        commit.append(
            _PACKET_LABELS, changes.selectExpr(*FRAME_KEY, "new_label AS label")
        )
    return store.read(LAST_RELABELLING, commit.number)

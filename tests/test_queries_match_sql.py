"""Test that queries with a reference SQL implementation return the same rows as DuckDB."""

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import CAMERA, PLUG, table, make_out_of_order_frames
from wirekind.plans.catalog import discover_queries, list_sql_names
from wirekind.sources.tables import SCHEMAS, read_table

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in list_sql_names() if name in QUERIES]


@pytest.fixture(scope="module")
def unruly_tables(spark, tiny_tables, tmp_path_factory):
    """Extend the tiny tables with out-of-order frames, duplicating one so that it makes up a third of all frames."""
    tables_dir = tmp_path_factory.mktemp("unruly")
    frames = make_out_of_order_frames(seed=1)
    devices = [(CAMERA, "camera"), (PLUG, " "), (PLUG, None)]
    extra_rows = {
        "frames": frames + frames[:1] * 1200,
        "device_inventory": [
            {"row_no": -9 + n, "mac_address": mac, "device_class": label}
            for n, (mac, label) in enumerate(devices)
        ],
    }
    for name in SCHEMAS:
        df = read_table(spark, tiny_tables, name).union(
            table(spark, name, extra_rows.get(name, []))
        )
        pq.write_table(df.toArrow(), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize(
    "name",
    [
        "training_features",
        "displayed_delta_skew",
        "score_packets",
        "ordered_split",
        "known_device_packets",
        "packet_flows",
        "flow_statistics",
        "packet_csv_scan",
        "label_flows",
        "label_flow_folder",
        "run_log",
    ],
)
def test_large_data_code_paths_match_reference_sql(
    spark, unruly_tables, tiny_blocks, no_broadcast, name
):
    assert_same_rows(QUERIES[name](spark, unruly_tables), run_sql(name, unruly_tables))

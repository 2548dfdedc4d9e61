"""Read the input tables from ``<input_dir>/<name>.parquet`` with explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "frames": """
        source_file string, frame_number bigint, frame_time_epoch decimal(19,9), frame_len int,
        eth_src string, ip_src string, ip_dst string, ip_proto int, ip_len int, ip_ttl int,
        ip_flags_df int, ip_dsfield_dscp int, tcp_srcport int, tcp_dstport int, tcp_len int,
        tcp_hdr_len int, tcp_flags string, tcp_window_size_value int, udp_srcport int,
        udp_dstport int, udp_length int, frame_protocols string, arrived_at timestamp""",
    "capture_files": "source_file string, arrived_at timestamp, file_bytes binary",
    "trunk_captures": "source_file string, arrived_at timestamp, file_bytes binary",
    "export_lines": "export_file string, line_no bigint, line_text string",
    "flow_records": """
        flow_file string, line_no bigint, src_mac string, src_ip string, dst_ip string, src_port int,
        dst_port int, ip_proto int, started_at timestamp, flow_duration double, fwd_packets bigint,
        bwd_packets bigint, fwd_bytes bigint, bwd_bytes bigint""",
    "device_inventory": "row_no bigint, mac_address string, device_class string, device_name string",
    "inventory_sheets": "sheet_id bigint, sheet_row bigint, uploaded_at timestamp, cells array<string>",
    "model_outputs": """
        run_id bigint, sample_idx bigint, model_name string, frame_time_epoch decimal(19,9),
        eth_src string, ip_src string, predicted string, classes array<string>,
        probabilities array<double>""",
    "holdout_pairs": """
        run_id bigint, phase string, round_no int, sample_idx bigint, label string, predicted string""",
    "search_trials": "run_id bigint, attempt int, params string, fold int, score double",
    "run_events": """
        event_id bigint, run_id bigint, attempt int, kind string, entry_name string, text_value string,
        metric_value double, metric_step int, logged_at timestamp""",
    "model_registry": """
        model_name string, model_version string, stage string,
        tags array<struct<tag_name string, tag_value string>>, created_at timestamp""",
    "forest_trees": """
        model_name string, model_version string, tree_no int, classes array<string>,
        nodes array<struct<feature string, threshold double, left_pos int, right_pos int,
                           leaf_probs array<double>>>""",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as settings or scores. Using Arrow avoids running a Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

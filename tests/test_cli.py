"""End-to-end CLI tests using a capture directory and a device inventory."""

import json

import pandas as pd
import pyarrow.parquet as pq
import pytest
from wirekind.cli import main


def run(*args) -> None:
    main([str(arg) for arg in args])


def read_csv_parts(directory) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(directory.glob("*.csv"))), ignore_index=True
    )


@pytest.fixture(scope="module")
def site(spark, tiny_tables, tmp_path_factory):
    """Write the captures and device inventory from ``tiny_tables`` to a temporary directory."""
    site_dir = tmp_path_factory.mktemp("site")
    for row in pq.read_table(f"{tiny_tables}/capture_files.parquet").to_pylist():
        path = site_dir / "captures" / row["source_file"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["file_bytes"])
    inventory = pd.read_parquet(f"{tiny_tables}/device_inventory.parquet").sort_values(
        "row_no"
    )
    inventory[["mac_address", "device_class"]].to_csv(
        site_dir / "devices.csv", index=False
    )
    return site_dir


def test_prepare_table_accepts_exported_packets(site, tmp_path):
    run("export-packets", site / "captures", tmp_path / "export")
    run("prepare-table", tmp_path / "export/packets", tmp_path / "prepared")
    exported = read_csv_parts(tmp_path / "export/packets")
    prepared = pd.read_parquet(tmp_path / "prepared/table")
    assert sorted(prepared.frame_time_delta) == pytest.approx(
        sorted(exported["frame.time_delta"])
    )


def test_label_flows_accepts_exported_flows(site, tmp_path):
    run("export-flows", site / "captures", tmp_path / "export")
    run(
        "label-flows",
        tmp_path / "export/flows",
        site / "devices.csv",
        tmp_path / "labelled",
    )
    labelled = read_csv_parts(tmp_path / "labelled")
    assert (
        0
        < labelled.klasa_urzadzen.count()
        == len(labelled)
        < len(read_csv_parts(tmp_path / "export/flows"))
    )


def test_query_prints_named_query_result(spark, tiny_tables, capsys):
    run("query", tiny_tables, "class_distribution")
    assert "camera" in capsys.readouterr().out


def test_invalid_input_exits_with_error_message(site, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("classify-captures", site / "captures", "no such model", tmp_path)
    assert "no such model" in capsys.readouterr().err

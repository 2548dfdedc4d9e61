import csv
import io
import random

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import CAMERA, PLUG, STRANGER, make_mapping_df
from wirekind.errors import InputError
from wirekind.jobs.flow_labeling import (
    label_flow_csv,
    label_flow_folder,
    label_flow_records,
)
from wirekind.plans import inputs
from wirekind.sources.tables import read_table

LINES_SCHEMA = "relative_path string, line_no bigint, line_text string"


def read_text_files(directory) -> dict[str, str]:
    return {
        str(path.relative_to(directory)): path.read_text()
        for path in directory.rglob("*")
        if path.is_file()
    }


def test_label_flow_csv_preserves_columns_and_drops_unlabelled_rows(spark, tmp_path):
    (tmp_path / "flows.csv").write_text(
        f'pkts/s.max,sender,note\n007,{CAMERA},""\n1.50,{STRANGER},x\n,junk,\n'
    )
    column_options = {"mac_column": "sender", "label_column": "class"}
    result = label_flow_csv(
        spark,
        str(tmp_path / "flows.csv"),
        make_mapping_df(spark),
        str(tmp_path / "out"),
        **column_options,
    )
    assert (
        result.total_rows,
        result.kept_rows,
        result.removed_rows,
        result.invalid_mac_rows,
    ) == (3, 1, 2, 1)
    assert result.rows.columns == ["pkts/s.max", "sender", "note", "class"]
    assert collect_sorted_rows(result.rows) == [("007", CAMERA.upper(), "", "camera")]
    with pytest.raises(InputError, match="src_mac"):
        label_flow_csv(
            spark,
            str(tmp_path / "flows.csv"),
            make_mapping_df(spark),
            str(tmp_path / "other"),
        )


def test_label_flow_folder_preserves_directory_layout_and_per_file_headers(
    spark, tmp_path
):
    (tmp_path / "in/site 1").mkdir(parents=True)
    (tmp_path / "in/site 1/küche 50%.csv").write_text(
        f'note,src_mac,x\n"a, ""b""","{CAMERA}",1\n\nshort\n'
    )
    (tmp_path / "in/again.csv").write_text(
        f"src_mac,klasa_urzadzen,x\n{PLUG.replace(':', '-')},old,2\n"
    )
    (tmp_path / "in/skipped.csv.bak").write_text("x\n1\n")
    row_counts_df = label_flow_folder(
        spark, str(tmp_path / "in"), make_mapping_df(spark), str(tmp_path / "out")
    )
    assert read_text_files(tmp_path / "out") == {
        "site 1/küche 50%.csv": (
            f'note,src_mac,x,klasa_urzadzen\n"a, ""b""",{CAMERA.upper()},1,camera\nshort,,,unknown\n'
        ),
        "again.csv": f"src_mac,klasa_urzadzen,x\n{PLUG.upper()},plug,2\n",
    }
    assert collect_sorted_rows(row_counts_df) == [
        ("again.csv", 1),
        ("site 1/küche 50%.csv", 2),
    ]
    for pattern, error_message in (("*.bak", "src_mac"), ("*.tsv", "No file")):
        with pytest.raises(InputError, match=error_message):
            label_flow_folder(
                spark,
                str(tmp_path / "in"),
                make_mapping_df(spark),
                str(tmp_path / "other"),
                pattern,
            )


def test_returned_records_match_written_files(spark, tables, tmp_path):
    records_df = read_table(spark, tables, "flow_records")
    result = label_flow_records(
        records_df, inputs.read_flow_mapping(spark, tables), str(tmp_path)
    )
    columns = ("line_no", "src_mac", "dst_port", "klasa_urzadzen")
    written_rows = [
        (path, *(row[column] for column in columns))
        for path, text in read_text_files(tmp_path).items()
        for row in csv.DictReader(text.splitlines())
    ]
    assert sorted(written_rows) == collect_sorted_rows(
        result.rows, "flow_file", *[f"coalesce(string({name}), '')" for name in columns]
    )


def test_handles_hidden_files_header_only_files_and_multiline_fields(spark, tmp_path):
    row = f'"two\nlines",{CAMERA}\n'
    files = {"a.csv": row, "_b.csv": row, "_site/.c.csv": row, "bare.csv": ""}
    (tmp_path / "in/_site").mkdir(parents=True)
    for name, rows in files.items():
        (tmp_path / "in" / name).write_text(f"note,src_mac\n{rows}")

    label_flow_folder(
        spark, str(tmp_path / "in"), make_mapping_df(spark), str(tmp_path / "tree")
    )
    assert read_text_files(tmp_path / "tree") == {
        name: f"note,src_mac,klasa_urzadzen\n{rows.replace(CAMERA, CAMERA.upper() + ',camera')}"
        for name, rows in files.items()
    }
    result = label_flow_csv(
        spark, str(tmp_path / "in"), make_mapping_df(spark), str(tmp_path / "table")
    )
    assert (result.total_rows, result.kept_rows, result.removed_rows) == (3, 3, 0)
    assert (
        collect_sorted_rows(result.rows)
        == [("two\nlines", CAMERA.upper(), "camera")] * 3
    )

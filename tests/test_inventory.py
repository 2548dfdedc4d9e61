from zipfile import ZipFile

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    CAMERA,
    PLUG,
    STRANGER,
    timestamp_at,
    frame,
    make_mapping_df,
    table,
)
from wirekind.cli import main
from wirekind.errors import InputError
from wirekind.jobs import inventory_updates as updates
from wirekind.operators.inventory import (
    build_device_mapping,
    find_rejected_sheets,
    sheet_columns,
)
from wirekind.sources.paths import SharedPath
from wirekind.sources.tables import create_small_df
from wirekind.sources.workbooks import read_inventory


def sheets(spark, *contents):
    rows = [
        {
            "sheet_id": sheet_id,
            "sheet_row": row_number,
            "uploaded_at": timestamp_at(0),
            "cells": cells,
        }
        for sheet_id, content in enumerate(contents, 1)
        for row_number, cells in enumerate(content, 1)
        if cells is not None
    ]
    return table(spark, "inventory_sheets", rows)


def test_blank_class_deletes_mapping_only_when_enabled(spark):
    rows = [
        (3, CAMERA, None),
        (1, CAMERA, "plug"),
        (2, CAMERA.upper(), "hub"),
        (4, PLUG, " "),
        (5, "junk", "bulb"),
    ]
    inventory_df = create_small_df(
        spark, rows, "row_no bigint, ` Adres MAC` string, KLASA string"
    )
    assert collect_sorted_rows(build_device_mapping(inventory_df)) == [
        (CAMERA, "hub", 2),
        (PLUG, " ", 4),
    ]
    assert collect_sorted_rows(
        build_device_mapping(inventory_df, blank_erases=True)
    ) == [(PLUG, " ", 4)]


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        ("row_no bigint, hardware string, class string", [(1, CAMERA, "camera")]),
        ("row_no bigint, mac string, category string", [(1, CAMERA, "camera")]),
        (
            "row_no bigint, mac string, class string",
            [(1, "junk", "camera"), (2, CAMERA, "")],
        ),
    ],
)
def test_rejects_invalid_inventory(spark, schema, rows):
    with pytest.raises(InputError):
        build_device_mapping(create_small_df(spark, rows, schema))


def test_resolves_headers_by_priority_then_rightmost_column(spark):
    sheets_df = sheets(
        spark,
        [["mac", " MAC Address ", None, "KLASA_URZĄDZENIA", "mac address"]],
        [["MAC", "category"]],
        [None, [CAMERA, "camera"]],
        [[]],
    )
    expected = [
        (1, 5, 4, True),
        (2, 1, None, False),
        (3, None, None, False),
        (4, None, None, False),
    ]
    assert collect_sorted_rows(sheet_columns(sheets_df).drop("headers")) == expected
    assert collect_sorted_rows(find_rejected_sheets(sheets_df)) == [
        (2, ["MAC", "category"]),
        (3, None),
        (4, []),
    ]


def test_reads_inventory_from_first_worksheet(spark, store, tmp_path):
    xml_rows = [
        '<c r="B1" t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c>',
        f'<c r="B2" t="inlineStr"><is><t>{CAMERA}</t></is></c><c r="AB2" t="s"><v>2</v></c>',
        '<c/><c><v>120000000001</v></c><c r="AB9"><v>7</v></c>',
    ]
    xlsx_parts = {
        "workbook.xml": '<sheets xmlns:r="urn:links"><sheet r:id="rId2"/><sheet r:id="rId1"/></sheets>',
        "_rels/workbook.xml.rels": """
            <Relationship Id="rId1" Type="a/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="rId2" Type="a/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="rId3" Type="a/sharedStrings" Target="sharedStrings.xml"/>""",
        "sharedStrings.xml": "<si><t>MAC</t></si><si><t>Klasa</t></si><si><r><t>tür</t></r><r><t>klingel</t></r></si>",
        "worksheets/sheet2.xml": f"<sheetData>{''.join(f'<row>{row}</row>' for row in xml_rows)}</sheetData>",
    }
    with ZipFile(tmp_path / "devices.xlsx", "w") as workbook:
        for name, content in xlsx_parts.items():
            workbook.writestr(
                f"xl/{name}", f'<part xmlns="urn:sheets">{content}</part>'
            )

    expected = [(CAMERA, "türklingel"), ("12:00:00:00:00:01", "7")]
    assert (
        collect_sorted_rows(
            build_device_mapping(read_inventory(spark, str(tmp_path / "devices.xlsx"))),
            "mac",
            "label",
        )
        == expected
    )
    main(["merge-sheets", str(tmp_path), str(store.path)])
    assert collect_sorted_rows(store.read(updates.MAPPING)) == expected


def test_updates_are_atomic_and_idempotent(spark, store, monkeypatch):
    updates_df = sheets(
        spark,
        [["mac", "class"], [CAMERA, "bulb"], [STRANGER, "hub"]],
        [
            ["class", "mac"],
            ["Camera", CAMERA],
            ["plug", PLUG],
            ["", PLUG],
            ["short row"],
        ],
        [["no", "headers"]],
    )
    frames_df = table(
        spark,
        "frames",
        [frame(n, eth_src=mac) for n, mac in enumerate([CAMERA, PLUG, STRANGER])] * 2,
    )
    updates.store_mapping(make_mapping_df(spark), store)
    updates.store_packet_labels(frames_df, store)

    def interrupt_before_commit(staging_path, target):
        raise KeyboardInterrupt

    steps = [
        (updates.merge_sheets, updates_df, lambda: store.read(updates.MAPPING)),
        (updates.relabel_packets, frames_df, lambda: updates.read_packet_labels(store)),
    ]
    for step, source_df, read_target in steps:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(SharedPath, "move_to", interrupt_before_commit)
            step(source_df, store)
        assert collect_sorted_rows(read_target(), "label") == [("camera",), ("plug",)]
        assert collect_sorted_rows(step(source_df, store), "action") == [
            ("deleted",),
            ("inserted",),
            ("updated",),
        ]
        assert step(source_df, store).where("action != 'unchanged'").isEmpty()
    assert collect_sorted_rows(store.read(updates.MAPPING)) == [
        (CAMERA, "Camera"),
        (STRANGER, "hub"),
    ]
    assert collect_sorted_rows(updates.read_packet_labels(store)) == [
        ("a.pcap", 0, "Camera"),
        ("a.pcap", 2, "hub"),
    ]
    assert collect_sorted_rows(store.read(updates.REJECTED_SHEETS)) == [
        (3, ["no", "headers"])
    ]
    updates.store_packet_labels(frames_df.where("frame_number > 0"), store)
    assert collect_sorted_rows(updates.read_packet_labels(store)) == [
        ("a.pcap", 2, "hub")
    ]

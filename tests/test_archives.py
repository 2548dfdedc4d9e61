"""Tests for compressed CSV files. The rows are synthetic, and some files are deliberately corrupt."""

import bz2
import gzip
import lzma
import random

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.rows import CAMERA, make_mapping_df
from wirekind.cli import main
from wirekind.jobs.flow_labeling import label_flow_folder

CODECS = {"": bytes, ".gz": gzip.compress, ".bz2": bz2.compress}
LONG_TEXT = b"".join(
    b"%d,%x\n" % (n, random.Random(n).getrandbits(128)) for n in range(1, 12_001)
)


def test_loads_plain_compressed_and_hidden_files_into_one_table(spark, tmp_path):
    label = ' a "b",\r\nküche\r\n\n '
    content = f'﻿label,frame.len\r\n"{label.replace(chr(34), chr(34) * 2)}",60\r\n\r\n,7.0\r\n,7.0'.encode()
    input_dir = tmp_path / "in [1]"
    (input_dir / "site 50%+").mkdir(parents=True)
    codec_by_suffix = dict(zip(CODECS, ("none", "gzip", "bzip2"), strict=True))
    suffix_by_name = {
        f"{prefix}{codec}.csv": suffix
        for suffix, codec in codec_by_suffix.items()
        for prefix in ("site 50%+/", "_", "12:00 ")
    }
    for name, suffix in suffix_by_name.items():
        (input_dir / (name + suffix)).write_bytes(CODECS[suffix](content))
    for name, file_bytes in {
        "empty.csv": b"",
        "empty.csv.bz2": bz2.compress(b""),
        "notes.txt.gz": b"junk",
    }.items():
        (input_dir / name).write_bytes(file_bytes)

    main(["load-exports", str(input_dir), str(tmp_path / "out")])
    records = [(1, label, 60), (2, None, 7), (3, None, 7)]
    expected = sorted(
        (name, codec_by_suffix[suffix], *record)
        for name, suffix in suffix_by_name.items()
        for record in records
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        collect_sorted_rows(
            output_df, "export_file", "compression", "record_no", "label", "frame_len"
        )
        == expected
    )


def test_labeling_preserves_compression_codec_of_each_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for suffix, compress in CODECS.items():
        (tmp_path / f"in/a.csv{suffix}").write_bytes(
            compress(f"src_mac\n{CAMERA}\n".encode())
        )
    label_flow_folder(
        spark, str(tmp_path / "in"), make_mapping_df(spark), str(tmp_path / "out")
    )
    for suffix, decompress in zip(
        CODECS, (bytes, gzip.decompress, bz2.decompress), strict=True
    ):
        output_csv = decompress((tmp_path / f"out/a.csv{suffix}").read_bytes()).decode()
        assert output_csv == f"src_mac,klasa_urzadzen\n{CAMERA.upper()},camera\n"

"""Deduplicate a stream by key, with no limit on how late a duplicate can arrive.

A key consists of a group, such as a capture, and a sequence number within that group. ``dropDuplicates`` would keep
one state entry per row. This module keeps one bitmap per group and block of 32,768 sequence numbers instead, which
also distributes a long capture across many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

from wirekind.functions.sql import exprs
from wirekind.streaming.state import packed, unpacked, with_state, without_close_copies

_BLOCK_BITS = 15


def deduplicate_stream(df: DataFrame, key: tuple[str, str]) -> DataFrame:
    """Drop duplicate rows from a stream. ``key`` names the group column and the sequence number column."""
    group_col, seq_col = key
    bitmap_cols = exprs(
        f"shiftright({seq_col}, {_BLOCK_BITS}) AS block",
        f"int({seq_col} & {2**_BLOCK_BITS - 1}) AS place",
    )
    keyed_df = without_close_copies(
        df.select(group_col, *bitmap_cols, packed("*").alias("row"))
    )
    deduplicated_df = with_state(
        keyed_df, [group_col, "block"], _filter_unseen_rows, "row string", "seen binary"
    )
    return deduplicated_df.select(unpacked("row", df.schema)).select("row.*")


def _filter_unseen_rows(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = np.zeros(1 << _BLOCK_BITS, bool)
    if state.exists:
        stored_bits = np.unpackbits(np.frombuffer(state.get[0], np.uint8))
        seen[: len(stored_bits)] = stored_bits
    for chunk in chunks:
        offsets, first_indices = np.unique(chunk["place"].to_numpy(), return_index=True)
        yield pd.DataFrame(
            {"row": chunk["row"].to_numpy()[first_indices[~seen[offsets]]]}
        )
        seen[offsets] = True
    state.update((np.packbits(seen).tobytes().rstrip(b"\0"),))

"""Parse web pages once and store them in shards: bounded subsets of a host's pages, each one compressed row."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wirekind.llm.documents import sanitize_text
from wirekind.llm.html_blocks import parse_page, to_outline
from wirekind.llm.staging import stage_bulk
from wirekind.operators.execution import estimate_size_bytes, is_small
from wirekind.operators.joins import join_lookup
from wirekind.scratch import stage

# Approximate limits on the pages and HTML bytes per shard. Neither affects the results.
MAX_SHARD_PAGES = 512
MAX_SHARD_BYTES = 8 << 20

# The HTML is shuffled in this many passes, so that only part of it is on executor disks at any time.
_TURNS = 3

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

# ``share`` is the shard id, and ``text_keys`` holds the hash of each page's text. ``outlines`` and ``texts`` are
# pickled, compressed lists with one entry per page.
_SHARD_SCHEMA = pa.schema(
    {
        "share": pa.int64(),
        "host": pa.int64(),
        "names": pa.list_(pa.struct({"page_id": pa.int64(), "url": pa.string()})),
        "text_keys": pa.list_(pa.int64()),
        "outlines": pa.binary(),
        "texts": pa.binary(),
    }
)

type Share = dict[str, pa.Scalar]


class PageShards:
    """A staged ``table`` of page shards. Large hosts are salted across multiple shards to avoid data skew."""

    def __init__(self, pages: DataFrame, max_shard_pages: int = MAX_SHARD_PAGES):
        url = F.col("url").cast("string")
        host = F.xxhash64(
            _to_lowercase(
                F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1)
            )
        )
        page_id = F.col("page_id").cast("long").alias("page_id")
        keyed_pages = pages.select(
            page_id,
            url.alias("url"),
            sanitize_text("html").alias("html"),
            host.alias("host"),
        )
        num_shards = F.ceil(
            F.greatest(
                F.count("*") / max_shard_pages,
                F.sum(F.octet_length("html")) / MAX_SHARD_BYTES,
            )
        )
        large_hosts = stage(
            keyed_pages.groupBy("host")
            .agg(num_shards.alias("shares"))
            .where("shares > 1")
        )
        salt = F.pmod(
            F.xxhash64("page_id", "url", "html"), F.coalesce("shares", F.lit(1))
        )
        sharded_pages = join_lookup(
            keyed_pages, large_hosts, ["host"], "left"
        ).withColumn("share", F.xxhash64("host", salt))

        num_cores = pages.sparkSession.sparkContext.defaultParallelism
        # Parsing costs far more per byte than the joins that the session's shuffle partition count is tuned for.
        max_tasks = 8 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = max(
            num_cores, min(max_tasks, estimate_size_bytes(pages) // MAX_SHARD_BYTES)
        )
        num_passes = 1 if is_small(pages) else _TURNS
        pass_inputs = (
            sharded_pages.where(F.pmod("share", F.lit(num_passes)) == pass_idx)
            for pass_idx in range(num_passes)
        )
        grouped = (
            df.repartition(self._tasks, "share").groupBy("share") for df in pass_inputs
        )
        parsed = [
            stage_bulk(
                shards.applyInArrow(_parse_shard, from_arrow_schema(_SHARD_SCHEMA))
            )
            for shards in grouped
        ]
        self.table = reduce(DataFrame.union, parsed)

    def apply(
        self,
        func: Callable[[Share], dict],
        columns: Sequence[str],
        side_inputs: Sequence[DataFrame],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``func`` to each shard and return its output rows with the ``share`` and ``host`` columns appended.

        ``func`` receives the given ``columns`` and those of the ``side_inputs``, which have at most one row per shard.
        """

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    shard = {name: batch[name][row_idx] for name in batch.column_names}
                    result = pa.RecordBatch.from_pydict(func(shard), schema)
                    for name in ("share", "host"):
                        result = result.append_column(
                            name, pa.repeat(shard[name], len(result))
                        )
                    yield result

        shards = self.table.select("share", "host", *columns).repartition(
            self._tasks, "share"
        )
        for side_input in side_inputs:
            shards = shards.join(
                side_input.repartition(self._tasks, "share").hint("shuffle_hash"),
                "share",
                "left",
            )
        return shards.mapInArrow(
            process_batches,
            from_arrow_schema(schema).add("share", "long").add("host", "long"),
        )


def hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def unpack(scalar: pa.Scalar) -> list:
    payload = scalar.as_py()
    return pickle.loads(pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"))


def _compress_values(values: list) -> bytes:
    serialized = pickle.dumps(values)
    return len(serialized).to_bytes(8) + pa.Codec("zstd", 4).compress(
        serialized, asbytes=True
    )


def _parse_shard(rows: pa.Table) -> pa.Table:
    outlines, texts = [], []
    for html in rows["html"]:
        page = parse_page(html.as_py())
        outlines.append(to_outline(page))
        texts.append([block.text for block in page.blocks])
    shard = rows.select(["share", "host"])[:1].to_pylist()[0] | {
        "names": rows.select(["page_id", "url"]).to_pylist(),
        "text_keys": [hash_text("\n".join(blocks)) for blocks in texts],
        "outlines": _compress_values(outlines),
        "texts": _compress_values(texts),
    }
    return pa.Table.from_pylist([shard], _SHARD_SCHEMA)


def _to_lowercase(text: Column) -> Column:
    """Lowercase ``text``. The ASCII fast path avoids Spark's Unicode case tables, which take each JVM many seconds to build."""
    ascii_lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), ascii_lowered).otherwise(
        F.lower(text)
    )

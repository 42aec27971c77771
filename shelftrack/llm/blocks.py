"""Partition a corpus into evenly sized blocks of documents, and group rows by block.

Some operators shuffle one record per word. One Spark row per record would be several times larger
than the corpus, so each task packs its records for a block into a *bundle*: a single row with one
array column per field. There are never more bundles than records.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelftrack.llm.arrays import changes
from shelftrack.llm.columns import limit_arrow_batches

BLOCK_BYTES = 5 * 2**20

_MIN_BLOCK_BYTES = 2**17
_ROW_BYTES = 16
# Above _MANY_TASKS tasks per stage, each task processes up to _BLOCKS_PER_TASK blocks sequentially.
_MANY_TASKS, _BLOCKS_PER_TASK = 50_000, 32


@dataclass(frozen=True)
class Blocks:
    """A partitioning of a ``corpus_bytes`` corpus into ``count`` blocks that each fit in memory.

    Fewer, larger blocks put more records in each bundle, so for a large corpus use the largest
    blocks that fit in executor memory.
    """

    count: int
    corpus_bytes: int

    @classmethod
    def covering(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Size blocks to about ``block_bytes`` of text, or less to use all shuffle partitions."""
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        min_blocks = min(num_partitions, total_bytes // _MIN_BLOCK_BYTES)
        return cls(max(math.ceil(total_bytes / block_bytes), min_blocks), total_bytes)

    def split(
        self, docs: DataFrame, *int_cols: Column, seed: int = 0, shift: Column | int = 0
    ) -> GroupedData:
        """Hash-partition documents and extra ``int_cols`` into blocks for ``sort_block_documents``.

        Duplicate texts are spread across all blocks. ``shift`` offsets a row's block ID.
        """
        limit_arrow_batches()
        doc_cols = F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        block = (
            F.pmod(F.xxhash64(F.lit(seed), *doc_cols), F.lit(self.count)) + shift
        ) % self.count
        return self.group(
            docs.select(*doc_cols, *int_cols, block.cast("int").alias("block"))
        )

    def group(self, df: DataFrame) -> GroupedData:
        """Group rows by ``block``, distributing blocks evenly across tasks."""
        num_tasks = min(self.count, max(_MANY_TASKS, self.count // _BLOCKS_PER_TASK))
        return df.repartitionById(num_tasks, "block").groupBy("block")


def argsort_blocks(block_ids: np.ndarray) -> np.ndarray:
    """Return a stable argsort of block IDs; numpy sorts narrow integer types in linear time."""
    return np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )


def bundle_by_block(records: pa.Table, block_ids: np.ndarray) -> pa.Table:
    """Return one row per non-empty ``block``, collecting each field into an array in order."""
    if (block_ids[1:] < block_ids[:-1]).any():
        order = argsort_blocks(block_ids)
        records, block_ids = records.take(order), block_ids[order]
    starts = np.flatnonzero(changes(block_ids))
    offsets = np.append(starts, len(block_ids))
    fields = {
        name: pa.ListArray.from_arrays(offsets, records[name].combine_chunks())
        for name in records.column_names
    }
    return pa.table({"block": block_ids[starts].astype(np.int32), **fields})


def flatten_bundle_columns(bundles: pa.Table, *col_names: str) -> list[np.ndarray]:
    """Flatten each named integer array column across all bundles into a numpy array."""
    return [pc.list_flatten(bundles[name]).to_numpy() for name in col_names]


def sort_block_documents(table: pa.Table) -> pa.Table:
    """Sort a block's documents deterministically: by ID, then the other columns, nulls last."""
    # Workers are reused, and numpy cannot use memory that Arrow has retained from earlier tasks.
    pa.default_memory_pool().release_unused()
    documents = table.drop_columns("block")
    return documents.sort_by([(name, "ascending") for name in documents.column_names])

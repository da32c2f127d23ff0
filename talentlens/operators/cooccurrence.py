"""Co-occurrence counts for items in baskets, such as skills in offers.

To avoid exploding baskets into pairs, each task multiplies the transpose of its basket-by-item
matrix by the matrix itself. Only partial counts are shuffled: at most one row per item pair for
each block of baskets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

# These bound a task's memory: Arrow batches per block, matrix rows per product, and matrix columns.
_BATCHES_PER_BLOCK = 32
_BASKETS_PER_PRODUCT = 4096
_MAX_ITEMS_PER_BLOCK = 2048


def _count_block_pairs(block: pa.Table) -> Iterator[pa.RecordBatch]:
    baskets = block["items"].combine_chunks()
    encoded = baskets.flatten().dictionary_encode()
    items = encoded.dictionary
    if len(items) > _MAX_ITEMS_PER_BLOCK and len(block) > 1:
        midpoint = len(block) // 2
        yield from _count_block_pairs(block.slice(0, midpoint))
        yield from _count_block_pairs(block.slice(midpoint))
        return

    row_idx = pc.list_parent_indices(baskets).to_numpy()
    col_idx = encoded.indices.to_numpy()
    all_weights = block["weight"].to_numpy()
    cooccurrence = np.zeros((len(items), len(items)))
    for start in range(0, len(block), _BASKETS_PER_PRODUCT):
        weights = all_weights[start : start + _BASKETS_PER_PRODUCT]
        entries = slice(*np.searchsorted(row_idx, [start, start + len(weights)]))
        matrix = np.zeros((len(weights), len(items)))
        matrix[row_idx[entries] - start, col_idx[entries]] = 1
        cooccurrence += (matrix.T * weights) @ matrix

    item_idx, other_idx = np.nonzero(cooccurrence)
    counts = cooccurrence[item_idx, other_idx].astype(np.int64)
    yield pa.record_batch(
        {"item": items.take(item_idx), "other": items.take(other_idx), "count": counts}
    )


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Return the ``count`` of baskets containing both ``item`` and ``other``, in both orders.

    Each basket is a row with an ``items`` array and an optional ``weight``. An item paired with
    itself gives the number of baskets that contain it.
    """
    weight = col("weight") if "weight" in baskets.columns else lit(1)
    item_type = baskets.schema["items"].dataType.elementType.simpleString()

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, _BATCHES_PER_BLOCK)):
            yield from _count_block_pairs(pa.Table.from_batches(block))

    return (
        baskets.select("items", weight.alias("weight"))
        .mapInArrow(
            count_partition_pairs, f"item {item_type}, other {item_type}, count bigint"
        )
        .groupBy("item", "other")
        .agg(F.sum("count").alias("count"))
    )

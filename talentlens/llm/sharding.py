"""Shard documents using a fixed set of virtual slots.

Each document hashes permanently to one of several thousand slots. A small, versioned map assigns
slots to shards. Rebalancing updates that map, so only documents in reassigned slots have to be
copied, and old data stays readable through the old version.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from talentlens import files
from talentlens.llm.batches import lengths_to_offsets
from talentlens.llm.corpus import (
    wrap_with_document_key,
    get_shuffle_partitions,
    text_or_empty,
)
from talentlens.operators.sizing import create_local_dataframe

# Capped because one row per slot is collected and broadcast.
MAX_SLOTS = 1 << 20


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: slot ``i`` belongs to shard ``owners[i]``."""

    version: int
    shards: int
    owners: tuple[int, ...]


class SlotLoads(NamedTuple):
    """Byte size and row count per slot."""

    sizes: np.ndarray
    rows: np.ndarray


def document_size() -> Column:
    """Return the text's UTF-8 byte length plus one for a separator, so the size is never zero."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def _virtual_slot(slots: int) -> Column:
    if not 0 < slots <= MAX_SLOTS:
        raise ValueError(f"slots must be from 1 to {MAX_SLOTS}")
    doc_id = col("doc_id").cast("bigint")
    doc_hash = xxhash64(doc_id, when(doc_id.isNull(), text_or_empty()))
    return pmod(doc_hash, lit(slots)).cast("int").alias("virtual_slot")


def measure_slots(docs: DataFrame, slots: int) -> SlotLoads:
    """Sum bytes and rows per slot. Hashing by id spreads duplicate texts across slots."""
    totals = (
        docs.groupBy(_virtual_slot(slots))
        .agg(F.sum(document_size()), count("*"))
        .toArrow()
    )
    slot_ids, sizes, row_counts = (column.to_numpy() for column in totals.columns)
    loads = SlotLoads(np.zeros(slots, np.int64), np.zeros(slots, np.int64))
    loads.sizes[slot_ids], loads.rows[slot_ids] = sizes, row_counts
    return loads


def _choose_slot_to_move(
    slot_sizes: np.ndarray, owners: np.ndarray, shard_sizes: np.ndarray, max_gap: float
) -> int | None:
    """Choose the slot whose move to the smallest shard best reduces the largest size gap."""
    for source_shard in np.argsort(-shard_sizes, kind="stable"):
        gap = shard_sizes[source_shard] - shard_sizes.min()
        if gap <= max_gap:
            break
        candidates = np.flatnonzero(
            (owners == source_shard) & (slot_sizes > 0) & (slot_sizes < gap)
        )
        if len(candidates):
            return int(candidates[np.abs(slot_sizes[candidates] - gap / 2).argmin()])
    return None


def rebalance_slots(
    slot_sizes: np.ndarray,
    shards: int,
    previous: SlotMap | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Build the next version of the slot map, or return ``previous`` if nothing changes.

    Unassigned slots go to the smallest shard, largest slot first. Slots then move from larger
    shards to the smallest until sizes differ by at most ``tolerance`` times the mean, or no single
    move helps.
    """
    if not 0 < shards <= len(slot_sizes):
        raise ValueError("There must be at least one shard, and a slot for each")
    owners = np.array(previous.owners) if previous else np.full(len(slot_sizes), shards)
    shard_sizes = np.zeros(shards, np.int64)
    np.add.at(shard_sizes, owners[owners < shards], slot_sizes[owners < shards])
    unassigned = np.flatnonzero(owners >= shards)
    for slot in unassigned[np.argsort(-slot_sizes[unassigned], kind="stable")]:
        owners[slot] = shard_sizes.argmin() if slot_sizes[slot] else slot % shards
        shard_sizes[owners[slot]] += slot_sizes[slot]
    while (
        slot := _choose_slot_to_move(
            slot_sizes, owners, shard_sizes, tolerance * shard_sizes.mean()
        )
    ) is not None:
        target_shard = shard_sizes.argmin()
        shard_sizes[owners[slot]] -= slot_sizes[slot]
        shard_sizes[target_shard] += slot_sizes[slot]
        owners[slot] = target_shard
    new_owners = tuple(owners.tolist())
    if previous and (previous.shards, previous.owners) == (shards, new_owners):
        return previous
    return SlotMap(previous.version + 1 if previous else 1, shards, new_owners)


def _map_path(shard_dir: str, version: int | None) -> str:
    return f"{shard_dir}/maps/{'*' if version is None else f'{version:08d}'}.json"


def read_slot_map(
    spark: SparkSession, shard_dir: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version (the latest by default), or return None if it doesn't exist."""
    path = files.find_last_match(spark, _map_path(shard_dir, version))
    if path is None:
        return None
    data = json.loads("".join(files.read_lines(spark, path)))
    return SlotMap(data["version"], data["shards"], tuple(data["owners"]))


def rebalance(
    spark: SparkSession, shard_dir: str, loads: SlotLoads, shards: int
) -> SlotMap:
    """Rebalance the stored slot map for ``loads``, writing a new version if it changes."""
    previous = read_slot_map(spark, shard_dir)
    if previous and len(previous.owners) != len(loads.sizes):
        raise ValueError(
            f"This folder's number of slots is fixed at {len(previous.owners)}"
        )
    current = rebalance_slots(loads.sizes, shards, previous)
    if current is not previous:
        files.publish_text(
            spark, _map_path(shard_dir, current.version), json.dumps(asdict(current))
        )
    return current


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each document's ``virtual_slot`` and ``shard``, without a shuffle."""
    owners = from_json(lit(json.dumps(slot_map.owners)), "array<int>")
    slot = _virtual_slot(len(slot_map.owners))
    return docs.withColumns({"virtual_slot": slot, "shard": get(owners, slot)})


def find_moved_documents(
    docs: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the documents reassigned between two map versions, with their new ``shard``."""
    moved_flags = [
        old != new for old, new in zip(old_map.owners, new_map.owners, strict=True)
    ]
    moved_by_slot = from_json(lit(json.dumps(moved_flags)), "array<boolean>")
    return assign_shards(docs, new_map).filter(get(moved_by_slot, "virtual_slot"))


def _plan_slot_layout(
    spark: SparkSession, slot_map: SlotMap, loads: SlotLoads, num_tasks: int
) -> DataFrame:
    """Assign each slot a start position in its shard and a write task, balancing tasks by bytes."""
    owners = np.array(slot_map.owners)
    slot_ids = np.argsort(owners, kind="stable")
    shard_ids = owners[slot_ids]
    row_offsets = lengths_to_offsets(loads.rows[slot_ids])
    byte_offsets = lengths_to_offsets(loads.sizes[slot_ids])
    start_positions = (
        row_offsets[:-1] - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    )
    task_ids = (byte_offsets[:-1] / (byte_offsets[-1] + 1) * num_tasks).astype(int)
    columns = (
        column.tolist() for column in (slot_ids, shard_ids, start_positions, task_ids)
    )
    schema = "virtual_slot int, shard int, first bigint, task int"
    return create_local_dataframe(spark, zip(*columns, strict=True), schema)


def write_shards(
    docs: DataFrame, shard_dir: str, shards: int, slots: int = 4096
) -> DataFrame:
    """Write byte-balanced shards and their slot map to a new directory, and read the shards back.

    All columns are kept, and ``virtual_slot``, ``position`` (contiguous from 0 within the shard)
    and ``shard`` are added. A shard is written by many tasks but a slot by only one, so choose
    ``slots`` to keep each slot below a few gigabytes. A null text counts as one byte, and a row
    with a null id is hashed by its text. Duplicate rows are preserved and adjacent. Empty input
    produces empty shards.
    """
    spark = docs.sparkSession
    num_tasks = get_shuffle_partitions(docs.sparkSession)
    loads = measure_slots(docs, slots)
    layout = _plan_slot_layout(
        spark, rebalance(spark, shard_dir, loads, shards), loads, num_tasks
    )
    slot_window = Window.partitionBy("shard", "task", "virtual_slot").orderBy("doc_key")
    sharded_df = (
        wrap_with_document_key(
            docs.drop("virtual_slot", "position", "shard"), _virtual_slot(slots)
        )
        .join(broadcast(layout), "virtual_slot")
        .repartitionById(num_tasks, "task")
        .withColumn("position", col("first") + row_number().over(slot_window) - 1)
        .select("row.*", "virtual_slot", "position", "shard")
    )
    sharded_df.write.partitionBy("shard").parquet(f"{shard_dir}/documents")
    return spark.read.schema(sharded_df.schema).parquet(f"{shard_dir}/documents")

"""Incremental exact deduplication against immutable snapshots.

A snapshot stores distinct texts bucketed by digest, with a static binary fuse filter per bucket.
New batches probe the filters using digests alone. Texts are shuffled and stored buckets are read
only for digests that match a filter or repeat within the batch. Duplicates are then confirmed by
comparing the full text byte for byte.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    percentile_approx,
    pmod,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from talentlens import files
from talentlens.llm import corpus
from talentlens.llm.filters import FuseFilter
from talentlens.operators.sizing import create_local_dataframe
from talentlens.operators.skew import (
    broadcast_if_fits,
    join_groups,
    join_with_hot_key_salting,
)
from talentlens.scratch import materialize_and_clean_up, materialize, create_temp_folder

_SNAPSHOT_SCHEMA = f"digest binary, {corpus.DOCUMENT_KEY_DDL}, text string"
_FILTER_SCHEMA = "bucket int, filter binary"

# Use one bucket per shuffle partition, unless the bucket size would fall outside these bounds.
_MIN_BUCKET_BYTES = 1 << 20
_MAX_BUCKET_BYTES = 256 << 20
_ROW_OVERHEAD_BYTES = 128
_PROBES_PER_GROUP = 1 << 20


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _hash_documents(docs: DataFrame) -> DataFrame:
    text = corpus.text_or_empty()
    return docs.select(
        _digest(text).alias("digest"), corpus.document_key(), text.alias("text")
    )


def _with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    key = xxhash64("digest")
    return rows.withColumns({"key": key, "bucket": pmod(key, lit(buckets)).cast("int")})


def _filter_keys(rows: pa.Table) -> np.ndarray:
    return rows["key"].to_numpy().view(np.uint64)


def _build_filter(bucket: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(_filter_keys(bucket))
    return pa.table(
        {"bucket": bucket["bucket"][:1], "filter": [fuse_filter.to_bytes()]}
    )


def _probe_filter(incoming: pa.Table, stored: pa.Table) -> pa.Table:
    hits = np.zeros(len(incoming), bool)
    if len(stored) and len(incoming):
        hits = FuseFilter.from_bytes(stored["filter"][0].as_py()).might_contain(
            _filter_keys(incoming)
        )
    return incoming.select(["digest", "members", "bucket"]).filter(hits)


@dataclass(frozen=True)
class Snapshot:
    """A folder of distinct texts that is immutable once its metadata is published."""

    folder: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Snapshot:
        """Load a published snapshot from its metadata file."""
        metadata_json = "".join(files.read_lines(spark, f"{folder}/snapshot.json"))
        return cls(folder, **json.loads(metadata_json))

    @classmethod
    def write(cls, docs: DataFrame, folder: str, text_bytes: int) -> Snapshot:
        """Write distinct documents totaling about ``text_bytes`` to a new snapshot folder."""
        spark = docs.sparkSession
        min_buckets, max_buckets = (
            1 + text_bytes // size for size in (_MAX_BUCKET_BYTES, _MIN_BUCKET_BYTES)
        )
        buckets = min(
            max(corpus.get_shuffle_partitions(spark), min_buckets), max_buckets
        )
        texts = _with_bucket(_hash_documents(docs), buckets).repartitionById(
            buckets, "bucket"
        )
        texts.write.partitionBy("bucket").parquet(f"{folder}/texts")
        keys = spark.read.schema("key bigint, bucket int").parquet(f"{folder}/texts")
        filters = keys.groupBy("bucket").applyInArrow(_build_filter, _FILTER_SCHEMA)
        filters.write.parquet(f"{folder}/filters")
        files.publish_text(
            spark, f"{folder}/snapshot.json", json.dumps({"buckets": buckets})
        )
        return cls(folder, buckets)

    def screen(self, digests: DataFrame, count: int) -> DataFrame:
        """Return the digests that may be in this snapshot, with their ``bucket``.

        ``count`` is the number of distinct input digests. A batch much larger than the snapshot is
        salted, and each filter is replicated across the salt values.
        """
        num_salts = 1 + count // (self.buckets * _PROBES_PER_GROUP)
        salt = pmod(F.hash("digest"), lit(num_salts))
        incoming = _with_bucket(digests, self.buckets).withColumn("lane", salt)
        stored = digests.sparkSession.read.schema(_FILTER_SCHEMA).parquet(
            f"{self.folder}/filters"
        )
        stored = stored.withColumn(
            "lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        cogrouped = incoming.groupBy("bucket", "lane").cogroup(
            stored.groupBy("bucket", "lane")
        )
        return cogrouped.applyInArrow(
            _probe_filter, "digest binary, members bigint, bucket int"
        )

    def fetch(self, filter_hits: DataFrame) -> DataFrame:
        """Read stored rows matching the digests from ``screen``, scanning only their buckets."""
        spark = filter_hits.sparkSession
        buckets = filter_hits.select("bucket").distinct().collect()
        if not buckets:
            return create_local_dataframe(spark, [], _SNAPSHOT_SCHEMA)
        bucket_paths = [f"{self.folder}/texts/bucket={row.bucket}" for row in buckets]
        stored = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(*bucket_paths)
        return stored.join(
            broadcast_if_fits(filter_hits.select("digest")), "digest", "left_semi"
        )


def _count_digests(batch: DataFrame) -> DataFrame:
    size = F.max(octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size")
    return materialize(
        _hash_documents(batch)
        .groupBy("digest")
        .agg(F.count("*").alias("members"), size)
    )


def _select_survivors(candidates: DataFrame, stored: Sequence[DataFrame]) -> DataFrame:
    """Select each candidate text's ``keeper``: the stored row if any, otherwise the highest id."""
    batch_groups = candidates.groupBy("digest", "text").agg(
        F.max("doc_key").alias("highest"), F.count("*").alias("members")
    )
    stored_rows = reduce(DataFrame.unionByName, stored, candidates.limit(0))
    stored_keys = stored_rows.groupBy("digest", "text").agg(
        F.max("doc_key").alias("stored")
    )
    return batch_groups.join(stored_keys, ["digest", "text"], "left").select(
        "text",
        "members",
        coalesce("stored", "highest").alias("keeper"),
        isnotnull("stored").alias("known"),
    )


def _resolve_duplicates(
    batch: DataFrame, counts: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    digests = counts.select("digest", "members")
    num_digests = digests.count() if snapshots else 0
    filter_hits = [
        materialize(snapshot.screen(digests, num_digests)) for snapshot in snapshots
    ]
    stored = [
        snapshot.fetch(hits)
        for snapshot, hits in zip(snapshots, filter_hits, strict=True)
    ]
    hit_digests = (hits.drop("bucket") for hits in filter_hits)
    candidate_digests = reduce(
        DataFrame.unionByName, hit_digests, digests.filter("members > 1")
    ).distinct()

    # Retain the text only for candidate duplicates.
    rows = join_groups(
        _hash_documents(batch),
        materialize(candidate_digests),
        "digest",
        "doc_key",
        "left",
    )
    text = when(isnotnull("members"), col("text")).alias("text")
    rows = materialize(rows.select("digest", "doc_key", text))
    candidates = rows.filter(isnotnull("text"))
    resolved = join_with_hot_key_salting(
        candidates,
        materialize(_select_survivors(candidates, stored)),
        "text",
        "doc_key",
    )
    unique_rows = rows.filter(isnull("text")).withColumns(
        {"keeper": col("doc_key"), "known": lit(False)}
    )
    return materialize(unique_rows.unionByName(resolved.drop("members")).drop("text"))


def find_duplicates(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Return each row's ``digest``, ``doc_key`` and surviving document key (``keeper``).

    Texts already in a snapshot are flagged as ``known``, and the stored document survives. Among
    identical new texts, the document with the highest id survives.
    """
    return _resolve_duplicates(batch, _count_digests(batch), snapshots)


def _with_group_size(decisions: DataFrame) -> DataFrame:
    sizes = (
        decisions.groupBy("keeper")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    with_sizes = join_groups(decisions, materialize(sizes), "keeper", "doc_key", "left")
    is_kept = (col("doc_key") == col("keeper")) & ~col("known")
    return with_sizes.fillna({"members": 1}).withColumn("kept", is_kept)


def _to_dedup_marks(decisions: DataFrame) -> DataFrame:
    duplicates = _with_group_size(decisions).filter("members > 1 OR known")
    return duplicates.select("doc_key", "kept").distinct()


def ingest(
    batch: DataFrame, snapshots: Sequence[Snapshot], folder: str
) -> tuple[DataFrame, Snapshot]:
    """Find duplicates as in ``find_duplicates`` and write unseen texts to a new snapshot folder."""
    counts = _count_digests(batch)
    decisions = _resolve_duplicates(batch, counts, snapshots)
    new_documents = corpus.deduplicate_by_marks(
        batch.select("doc_id", "text"), materialize(_to_dedup_marks(decisions))
    )
    text_bytes = counts.agg(F.sum("size")).first()[0] or 0
    return decisions, Snapshot.write(new_documents, folder, text_bytes)


def _ingest_corpus(docs: DataFrame, batches: int) -> DataFrame:
    """Ingest id ranges in descending order, so each text is stored with its highest id."""
    if batches < 1:
        raise ValueError("batches must be positive")
    doc_id = col("doc_id")
    fractions = [i / batches for i in range(batches)]
    quantiles = docs.agg(percentile_approx(doc_id, fractions)).first()[0] or []
    snapshots, decisions, remaining = [], [], docs
    for min_id in sorted(set(quantiles[1:]), reverse=True):
        folder = create_temp_folder(docs.sparkSession, "snapshot")
        batch_decisions, snapshot = ingest(
            remaining.filter(doc_id >= min_id), snapshots, folder
        )
        decisions.append(batch_decisions)
        snapshots.append(snapshot)
        remaining = docs.filter((doc_id < min_id) | doc_id.isNull())
    return reduce(
        DataFrame.unionByName, decisions, find_duplicates(remaining, snapshots)
    )


def mark_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Among identical texts, the highest id is kept regardless of the number of ``batches``; more
    batches reduce peak shuffle space. Null and empty texts are treated as equal. Repeated rows each
    count toward ``group_size`` and receive the same marks. Other columns are ignored.
    """
    decisions = materialize_and_clean_up(
        docs.sparkSession, lambda: _ingest_corpus(docs, batches)
    )
    return _with_group_size(decisions).select(
        col("doc_key.id").alias("doc_id"),
        col("keeper.id").alias("keep_id"),
        col("members").alias("group_size"),
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Keep exactly one row per text, as chosen by ``mark_exact_duplicates``, with all columns."""
    marks = materialize_and_clean_up(
        docs.sparkSession, lambda: _to_dedup_marks(_ingest_corpus(docs, batches))
    )
    return corpus.deduplicate_by_marks(docs, marks)

"""A keyed Parquet table that supports streaming upserts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from foldwise.operators.ordering import latest_per_key
from foldwise.sources import files
from foldwise.sources.outputs import OutputFolder, create_summary_df

SMALL_PARTITION_BYTES = 2**20

# Maximum number of key ranges pushed down to the Parquet reader for a batch.
_MAX_KEY_RANGES = 16
_PARTITION_PREFIX = "batch_id="
# Marker file in a compacted partition. It holds the batch ID of the latest partition that was not superseded.
_PREDECESSOR_MARKER = "_follows"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch writes changes to its own partition, and reads return the latest row per key.

    A retried batch overwrites its partition, so restarts neither lose nor duplicate rows. Every ``snapshot_every``
    batches, recent partitions are compacted with older ones of similar or smaller size into files range-partitioned
    by key. A large table is therefore rewritten only after a comparable volume of changes. Once a later batch confirms
    that a compaction was committed, the superseded partitions are deleted, but only if this run created them.
    """

    out: OutputFolder
    name: str
    schema: str
    key: Sequence[str]
    snapshot_every: int = 32
    _made: set[int] = field(default_factory=set, init=False, repr=False, compare=False)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions(self._batches(before=None)))

    def rows_for(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest rows for ``keys`` before ``batch_id``. Predicate pushdown skips other key ranges."""
        batch_ids = self._batches(before=batch_id)
        distinct_keys_df = keys.select(*self.key).distinct()
        candidates_df = self._versions(batch_ids).filter(
            _build_key_range_filter(keys, self.key[0]) if batch_ids else lit(False)
        )
        return self._newest(
            candidates_df.join(distinct_keys_df, list(self.key), "semi")
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. ``updates_df`` must have one row per key."""
        batch_ids = self._batches(before=batch_id)
        partition = self._partition(batch_id)
        updates_df = updates_df.select(StructType.fromDDL(self.schema).names)
        if ids_to_compact := (
            self._worth_merging(batch_ids)
            if batch_id % self.snapshot_every == 0
            else []
        ):
            updates_df = self._newest(
                self._versions(ids_to_compact).unionByName(
                    updates_df.withColumn("batch_id", lit(batch_id))
                )
            )
            updates_df = updates_df.repartitionByRange(*self.key)
        if not files.exists(self.out.spark, self.out.path(partition)):
            self._made.add(batch_id)
        self.out.write_table(partition, updates_df.sortWithinPartitions(*self.key))
        if ids_to_compact:
            self._mark_replaced(partition, batch_ids[len(ids_to_compact) :])
        for superseded_id in self._made - {batch_id, *batch_ids}:
            files.remove(self.out.spark, self.out.path(self._partition(superseded_id)))
            self._made.remove(superseded_id)

    def _worth_merging(self, batch_ids: Sequence[int]) -> Sequence[int]:
        """Select the batches to compact.

        Includes all batches since the last compaction, then older ones as long as each is small or at most twice
        the combined size of all newer ones.
        """
        newer_bytes = 0
        for i, batch_id in enumerate(batch_ids):
            partition_bytes = files.get_total_bytes(
                self.out.spark, self.out.path(self._partition(batch_id))
            )
            if (
                partition_bytes > max(2 * newer_bytes, SMALL_PARTITION_BYTES)
                and batch_id % self.snapshot_every == 0
            ):
                return batch_ids[:i]
            newer_bytes += partition_bytes
        return batch_ids

    def _mark_replaced(self, partition: str, remaining_ids: Sequence[int]) -> None:
        """Write the predecessor marker for a compacted partition.

        A missing marker, such as after a crash, is harmless: the partition only repeats rows from those it supersedes.
        """
        files.write_bytes(
            self.out.spark,
            self.out.path(f"{partition}/{_PREDECESSOR_MARKER}"),
            b"%d" % max(remaining_ids, default=-1),
        )

    def _partition(self, batch_id: int) -> str:
        return f"{self.name}/{_PARTITION_PREFIX}{batch_id}"

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.key, ["batch_id"]).drop("batch_id")

    def _batches(self, before: int | None) -> list[int]:
        """Return the batch IDs of fully written partitions that have not been superseded, newest first."""
        spark = self.out.spark
        active_ids = []
        max_id = math.inf if before is None else before - 1
        names = files.list_folder(spark, self.out.path(self.name))
        stored_ids = [
            int(name.removeprefix(_PARTITION_PREFIX))
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]
        for batch_id in sorted(stored_ids, reverse=True):
            if batch_id <= max_id and self.out.has_table(self._partition(batch_id)):
                active_ids.append(batch_id)
                if files.exists(
                    spark,
                    marker_path := self.out.path(
                        f"{self._partition(batch_id)}/{_PREDECESSOR_MARKER}"
                    ),
                ):
                    max_id = int(files.read_bytes(spark, marker_path) or batch_id)
        return active_ids

    def _versions(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint"
        if not batch_ids:
            return create_summary_df(self.out.spark, [], schema)
        reader = self.out.spark.read.schema(schema).option(
            "basePath", self.out.path(self.name)
        )
        return reader.parquet(
            *(self.out.path(self._partition(batch_id)) for batch_id in batch_ids)
        )


def _build_key_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a range predicate that covers all keys and lets Parquet skip files, row groups and pages."""
    by_partition = (
        keys.select(column)
        .repartitionByRange(_MAX_KEY_RANGES, column)
        .groupBy(spark_partition_id())
    )
    ranges = by_partition.agg(F.min(column), F.max(column)).collect()
    return reduce(
        or_, (col(column).between(low, high) for _, low, high in ranges), lit(False)
    )

"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankcast.functions.sql import aggregate, with_expressions, project, quoted
from rankcast.sources import files
from rankcast.sources.attempts import Attempt, latest_complete, run_attempt


class KeyedTable:
    """A merge-on-read table with one row per key, stored as numbered batches of changed rows.

    An upsert writes only the changed rows, and a read returns the latest row for each key. A batch
    becomes visible once committed, and redelivering it has no effect. After `snapshot_every` batches
    the table is compacted into a full snapshot, which bounds the cost of a read.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def last_batch(self) -> int | None:
        """Return the id of the latest committed batch, or None if there is none."""
        return max(self._live_batches(), default=None)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state after batch `as_of`."""
        batches = self._live_batches(as_of)
        if not batches:
            raise FileNotFoundError(f"no complete batch in {self.folder}")
        return self._newest_rows(
            {batch_id: self._rows(attempt) for batch_id, attempt in batches.items()}
        )

    def upsert(self, changes_df: DataFrame, batch: int | None = None) -> bool:
        """Insert or replace rows, one per key, and return whether the batch was new.

        A batch id that was already applied is skipped. If `batch` is omitted, the next id is used.
        """
        live_batches = self._live_batches()
        last_batch_id = max(live_batches, default=-1)
        batch = last_batch_id + 1 if batch is None else batch
        if batch <= last_batch_id:
            return False
        is_snapshot = not live_batches or len(live_batches) >= self.snapshot_every
        if is_snapshot:
            existing_dfs = {
                batch_id: self._rows(attempt)
                for batch_id, attempt in live_batches.items()
            }
            changes_df = self._newest_rows({**existing_dfs, batch: changes_df})
        metadata = {
            "snapshot": is_snapshot,
            "follows": last_batch_id,
            "schema": changes_df.schema.jsonValue(),
        }
        run_attempt(
            self.spark,
            self._path(batch),
            lambda outputs: outputs.table("rows", changes_df),
            metadata,
        )
        return True

    def _path(self, batch: int) -> str:
        return f"{self.folder}/batch-{batch:010d}"

    def _live_batches(self, as_of: int | None = None) -> dict[int, Attempt]:
        """Return the latest committed batch and its predecessors, back to the most recent snapshot."""
        batch_ids = [
            int(name.removeprefix("batch-"))
            for name in files.list_folder(self.spark, self.folder)
        ]
        live_batches: dict[int, Attempt] = {}
        for batch_id in reversed(batch_ids):
            if as_of is None or batch_id <= as_of:
                if attempt := latest_complete(self.spark, self._path(batch_id)):
                    live_batches[batch_id] = attempt
                    break
        while live_batches and not live_batches[min(live_batches)].notes["snapshot"]:
            batch_id = live_batches[min(live_batches)].notes["follows"]
            attempt = latest_complete(self.spark, self._path(batch_id))
            if attempt is None:
                raise OSError(f"batch {batch_id} of {self.folder} is damaged")
            live_batches[batch_id] = attempt
        return live_batches

    def _rows(self, batch: Attempt) -> DataFrame:
        schema = StructType.fromJson(batch.notes["schema"])
        return self.spark.read.schema(schema).parquet(batch.outputs.path("rows"))

    def _newest_rows(self, batch_dfs: dict[int, DataFrame]) -> DataFrame:
        first_df, *other_dfs = batch_dfs.values()
        if not other_dfs:
            return first_df
        versioned_dfs = [
            with_expressions(df, {"_batch": str(batch_id)})
            for batch_id, df in batch_dfs.items()
        ]
        latest_exprs = {
            name: f"max_by({quoted(name)}, _batch)"
            for name in first_df.columns
            if name not in self.keys
        }
        merged_df = aggregate(
            reduce(DataFrame.unionByName, versioned_dfs),
            self.keys,
            {**latest_exprs, "_batch": "max(_batch)"},
        )
        return project(merged_df, *first_df.columns)

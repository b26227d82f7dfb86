"""A Parquet table with one row per key and support for upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from chainwright.operators.ranking import first_per_group
from chainwright.sources.commits import CommitLog
from chainwright.sources.workspace import staged

# Write a full snapshot every N commits, so a read never merges more than N directories.
SNAPSHOT_INTERVAL = 16


class KeyedTable:
    """A merge-on-read table with atomic upserts that write only changed rows between snapshots."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.commits = CommitLog(spark, root)
        self.keys = list(keys)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits.names())

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with any subsequent updates."""
        commit_names = self.commits.names()
        if not commit_names:
            raise FileNotFoundError(f"nothing was written to {self.commits.root}")
        snapshot, *deltas = commit_names[
            (len(commit_names) - 1) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL :
        ]
        snapshot_df = self.commits.read("rows", [snapshot]).drop("commit")
        if not deltas:
            return snapshot_df
        updates_df = first_per_group(
            self.commits.read("rows", deltas), self.keys, [desc("commit")]
        )
        return self._overlay(snapshot_df, updates_df.drop("commit"))

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows. Keys in ``updates_df`` must be unique and non-null.

        Safe to use with ``foreachBatch``: replaying a batch leaves the table unchanged.
        """
        commit_count = len(self.commits.names())
        if batch_id is not None and self.commits.has_reached(batch_id):
            # A stateful stream commits its state only if the batch is fully evaluated.
            updates_df.write.format("noop").mode("append").save()
            return
        with self.commits.attempt(batch_id) as commit_name:
            path = self.commits.path("rows", commit_name)
            if commit_count and commit_count % SNAPSHOT_INTERVAL == 0:
                with staged(updates_df) as staged_df:
                    self._overlay(self.read(), staged_df).write.parquet(path)
            else:
                updates_df.write.parquet(path)

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(
            updates_df.select(*self.keys), self.keys, "left_anti"
        )
        return updates_df.unionByName(unchanged_df)

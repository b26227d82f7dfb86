"""Write-audit-publish: readers only see complete pulls that passed every ERROR check."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from chainwright.operators.enrich import clean, enrich_history
from chainwright.quality.checks import STANDARD_CHECKS, CheckSuite
from chainwright.schemas import HISTORY_SCHEMA, RAW_PULL_KEY, RAW_SCHEMA
from chainwright.sources.chain_table import (
    cluster_by_partition,
    partitioned_writer,
    read_committed,
)
from chainwright.sources.commits import CommitLog, with_commit
from chainwright.sources.tables import checksum, read_quotes, filter_to_range
from chainwright.sources.workspace import new_temp_path, staged, write_and_read

HELD_SCHEMA = StructType([*HISTORY_SCHEMA, StructField("failed_checks", StringType())])

# Each pull's audit result, the checksum of its raw rows, and the commit that stores its rows.
REGISTRY_SCHEMA = (
    "pull struct<ticker: string, fetch_timestamp: string>, checksum decimal(38,0), "
    "stored_in string, row_count bigint, failed_checks string, published_rows bigint, "
    "held_rows bigint"
)


def gated_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each pull before publishing it, and hold back pulls that fail an ERROR check.

    An incomplete chain is misleading, so all rows of a pull go to either the published or the held
    table. Returns one row per pull with its failed checks and its row count in each table.
    """
    publication = Publication(
        spark, f"{output_dir or new_temp_path(spark, 'publish')}/publication"
    )
    return publication.publish(read_quotes(spark, data_dir))


class Publication:
    """A published table, a held table and a pull registry, updated in a single atomic commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.commits = CommitLog(spark, root)

    def published(self) -> DataFrame:
        """Return the rows of pulls that passed the audit, for downstream readers."""
        commit_names = self.commits.names()
        df = read_committed(
            self.commits, "published", commit_names, with_commit(HISTORY_SCHEMA)
        )
        return self._registered(df, commit_names)

    def held(self) -> DataFrame:
        """Return the rows of pulls that failed the audit, with each pull's failed checks."""
        commit_names = self.commits.names()
        return self._registered(
            self.commits.read("held", commit_names, with_commit(HELD_SCHEMA)),
            commit_names,
        )

    def publish(
        self, raw: DataFrame, checks: CheckSuite = STANDARD_CHECKS
    ) -> DataFrame:
        """Sync the tables to ``raw`` and return each pull's failed checks and row counts.

        Only new or changed pulls are enriched, audited and written.
        """
        raw = clean(raw).select(*RAW_SCHEMA.names)
        commit_names = self.commits.names()
        previous_registry = self._register(commit_names)
        if commit_names:
            self._commit_changes(raw, previous_registry, checks)
        elif not raw.isEmpty():
            # Every pull is new on the initial load, so skip the change detection scan and join.
            self._commit(raw, previous_registry, checks)
        registry = self._register(self.commits.names())
        return registry.select("pull.*", *registry.columns[3:])

    def _commit_changes(
        self, raw: DataFrame, registry: DataFrame, checks: CheckSuite
    ) -> None:
        """Commit if any pull was added, changed or removed relative to ``registry``."""
        pulls = (
            raw.groupBy(*RAW_PULL_KEY)
            .agg(checksum(RAW_SCHEMA.names))
            .select(_pull_key(), "checksum")
        )
        with staged(pulls.join(registry, ["pull", "checksum"], "left")) as pulls:
            changed_pulls = pulls.filter("stored_in IS NULL").select("pull")
            if not changed_pulls.isEmpty() or pulls.count() != registry.count():
                candidates = filter_to_range(
                    raw, changed_pulls.select("pull.*"), "fetch_timestamp"
                )
                changes = candidates.join(
                    changed_pulls, _pull_key() == col("pull"), "left_semi"
                )
                self._commit(changes, pulls.filter("stored_in IS NOT NULL"), checks)

    def _commit(self, raw: DataFrame, unchanged: DataFrame, checks: CheckSuite) -> None:
        """Audit and write complete pulls, then register them with the ``unchanged`` entries."""
        failed_checks = checks.failed_errors().alias("failed_checks")
        with self.commits.attempt() as commit_name, staged(
            enrich_history(raw)
        ) as enriched:
            counts = checks.count(
                enriched, *RAW_PULL_KEY, checksum=checksum(RAW_SCHEMA.names)
            )
            audits = counts.select(_pull_key(), "checksum", "row_count", failed_checks)
            audits = write_and_read(audits, self.commits.path("audits", commit_name))
            self._store(enriched, audits, commit_name)
            entries = audits.join(
                self._stored_rows(commit_name), "pull", "left"
            ).fillna(0)
            registry = unchanged.unionByName(
                entries.withColumn("stored_in", lit(commit_name))
            )
            registry.write.parquet(self.commits.path("pulls", commit_name))

    def _store(self, enriched: DataFrame, audits: DataFrame, commit_name: str) -> None:
        """Write each row to the published or held table based on its pull's audit result."""
        failures = audits.filter("failed_checks != ''")
        same_pull = _pull_key() == col("pull")
        # Stage the failures, or Spark estimates their size as that of the unfiltered audit results.
        with staged(failures.select("pull", "failed_checks")) as failures:
            passed = cluster_by_partition(
                enriched.join(failures, same_pull, "left_anti")
            )
            partitioned_writer(passed).parquet(
                self.commits.path("published", commit_name)
            )
            candidates = filter_to_range(
                enriched, failures.select("pull.*"), "fetch_timestamp"
            )
            held = candidates.join(failures, same_pull).select(*HELD_SCHEMA.names)
            held.write.parquet(self.commits.path("held", commit_name))

    def _stored_rows(self, commit_name: str) -> DataFrame:
        """Count each pull's published and held rows in the given commit."""
        published = read_committed(
            self.commits, "published", [commit_name], HISTORY_SCHEMA
        )
        held = self.commits.read("held", [commit_name], HELD_SCHEMA)
        combined = published.unionByName(held, allowMissingColumns=True)
        is_held = col("failed_checks").isNotNull()
        row_counts = combined.groupBy(*RAW_PULL_KEY).agg(
            count_if(~is_held).alias("published_rows"),
            count_if(is_held).alias("held_rows"),
        )
        return row_counts.select(_pull_key(), "published_rows", "held_rows")

    def _register(self, commit_names: list[str]) -> DataFrame:
        return self.commits.read(
            "pulls", commit_names[-1:], StructType.fromDDL(REGISTRY_SCHEMA)
        )

    def _registered(self, df: DataFrame, commit_names: list[str]) -> DataFrame:
        """Filter out rows from superseded or deleted pulls."""
        is_current = (_pull_key() == col("pull")) & (col("commit") == col("stored_in"))
        return df.join(self._register(commit_names), is_current, "left_semi").drop(
            "commit"
        )


def _pull_key() -> Column:
    """Return the pull key columns as a struct, for use as a null-safe join key."""
    return struct(*RAW_PULL_KEY).alias("pull")

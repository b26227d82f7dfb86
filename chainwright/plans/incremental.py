"""Idempotent incremental loading: only previously unprocessed files add rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    sha2,
    struct,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from chainwright.operators.enrich import enrich_as_of
from chainwright.schemas import LINEAGE_SCHEMA
from chainwright.sources.chain_table import (
    cluster_by_partition,
    partitioned_writer,
    read_committed,
)
from chainwright.sources.commits import CommitLog
from chainwright.sources.landing import parse_delivered_quotes, read_deliveries
from chainwright.sources.tables import filter_to_range
from chainwright.sources.workspace import new_temp_path, staged
from chainwright.timeline import LANDING_DAY, MIDDAY_LOAD_AT

LEDGER_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("digest", StringType()),
        StructField("load_no", IntegerType()),
        StructField("action", StringType()),
    ]
)


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_at: dt.datetime = MIDDAY_LOAD_AT,
    run_date: dt.date = LANDING_DAY,
) -> DataFrame:
    """Append deliveries not yet recorded in the ledger, instead of rebuilding the table.

    Load 1 processes files that landed before ``first_load_at`` and load 2 the rest, even after a
    restart. Returns one row per file with its action (loaded, skipped as unreadable, or duplicate)
    and its stored row counts.
    """
    deliveries_df = read_deliveries(spark, data_dir)
    table = IncrementalTable(
        spark, f"{output_dir or new_temp_path(spark, 'incremental')}/loads"
    )
    first_batch_df = deliveries_df.filter(col("landed_at") < first_load_at)
    for load_no, batch_df in enumerate((first_batch_df, deliveries_df), start=1):
        table.load(batch_df, run_date, load_no)
    return table.account()


class IncrementalTable:
    """The enriched table and its ledger of processed files, updated atomically by each load."""

    def __init__(self, spark: SparkSession, root: str):
        self.commits = CommitLog(spark, root)

    def rows(self) -> DataFrame:
        """Read the enriched quotes, each with its source ``file_id``."""
        return read_committed(
            self.commits, "quotes", self.commits.names(), LINEAGE_SCHEMA
        )

    def ledger(self) -> DataFrame:
        """Read each processed file's digest (of name and content), load number and action."""
        return self.commits.read("ledger", self.commits.names(), LEDGER_SCHEMA)

    def load(self, deliveries_df: DataFrame, run_date: dt.date, load_no: int) -> None:
        """Record new deliveries in the ledger and append their rows, skipping duplicate files.

        New file IDs are found first, so file contents are read only once and only for that ID range.
        """
        ledger_df = self.ledger()
        with staged(
            deliveries_df.select("file_id").join(ledger_df, "file_id", "left_anti")
        ) as new_ids_df:
            if new_ids_df.isEmpty():
                return
            unprocessed_df = filter_to_range(deliveries_df, new_ids_df, "file_id").join(
                new_ids_df, "file_id", "left_semi"
            )
            digest = sha2(concat(sha2("file_name", 256), "csv_text"), 256)
            with staged(unprocessed_df.withColumn("digest", digest)) as new_files_df:
                self._append(new_files_df, ledger_df, run_date, load_no)

    def account(self) -> DataFrame:
        """Return the ledger with per-file counts of stored rows and non-null implied volatilities."""
        by_file = self.rows().groupBy("file_id")
        counts_df = by_file.agg(
            count("*").alias("table_rows"), count("implied_volatility").alias("iv_rows")
        )
        return self.ledger().drop("digest").join(counts_df, "file_id", "left").fillna(0)

    def _append(
        self,
        new_files_df: DataFrame,
        ledger_df: DataFrame,
        run_date: dt.date,
        load_no: int,
    ) -> None:
        deduplicated_ids_df = (
            new_files_df.groupBy("digest")
            .agg(min_by("file_id", struct("landed_at", "file_id")).alias("file_id"))
            .join(ledger_df.select("digest").distinct(), "digest", "left_anti")
            .select("file_id")
        )
        quotes_df = parse_delivered_quotes(
            new_files_df.join(deduplicated_ids_df, "file_id", "left_semi"), "file_id"
        )
        with self.commits.attempt() as commit_name:
            enriched_df = enrich_as_of(cluster_by_partition(quotes_df), run_date)
            partitioned_writer(enriched_df).parquet(
                self.commits.path("quotes", commit_name)
            )
            loaded_ids_df = (
                self.commits.read("quotes", [commit_name], LINEAGE_SCHEMA)
                .select("file_id")
                .distinct()
            )
            entries_df = _ledger_entries(
                new_files_df, deduplicated_ids_df, loaded_ids_df, load_no
            )
            entries_df.write.parquet(self.commits.path("ledger", commit_name))


def _ledger_entries(
    new_files_df: DataFrame,
    deduplicated_ids_df: DataFrame,
    loaded_ids_df: DataFrame,
    load_no: int,
) -> DataFrame:
    return (
        new_files_df.join(
            deduplicated_ids_df.withColumn("tried", lit("skipped")), "file_id", "left"
        )
        .join(loaded_ids_df.withColumn("gave_rows", lit("loaded")), "file_id", "left")
        .withColumn("load_no", lit(load_no))
        .withColumn("action", coalesce("gave_rows", "tried", lit("duplicate")))
        .select(*LEDGER_SCHEMA.names)
    )

"""Atomic writes on plain Parquet, for jobs that may be interrupted at any time."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainwright.sources.folders import list_child_names, create_marker
from chainwright.sources.tables import create_empty_df


class CommitLog:
    """Single-writer log of numbered commits that atomically update the tables under one root.

    A commit writes a new ``<table>/commit=<name>`` directory per table, then a single marker file.
    Readers only see commits with a marker, so interrupted attempts are invisible and need no
    cleanup. A plain append is unsafe: it would also publish files left behind by a killed append.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def names(self) -> list[str]:
        """Return the names of the completed commits, oldest first."""
        return list_child_names(self.spark, f"{self.root}/_commits")

    def next_number(self) -> int:
        """Return the next commit number, or 0 if the log is empty."""
        commit_names = self.names()
        return int(commit_names[-1].partition("-")[0]) + 1 if commit_names else 0

    def has_reached(self, commit_number: int) -> bool:
        """Return whether the given commit or a later one has completed."""
        return commit_number < self.next_number()

    @contextmanager
    def attempt(self, commit_number: int | None = None) -> Iterator[str]:
        """Yield a commit name to write under, and commit it if the block succeeds."""
        commit_number = self.next_number() if commit_number is None else commit_number
        name = f"{commit_number:010d}-{uuid.uuid4().hex}"
        yield name
        if self.has_reached(commit_number):
            raise RuntimeError(
                f"another writer has made commit {commit_number} of {self.root}"
            )
        create_marker(self.spark, f"{self.root}/_commits/{name}")

    def path(self, table: str, name: str) -> str:
        """Return the table's data directory for the given commit."""
        return f"{self.root}/{table}/commit={name}"

    def read(
        self, table: str, commit_names: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the table's rows from these commits, keeping ``commit`` if no schema is given."""
        paths = [self.path(table, name) for name in commit_names]
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if schema is None:
            return reader.parquet(*paths)
        if not paths:
            return create_empty_df(self.spark, schema)
        return reader.schema(schema).parquet(*paths).select(*schema.names)


def with_commit(schema: StructType) -> StructType:
    """Return the schema plus a ``commit`` column identifying the commit that wrote each row."""
    return StructType([*schema]).add("commit", "string")

"""Line-level deduplication across documents, with counts stored in LSM-style sorted runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from chainwright.llm.documents import (
    WHITESPACE_CHARS,
    DOC_KEY,
    ascii_lower,
    left_join_lookup,
    select_keyed_texts,
    let,
    apply_preserving_columns,
    text_or_empty,
    temp_column_name,
)
from chainwright.llm.scratch import prepare_for_skew_join, working_tables
from chainwright.llm.sorted_runs import RUN_SCHEMA, read_run, write_run
from chainwright.sources.commits import CommitLog
from chainwright.sources.folders import (
    list_child_names,
    create_marker,
    resolve_hadoop_path,
)
from chainwright.sources.tables import create_empty_df
from chainwright.sources.workspace import materialize, scratch_folder

# Prefix of the marker file whose numeric suffix records the index's bucket count.
BUCKET_MARKER = "_buckets-"

# Each task processes one bucket of about 400 MB. MAX_BUCKETS is Spark's limit on the bucket count.
LINES_PER_BUCKET = 2**24
MAX_BUCKETS = 100_000


class LineIndex:
    """Incremental index of each line's document frequency, counted up to ``min_documents``.

    Each batch adds one run, sorted by hash. Once a level has ``fan_in`` runs, they are compacted
    into a single run on the next level, so both the run count and write amplification grow
    logarithmically with the number of batches. Runs are committed atomically, and the index can be
    reopened with the same arguments. Runs superseded by compaction are no longer read.

    All runs use the same number of ``buckets``, so joins and compactions shuffle only the incoming
    batch, never the index. An existing index keeps its original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_documents: int,
        fan_in: int = 3,
        buckets: int = 256,
    ):
        if min_documents < 1 or buckets < 1 or fan_in < 2:
            raise ValueError(
                "min_documents and buckets must be at least 1, and fan_in at least 2"
            )
        if not list_child_names(spark, index_dir, f"{BUCKET_MARKER}*"):
            create_marker(spark, f"{index_dir}/{BUCKET_MARKER}{buckets}")
        (marker,) = list_child_names(spark, index_dir, f"{BUCKET_MARKER}*")
        self.buckets = int(marker.removeprefix(BUCKET_MARKER))
        # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
        file_system, path = resolve_hadoop_path(spark, index_dir)
        self.commits = CommitLog(spark, file_system.makeQualified(path).toString())
        self.min_documents = min_documents
        self.fan_in = fan_in

    def add(self, line_hashes: DataFrame, batch_id: int) -> None:
        """Add a batch of ``hash_lines`` output to the index.

        Batch IDs must be consecutive from 0, and replaying a committed batch is a no-op. Hashes
        already known to be common are dropped with a sort-merge anti-join.
        """
        run_names = self.commits.names()
        if batch_id < len(run_names):
            return
        if batch_id > len(run_names):
            raise ValueError(
                f"batch {len(run_names)} must come before batch {batch_id}"
            )
        hashes = line_hashes.select(
            explode(array_distinct("hashes")).alias("hex")
        ).dropna()
        counts = hashes.groupBy(unhex("hex").alias("hash")).agg(
            count("*").alias("documents")
        )
        bucketed = counts.repartition(self.buckets, "hash")
        run = bucketed.join(self.common().hint("merge"), "hash", "left_anti")
        superseded_ids = set(self.live_runs(batch_id)) - set(
            self.live_runs(batch_id + 1)
        )
        if superseded_ids:
            run = _sum_document_counts(
                run.union(self._read([run_names[i] for i in superseded_ids]))
            )
        with self.commits.attempt(batch_id) as run_name:
            write_run(run, self.commits.path("runs", run_name), self.buckets)

    def live_runs(self, n_batches: int) -> list[int]:
        """Return the batch IDs of the runs still live after ``n_batches``, lowest level first."""
        run_ids, span = [], 1
        while n_batches:
            while n_batches % (span * self.fan_in) == 0:
                span *= self.fan_in
            run_ids.append(n_batches - 1)
            n_batches -= span
        return run_ids

    def common(self) -> DataFrame:
        """Return the ``hash`` of each line seen in at least ``min_documents`` documents so far."""
        run_names = self.commits.names()
        runs = self._read([run_names[i] for i in self.live_runs(len(run_names))])
        return (
            _sum_document_counts(runs)
            .filter(col("documents") >= self.min_documents)
            .select("hash")
        )

    def kept_lines(self, line_hashes: DataFrame) -> DataFrame:
        """Return the sorted line ``numbers`` to keep per document, given ``hash_lines`` output.

        Documents that contain only common lines are omitted.
        """
        exploded = line_hashes.select(
            *DOC_KEY, posexplode("hashes").alias("number", "hex")
        )
        keyed = exploded.dropna().withColumn("hash", unhex("hex"))
        rare_lines = keyed.join(
            prepare_for_skew_join(self.common()).hint("merge"), "hash", "left_anti"
        )
        retained = rare_lines.select(*DOC_KEY, "number").union(
            exploded.filter("hex IS NULL").drop("hex")
        )
        return retained.groupBy(*DOC_KEY).agg(
            sort_array(collect_set("number")).alias("numbers")
        )

    def _read(self, run_names: list[str]) -> DataFrame:
        spark = self.commits.spark
        if not run_names:
            return create_empty_df(spark, StructType.fromDDL(RUN_SCHEMA))
        runs = (
            read_run(spark, self.commits.path("runs", name), self.buckets)
            for name in run_names
        )
        return reduce(DataFrame.union, runs)


def hash_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return each document's key and the 128-bit hashes of its normalized lines.

    Normalization trims whitespace and lowercases ASCII letters. Normalized lines shorter than
    ``min_chars`` get a null hash.
    """
    lines = split(ascii_lower(col("text")), "\n")
    normalized = transform(lines, lambda line: btrim(line, lit(WHITESPACE_CHARS)))
    hashes = transform(
        normalized, lambda line: when(length(line) >= min_chars, md5(line))
    )
    return select_keyed_texts(docs).select(*DOC_KEY, hashes.alias("hashes"))


def apply_line_filter(docs: DataFrame, lines_to_keep: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` using ``LineIndex.kept_lines`` output."""
    temp_col = temp_column_name()
    lines = split(text_or_empty(), "\n")
    line_numbers = coalesce(temp_col, array().cast("array<int>"))
    kept_lines = let(lines, lambda lines: transform(line_numbers, lambda i: lines[i]))
    output_cols = {
        "n_lines": size(lines).cast("long"),
        "n_dropped": (size(lines) - size(line_numbers)).cast("long"),
        "kept_text": array_join(kept_lines, "\n"),
    }
    return (
        left_join_lookup(docs, lines_to_keep.withColumnRenamed("numbers", temp_col))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def with_line_dedup_results(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, n_batches: int = 4
) -> DataFrame:
    """Drop every line whose normalized form occurs in at least ``min_documents`` documents.

    Adds ``n_lines``, ``n_dropped`` and ``kept_text`` (the remaining lines joined with newlines).
    Null or empty text counts as one empty line. Lines with fewer than ``min_chars`` code points
    after normalization are always kept. A line is counted once per row, including duplicate rows.
    Documents are added to a temporary index in ``n_batches`` batches, which limits the shuffle size
    of each step without affecting the result.
    """
    spark = docs.sparkSession
    with working_tables(spark) as store, scratch_folder(spark, "lines") as index_dir:
        line_hashes = store(hash_lines(docs, min_chars))
        index = LineIndex(
            spark, index_dir, min_documents, buckets=_choose_bucket_count(line_hashes)
        )
        for batch_id in range(n_batches):
            index.add(
                line_hashes.filter(
                    pmod(xxhash64(*DOC_KEY), lit(n_batches)) == batch_id
                ),
                batch_id,
            )
        return apply_line_filter(docs, materialize(index.kept_lines(line_hashes)))


def drop_common_lines(docs: DataFrame, **options) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from ``with_line_dedup_results``.

    All input rows and columns are preserved.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        return with_line_dedup_results(df, **options).withColumn(
            "text", col("kept_text")
        )

    return apply_preserving_columns(docs, deduplicate_lines)


def _choose_bucket_count(line_hashes: DataFrame) -> int:
    """Choose enough buckets to use all cores and respect ``LINES_PER_BUCKET``, up to Spark's limit."""
    min_buckets = (
        line_hashes.agg(F.sum(size("hashes"))).first()[0] or 0
    ) // LINES_PER_BUCKET + 1
    return min(
        max(min_buckets, line_hashes.sparkSession.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )


def _sum_document_counts(runs: DataFrame) -> DataFrame:
    return runs.groupBy("hash").agg(F.sum("documents").alias("documents"))

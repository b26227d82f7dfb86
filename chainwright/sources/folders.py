"""File system operations missing from the DataFrame API, and portable directory naming."""

import datetime as dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)

# Short printable ASCII without the digest marker fits in a directory name even after escaping.
# The Hive default partition name is excluded because Spark would read it as null.
SAFE_NAME_PATTERN = r"^(?!__HIVE_DEFAULT_PARTITION__)[ -}]{0,64}\z"
DIGEST_MARKER = "~"

# Sibling directory that holds the previous versions of replaced tables.
REPLACED_FOLDER = "_replaced"


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return sorted names of direct children matching the glob; empty if ``folder`` is missing."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    statuses = file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file, which becomes visible atomically on every file system."""
    file_system, path = resolve_hadoop_path(spark, file)
    file_system.create(path, False).close()


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``folder`` if the block succeeds.

    Until the swap, readers see the previous version, which stays intact if the block fails or is
    killed. After the swap, that version is kept in ``REPLACED_FOLDER`` rather than deleted.
    """
    file_system, target = resolve_hadoop_path(spark, folder)
    parent = file_system.makeQualified(target).getParent().toString()
    version = (
        f"{target.getName()}-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    )
    staging_dir, backup_dir = (
        f"{parent}/{subdir}/{version}" for subdir in ("_drafts", REPLACED_FOLDER)
    )
    try:
        yield staging_dir
    except BaseException:
        file_system.delete(resolve_hadoop_path(spark, staging_dir)[1], True)
        raise
    if file_system.exists(target):
        _move(spark, folder, backup_dir)
    _move(spark, staging_dir, folder)


def safe_folder_name(value: Column) -> Column:
    """Return the value if it is a portable directory name, or else its prefixed MD5 digest."""
    digest = concat(lit(DIGEST_MARKER), md5(value))
    return when(value.rlike(SAFE_NAME_PATTERN), value).otherwise(digest)


def input_paths(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every input file Spark listed for ``df``, including empty ones."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    paths = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    metadata_path = regexp_replace("value", r"^(\w+):///", "$1:/")
    return DataFrame(paths.toDF(), spark).select(metadata_path.alias("file_path"))


def decode_path(file_path: Column) -> Column:
    """Decode part of Spark's URL-encoded ``file_path``, preserving literal plus signs."""
    return try_url_decode(replace(file_path, lit("+"), lit("%2B")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local path for a location, or None if it is only accessible through Hadoop."""
    file_system, path = resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, path = resolve_hadoop_path(spark, destination)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {destination}")

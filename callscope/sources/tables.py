"""Stored tables: a root folder holds one Parquet table per name.

A table lives at ``<root>/<name>.parquet`` (a single file or a folder of part
files) and is always read with its declared schema, so a table written with a
partition column, or an empty one, reads back with the same columns in order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscope.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_status(spark, path)
    return bool(fs.exists(hpath))


def is_single_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_status(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Batch scan of a stored table with its declared schema, columns in declared order."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def stream_table(spark: SparkSession, root: str, name: str,
                 schema: StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of the rows appended to a stored table since the last checkpoint.

    A table stored as a single file is streamed from its folder with a name filter,
    since a file stream source needs a folder.
    """
    schema = schema or TABLES[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, path):
        parent, base = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", base)
        path = parent
    return reader.parquet(path).select(*schema.fieldNames())


def cluster_by_range(df: DataFrame, partition_by: str, *keys: str) -> DataFrame:
    """Range-partition rows by the table's partition column, then ``keys``.

    Each task then holds a contiguous key range and writes few files, and a date
    holding many rows is split over several tasks.  Range partitioning samples its
    input first, so it belongs before any model call, never after one.
    """
    return df.repartitionByRange(partition_by, *keys)


def write_table(df: DataFrame, root: str, name: str, partition_by: str | None = None,
                sort_by: list[str] | None = None, mode: str = "overwrite", rebalance: bool = True,
                replace_partitions: bool = False) -> str:
    """Write a batch table (default: replace it), optionally partitioned and sorted for skipping.

    Partitioned writes are rebalanced on the partition column first: adaptive
    execution splits a partition value holding many rows and merges small ones, so
    each output folder gets files of a sensible size, without sampling the input.
    ``rebalance=False`` skips that shuffle, for rows too heavy to move twice. With
    ``replace_partitions`` an overwrite replaces the partitions that have new rows and
    leaves the files of all others as they are.
    """
    path = table_path(root, name)
    if partition_by and rebalance:
        df = df.hint("rebalance", partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*([partition_by] if partition_by else []), *sort_by)
    # A replaced table must not keep partitions that the new rows lack, whatever the session prefers.
    writer = df.write.mode(mode).option(
        "partitionOverwriteMode", "dynamic" if replace_partitions else "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def with_row_keys(df: DataFrame) -> DataFrame:
    """Adds source_file and source_row, which name each row of a Parquet scan."""
    return df.select("*", F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.row_index").alias("source_row"))


def read_files(spark: SparkSession, root: str, name: str, files: list[str],
               schema: StructType | None = None) -> DataFrame:
    """Batch scan of some files of a stored table, with row keys."""
    schema = schema or TABLES[name]
    base = table_path(root, name)
    reader = spark.read.schema(schema)
    if not is_single_file(spark, base):
        reader = reader.option("basePath", base)
    return with_row_keys(reader.parquet(*files).select(*schema.fieldNames()))


def keep(df: DataFrame, purpose: str = "step") -> DataFrame:
    """Writes a table once and returns a scan of it, so later steps neither repeat nor lose the work.

    Its size is then known, so Spark can choose how to join it. The files stay under
    ``spark.checkpoint.dir`` until whoever owns that folder clears it, since the
    result may be read long after the caller has returned.
    """
    path = work_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_root(spark: SparkSession, purpose: str = "run") -> str:
    """A fresh folder for tables written by one run, under the session's checkpoint folder.

    ``spark.checkpoint.dir`` names the folder shared by the cluster.  Only a local
    session without it gets a private temporary folder.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile
        base = tempfile.mkdtemp(prefix="callscope-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/callscope-{purpose}-{uuid.uuid4().hex[:12]}"

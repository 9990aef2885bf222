"""Checking the columns of every file of a table, not of one alone.

Spark takes a folder's schema from a single footer and reads a column that
another file lacks as NULL.  Here tasks read the footer of every file and tell
apart which ones differ; only one file of each kind is left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Footers that a task reads.
FILES_PER_TASK = 200

# Under this key, Spark keeps the types it wrote.
SPARK_TYPES = b"org.apache.spark.sql.parquet.row.metadata"


def columns_of(uri: str) -> str | None:
    """The columns in a file's footer as text; None where Arrow has no way to open the file."""
    try:
        if uri.startswith("file:"):
            system, path = fs.LocalFileSystem(), unquote(uri.removeprefix("file:").replace("///", "/", 1))
        else:
            system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    except (pa.ArrowException, OSError, ValueError):
        return None
    with system.open_input_file(path) as source:
        footer = pq.read_metadata(source)
    # The first lines of the text hold the object's address.
    listed = [f"{c.path} {c.physical_type} {c.logical_type} {c.max_repetition_level}" for c in (footer.schema.column(i) for i in range(footer.num_columns))]
    return "\n".join([*listed, ((footer.metadata or {}).get(SPARK_TYPES) or b"").decode()])


def kinds_of_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """One file for each distinct set of columns among ``files``; files that only Spark can open stand for themselves."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(f, columns_of(f)) for f in batch.column("file").to_pylist()]
            yield pa.record_batch({"file": pa.array([f for f, _ in found], pa.string()), "columns": pa.array([f if c is None else c for f, c in found], pa.string())})

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // FILES_PER_TASK))
    return listed.mapInArrow(read, "file string, columns string").groupBy("columns").agg(F.min("file").alias("file")).select("file")


def stored_schemas(spark: SparkSession, path: str, declared: StructType) -> Iterator[tuple[str, StructType]]:
    """Every schema that occurs among the files under ``path``, with one file that has it."""
    files = spark.read.schema(declared).parquet(path).inputFiles()
    if len(files) <= 1:
        yield path, spark.read.parquet(path).schema
        return
    kinds = [unquote(r["file"]) for r in kinds_of_files(spark, list(files)).collect()]
    with ThreadPoolExecutor(16) as pool:
        yield from zip(kinds, pool.map(lambda f: spark.read.parquet(f).schema, kinds), strict=True)

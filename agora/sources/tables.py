"""Parquet sources with declared schemas.

A dataset root holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reads use the declared schema from :mod:`agora.schema`;
the footers of all its files are checked first, so that a file whose columns
do not fit fails loudly instead of yielding silent NULL columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from agora import schema as S
from agora.sources.footers import stored_schemas


class SchemaMismatch(ValueError):
    """A table's stored columns do not fit its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_fits(stored: StructType, declared: StructType, where: str) -> None:
    """Raise unless every declared column is stored, with the same type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table under ``root`` with its declared schema.

    With ``validate`` the columns of every file (footers alone, no data) must
    fit the declared ones.  Extra stored columns are ignored by projection.
    """
    declared = S.SCHEMAS[name]
    path = table_path(root, name)
    if validate:
        for file, stored in stored_schemas(spark, path, declared):
            check_fits(stored, declared, file)
    return spark.read.schema(declared).parquet(path)

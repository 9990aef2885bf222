"""Integrity checks: required values, primary keys and references.

Parquet columns read back as nullable even under a declared schema, so the
forum's NOT NULL, primary key and foreign key rules are real checks here.
Each check scans a table once: all NULL counts of a table come from a single
aggregate, then are unpivoted into one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.feeds import distinct_seq
from agora.functions.joins import join_hot


def null_counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per column: table_name, column_name, violations (rows holding NULL)."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, violations)"),
    ).select("table_name", "column_name", F.col("violations").cast("bigint"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column of the state tables and save feeds.

    Feed rows repeated with the same seq are one delivery and count once.
    """
    frames = [null_counts(tables[t], t, cols) for t, cols in S.REQUIRED.items()]
    for feed, target in S.SAVE_FEEDS.items():
        frames.append(null_counts(distinct_seq(tables[feed]), feed, S.REQUIRED[target]))
    return _union(frames)


def duplicate_ids(df: DataFrame, table: str) -> DataFrame:
    """Ids that are NULL or held by more than one row: table_name, id, row_count."""
    return (
        df.groupBy("id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("id").isNull() | (F.col("row_count") > 1))
        .select(F.lit(table).alias("table_name"), "id", "row_count")
    )


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_ids(tables[t], t) for t in S.ENTITY_TABLES])


def orphans(tables: dict[str, DataFrame], table: str, column: str, parent: str) -> DataFrame:
    """Rows of ``table`` whose non-NULL ``column`` names no id of ``parent``."""
    return orphan_rows(tables[table], table, column, tables[parent])


def orphan_rows(df: DataFrame, table: str, column: str, parents: DataFrame) -> DataFrame:
    """The same for some rows of ``table``: table_name, column_name, row_id and value."""
    row_id = F.col("id") if "id" in df.columns else F.lit(None).cast("bigint")
    # What tells the rows of one value apart: their id, or the other end of a link.
    other = next(c for c in ("id", "user_id", "question_id") if c in df.columns and c != column)
    refs = df.where(F.col(column).isNotNull()).select(row_id.alias("row_id"), F.col(column).alias("value"), F.col(other).alias("_other"))
    known = parents.select(F.col("id").alias("value"))
    return join_hot(refs, known, "value", "_other", "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "row_id", "value"
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every reference naming a missing user, question or reply; repeated link rows repeat."""
    return _union([orphans(tables, t, c, p) for t, c, p in S.FOREIGN_KEYS])


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """23 rows of violation counts: not_null, primary_key and foreign_key checks, zeros kept."""
    nn = _union([null_counts(tables[t], t, cols) for t, cols in S.REQUIRED.items()]).select(
        "table_name", F.lit("not_null").alias("check_name"), "column_name", "violations"
    )
    pk_frames = []
    for t in S.ENTITY_TABLES:
        bad = duplicate_ids(tables[t], t).agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("violations"))
        pk_frames.append(
            bad.select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("check_name"),
                       F.lit("id").alias("column_name"), "violations")
        )
    fk_frames = []
    for t, c, p in S.FOREIGN_KEYS:
        n = orphans(tables, t, c, p).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        fk_frames.append(
            n.select(F.lit(t).alias("table_name"), F.lit("foreign_key").alias("check_name"),
                     F.lit(c).alias("column_name"), "violations")
        )
    return _union([nn, *pk_frames, *fk_frames])


def _not_null_sql() -> str:
    parts = []
    for t, cols in S.REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}")
    for feed, target in S.SAVE_FEEDS.items():
        for c in S.REQUIRED[target]:
            parts.append(
                f"SELECT '{feed}', '{c}', COUNT(*) FILTER (WHERE {c} IS NULL) "
                f"FROM (SELECT DISTINCT ON (seq) * FROM {feed})"
            )
    return "\nUNION ALL ".join(parts)


def _foreign_keys_sql() -> str:
    parts = []
    for t, c, p in S.FOREIGN_KEYS:
        row_id = "id" if t in S.ENTITY_TABLES else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, {row_id} AS row_id, {c} AS value FROM {t} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
        )
    return "\nUNION ALL ".join(parts)


# Expected-result SQL (DuckDB) for the checks.
CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, COUNT(*) AS row_count FROM {t} GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL"
    for t in S.ENTITY_TABLES
)
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()



def _integrity_report_sql() -> str:
    parts = []
    for t, cols in S.REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name, "
                         f"COUNT(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}")
    for t in S.ENTITY_TABLES:
        parts.append(f"SELECT '{t}', 'primary_key', 'id', COALESCE(SUM(n), 0) FROM "
                     f"(SELECT id, COUNT(*) AS n FROM {t} GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL)")
    for t, c, p in S.FOREIGN_KEYS:
        parts.append(f"SELECT '{t}', 'foreign_key', '{c}', COUNT(*) FROM {t} "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)")
    return "\nUNION ALL ".join(parts)


INTEGRITY_REPORT_SQL = _integrity_report_sql()

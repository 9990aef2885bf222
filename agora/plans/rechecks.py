"""Checking a forum after a write by looking only at what the write changed.

Two states of a table share the folders that the write left alone.  Their
violations are known from the last report, so it is enough to take off those
of the old folders and add those of the new ones.  Rows in shared folders can
only break or mend a reference when the row that it names was removed or added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators.integrity import duplicate_ids, integrity_report, null_counts, orphan_rows
from agora.plans.layout import StoredTable
from agora.plans.refresh import Tables, refresh

REPORT = ["table_name", "check_name", "column_name", "violations"]


def _parts(before: StoredTable, after: StoredTable) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows in folders of the old state alone, of the new state alone, and of both."""
    old, new = set(before.folders), set(after.folders)
    return tuple(after.store.read_folders(after.table, sorted(f)) for f in (old - new, new - old, old & new))


def _changed_buckets(before: StoredTable, after: StoredTable) -> tuple[DataFrame, DataFrame]:
    """All rows, in either state, of the buckets that differ; rows with the same id always share a bucket."""
    old, new = before.buckets, after.buckets
    if old is None or new is None or before.width != after.width:
        return before.read(), after.read()
    differing = [n for n in {*old, *new} if old.get(n) != new.get(n)]
    return before.read(differing), after.read(differing)


def _counted(rows: DataFrame, table: str, check: str, column: str, sign: int) -> DataFrame:
    """One row of the report: how many ``rows`` there are, or how many fewer."""
    count = (F.count("*") * sign).cast("bigint")
    return rows.agg(count.alias("violations")).select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), "violations")


def recheck(report: DataFrame, before: Tables, after: Tables) -> DataFrame:
    """The integrity report of ``after``, from the ``report`` of ``before`` and the rows that differ."""
    parts = {t: _parts(before[t], after[t]) for t in S.STATE_TABLES if before[t].folders != after[t].folders}
    changes = [report.select(*REPORT)]
    for table, (old, new, _) in parts.items():
        for rows, sign in ((old, -1), (new, 1)):
            nulls = null_counts(rows, table, S.REQUIRED[table])
            changes.append(nulls.select("table_name", F.lit("not_null").alias("check_name"), "column_name", F.col("violations") * sign))
        if table in S.ENTITY_TABLES:
            for rows, sign in zip(_changed_buckets(before[table], after[table]), (-1, 1), strict=True):
                repeated = duplicate_ids(rows, table).agg((F.coalesce(F.sum("row_count"), F.lit(0)) * sign).cast("bigint").alias("violations"))
                changes.append(repeated.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("check_name"), F.lit("id").alias("column_name"), "violations"))

    for table, column, target in S.FOREIGN_KEYS:
        old, new, shared = parts.get(table, (None, None, after[table].read()))
        if table in parts:
            for rows, tables, sign in ((old, before, -1), (new, after, 1)):
                changes.append(_counted(orphan_rows(rows, table, column, tables[target].read()), table, "foreign_key", column, sign))
        if target in parts:
            gone, come, stayed = (rows.select(F.col("id").alias(column)) for rows in parts[target])
            for ids, others, sign in ((gone, come, 1), (come, gone, -1)):
                ids = ids.distinct().join(others, column, "left_anti")
                # An id can be held twice, by a row that changed and one that did not.
                ids = ids.join(stayed.join(ids, column, "left_semi"), column, "left_anti")
                moved = shared.join(ids, column, "left_semi")
                changes.append(_counted(moved, table, "foreign_key", column, sign))
    return reduce(DataFrame.unionByName, [c.toDF(*REPORT) for c in changes]).groupBy(*REPORT[:3]).agg(F.sum("violations").alias("violations"))


def refresh_report(spark: SparkSession, source_root: str, store_root: str) -> DataFrame:
    """Refresh the forum, and report the integrity of the result.

    The store keeps each report with its snapshot, so only the first one
    checks whole tables.
    """
    before, after = refresh(spark, source_root, store_root)
    store, schema = after["users"].store, "table_name string, check_name string, column_name string, violations bigint"
    state = {t: sorted(after[t].folders) for t in S.STATE_TABLES}
    last = store.current("integrity")
    if last is None or last.meta["checked"] != {t: sorted(before[t].folders) for t in S.STATE_TABLES}:
        report = integrity_report({t: after[t].read() for t in S.STATE_TABLES})
    else:
        report = recheck(store.read("integrity", schema), before, after)
    if last is None or last.meta["checked"] != state:
        store.commit("integrity", report, meta={"checked": state})
    return store.read("integrity", schema)

"""Stored tables laid out by id, so that a write touches only the ids it changes.

A table of users, questions or replies is kept in buckets of neighbouring ids,
one folder or more for each.  A new version lists new folders for the buckets
whose rows change, and the previous version's folders for all others.  New ids
follow the largest one, so inserts add folders to the last buckets and rewrite
nothing.  A table that is not laid out yet, such as one given from outside, is
written in buckets as a whole when its first rows change.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.plans.saves import SaveOutcome, apply_saves, largest_id
from agora.plans.store import SnapshotStore
from agora.sources.tables import table_path

# Ids in a bucket.  As ids are unique, no bucket has more rows.
WIDTH = 1 << 20

_BUCKET = re.compile(r"/ids-(\d+)-[0-9a-f]+/bucket=(\d+)/?$")


@dataclass(frozen=True)
class StoredTable:
    """One state of a table: the folders that hold its rows."""

    store: SnapshotStore
    table: str
    folders: tuple[str, ...]
    width: int = WIDTH

    @classmethod
    def current(cls, store: SnapshotStore, table: str, source_root: str, width: int = WIDTH) -> StoredTable:
        """The committed table, or the one under ``source_root`` if nothing is committed yet."""
        version = store.current(table)
        folders = tuple(version.folders) if version else (table_path(source_root, table),)
        return cls(store, table, folders, cls._width_of(folders) or width)

    @staticmethod
    def _width_of(folders: Iterable[str]) -> int | None:
        """The bucket width of folders that are all buckets of one width, else None."""
        widths = {int(m[1]) if (m := _BUCKET.search(f)) else None for f in folders}
        return widths.pop() if len(widths) == 1 else None

    @property
    def buckets(self) -> dict[int, list[str]] | None:
        """The folders of each bucket, or None if the table is not laid out by id."""
        if self._width_of(self.folders) is None:
            return None
        found: dict[int, list[str]] = {}
        for folder in self.folders:
            found.setdefault(int(_BUCKET.search(folder)[2]), []).append(folder)
        return found

    def _bucket(self) -> Column:
        return F.greatest(F.coalesce(F.expr(f"id div {self.width}"), F.lit(0)), F.lit(0))

    def _numbers(self, ids: DataFrame, last: int) -> set[int]:
        """The buckets up to ``last`` that ``ids`` fall in; that is as many numbers as reach the driver at most."""
        return {int(r[0]) for r in ids.where("id is not null").select(self._bucket().alias("n")).where(F.col("n") <= last).distinct().collect()}

    def read(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        buckets = self.buckets
        folders = self.folders if numbers is None or buckets is None else [f for n in sorted(numbers) for f in buckets.get(n, [])]
        return self.store.read_folders(self.table, folders)

    def largest_id(self) -> int:
        """The largest id, read from the last bucket alone; 0 if there are no rows."""
        return largest_id(self.read([max(self.buckets)] if self.buckets else None))

    def _written(self, rows: DataFrame) -> list[str]:
        """Write rows to new bucket folders."""
        folder = f"{self.store.root}/{self.table}/data/ids-{self.width}-{uuid.uuid4().hex}"
        columns = S.SCHEMAS[self.table].names
        # Large buckets are split over several tasks, and small ones share a task.
        rows.select(*columns, self._bucket().alias("bucket")).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        return [f"{folder}/{name}" for name in self.store.names_in(folder) if name.startswith("bucket=")]

    def appended(self, rows: DataFrame) -> StoredTable:
        """The table with new rows, whose ids are not in it yet."""
        if self.buckets is not None:
            return replace(self, folders=(*self.folders, *self._written(rows)))
        return replace(self, folders=(*self.folders, self.store.write_folder(self.table, rows)))

    def apply(self, feed: DataFrame, inserts: bool = True, updates: bool = True) -> SaveOutcome:
        """Apply a save feed to the rows in buckets that it names; see ``agora.plans.saves``."""
        buckets = self.buckets
        named = self.read(self._numbers(feed, max(buckets)) if buckets else None)
        return apply_saves(named, feed, self.table, inserts, updates, self.largest_id())

    def after(self, out: SaveOutcome) -> StoredTable:
        """The table after ``apply``: buckets with changed rows are written anew, and others only get their new rows."""
        buckets = self.buckets
        if buckets is None:
            if out.updated.isEmpty():
                return self.appended(out.added)
            return replace(self, folders=tuple(self._written(out.state)))
        # Rows that the same feed added may have changed too, in buckets that are new.
        changed = self._numbers(out.updated, (1 << 63) // self.width)
        rewritten = self._bucket().isin(changed) if changed else F.lit(False)
        rows = out.state.where(rewritten).unionByName(out.added.where(~rewritten)) if changed else out.added
        kept = [f for n, folders in buckets.items() if n not in changed for f in folders]
        return replace(self, folders=(*kept, *self._written(rows)))

    def compacted(self) -> StoredTable:
        """The same rows with one folder for each bucket; appends add folders, which make reads list ever more."""
        return replace(self, folders=tuple(self._written(self.read())))

    @property
    def is_owned(self) -> bool:
        """Whether all folders belong to the store."""
        return all(f.startswith(f"{self.store.root}/") for f in self.folders)

    def owned(self) -> StoredTable:
        """The same rows without folders from outside the store, which are copied."""
        if self.is_owned:
            return self
        return self.compacted() if "id" in S.SCHEMAS[self.table].names else replace(self, folders=(self.store.write_folder(self.table, self.read()),))

    def commit(self, meta: dict) -> None:
        """Make this the next version of the table."""
        self.store.commit_folders(self.table, self.folders, meta)

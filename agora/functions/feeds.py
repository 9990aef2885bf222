"""Feed hygiene: at-least-once delivery means a row may arrive twice with the same seq."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_seq(feed: DataFrame) -> DataFrame:
    """One row per seq.  Rows sharing a seq are identical copies, so any one may stay."""
    return feed.dropDuplicates(["seq"])

"""Reading tables with their declared schemas."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from agora import schema as S
from agora.sources import footers, read_table
from agora.sources.tables import SchemaMismatch


@pytest.fixture()
def folder(spark, scratch):
    """Made-up users in a folder of several files, with a blank in its name."""
    root = f"{scratch}/a b"
    users = spark.createDataFrame([(i, f"f{i}", f"l{i}") for i in range(50)], S.USERS)
    users.repartition(6).write.parquet(f"{root}/users.parquet")
    return root, users


@pytest.mark.parametrize("name", ["a", "z"])
@pytest.mark.parametrize("change", ["missing", "type"])
def test_one_misfit_file_fails_the_read_wherever_it_stands(spark, folder, scratch, name, change):
    root, users = folder
    odd = users.drop("lname") if change == "missing" else users.withColumn("id", F.col("id").cast("int"))
    odd.coalesce(1).write.parquet(f"{scratch}/odd")
    source = next(f for f in odd.sparkSession.read.parquet(f"{scratch}/odd").inputFiles())
    with open(source.removeprefix("file://").replace("%20", " "), "rb") as read, open(f"{root}/users.parquet/{name}.parquet", "wb") as out:
        out.write(read.read())
    with pytest.raises(SchemaMismatch, match="lname" if change == "missing" else "column id is int"):
        read_table(spark, root, "users")


def test_files_with_other_orders_and_more_columns_fit(spark, folder):
    root, users = folder
    users.select("lname", F.lit(1).alias("more"), "id", "fname").write.mode("append").parquet(f"{root}/users.parquet")
    assert read_table(spark, root, "users").count() == 100
    assert read_table(spark, root, "users").where("lname is null").count() == 0


def test_files_that_arrow_cannot_open_are_judged_by_spark(spark, folder, monkeypatch):
    root, users = folder
    files = list(spark.read.parquet(f"{root}/users.parquet").inputFiles())
    assert footers.kinds_of_files(spark, files).count() == 1
    assert footers.columns_of("nosuchscheme://x/y.parquet") is None
    monkeypatch.setattr(footers, "kinds_of_files", lambda spark, files: spark.createDataFrame([(f,) for f in files], "file string"))
    assert read_table(spark, root, "users").count() == 50


def test_timestamps_fit_in_both_stored_forms(spark, scratch):
    rows = spark.createDataFrame([(1, "like", 1, 1, datetime(2026, 1, 1))], S.LINK_APPENDS)
    path = f"{scratch}/link_appends.parquet"
    for kind in ("INT96", "TIMESTAMP_MICROS"):
        spark.conf.set("spark.sql.parquet.outputTimestampType", kind)
        rows.write.mode("append").parquet(path)
    spark.conf.unset("spark.sql.parquet.outputTimestampType")
    assert {r["saved_at"] for r in read_table(spark, scratch, "link_appends").collect()} == {datetime(2026, 1, 1)}

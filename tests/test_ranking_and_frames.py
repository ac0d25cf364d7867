"""Distributed ranking against brute force, the numeric sample, and plan shapes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logdock.operators.ranking import ordered_rank
from logdock.plans.frames import column_sums, sample_range, with_square


@pytest.mark.parametrize("partitions", [None, 1, 3, 8])
def test_grouped_rank_equals_brute_force(spark, partitions):
    rng = random.Random(7)
    # one hot group holding most rows, plus small ones and a NULL group
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b", None]), f"n{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, name string")
    got = {(r["g"], r["name"]): r["rank"]
           for r in ordered_rank(df, ["name"], group_cols=["g"], partitions=partitions).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, n in enumerate(sorted(n for gg, n in rows if gg == g)):
            want[(g, n)] = i + 1
    assert got == want


def test_rank_limits(spark):
    df = spark.createDataFrame([(f"x{i:03d}",) for i in range(50)], "name string")
    assert [r["rank"] for r in ordered_rank(df, ["name"], limit=5).orderBy("rank").collect()] == [1, 2, 3, 4, 5]
    assert ordered_rank(df, ["name"], limit=0).count() == 0
    big = ordered_rank(df, ["name"], limit=20_000).collect()
    assert sorted(r["rank"] for r in big) == list(range(1, 51))


@pytest.mark.parametrize("start,end,want", [(1, 6, (15, 55)), (-2, 3, (0, 10)), (5, 5, (None, None)),
                                           (6, 1, (None, None)), (1, 3024617, (4574152486036, 9223371388520336796))])
def test_sample_sums(spark, start, end, want):
    row = column_sums(with_square(sample_range(spark, start, end))).first()
    assert (row["sum_number"], row["sum_square"]) == want


def test_sample_overflow_raises(spark):
    with pytest.raises(Exception):
        column_sums(with_square(sample_range(spark, 1, 3024618))).collect()


def test_sample_schema(spark):
    df = with_square(sample_range(spark))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [("number", "bigint"), ("square", "bigint")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_never_shuffle_member_bodies(spark, data_dir):
    from logdock.plans import archive_reports as AR

    df = AR.content_duplicate_logs(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "body" not in line
    health = AR.archive_health_report(spark, f"{data_dir}/sf0.001")
    scan = [ln for ln in plan_text(health).splitlines() if "archive_entries" in ln]
    assert scan and all("body" not in ln for ln in scan)


def test_filters_reach_the_scan(spark, data_dir):
    from logdock.plans import lake_reports as LR

    df = LR.lake_orphan_files(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    scans = [ln for ln in text.splitlines() if "lake_objects.parquet" in ln]
    assert scans and all("EqualTo(container,delta-lake)" in ln for ln in scans)
    assert all("ReadSchema: struct<container:string,blob_name:string" in ln for ln in scans)


def test_top_k_is_bounded(spark, data_dir):
    from logdock.plans import fleet_reports as FR

    df = FR.top_devices_by_bytes(spark, f"{data_dir}/sf0.001")
    assert "TakeOrderedAndProject" in plan_text(df)
    assert df.where(F.col("rank") > 10).count() == 0


def test_package_zip_holds_every_module():
    import io
    import zipfile

    from logdock.session import package_zip

    names = set(zipfile.ZipFile(io.BytesIO(package_zip())).namelist())
    assert {"logdock/__init__.py", "logdock/sources/zips.py", "logdock/streaming/harvest_stream.py"} <= names


def test_rank_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "name string")
    assert ordered_rank(df, ["name"]).count() == 0
    assert ordered_rank(df, ["name"], group_cols=["name"]).count() == 0

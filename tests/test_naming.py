"""Name rules on small hand-made rows, including look-alikes and odd names."""

from __future__ import annotations

from pyspark.sql import functions as F

from logdock.functions import naming as N
from logdock.sources.listing import archive_filter, archives, dedup_listing

# Object names of a fleet search for day 240102, and whether each must match.
NAMES = [
    ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-a.zip", True),
    ("h197000/AllLogs-H197000-NDS-WKS-SN7000-240102-.zip", True),
    ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-a.zip.bak", True),
    ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-a b%[1].zip", True),
    ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-a/b.zip", True),
    ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102.zip", False),
    ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-c.ZIP", False),
    ("h192001/AllLogs-H192002-NDS-WKS-SN2001-240102-a.zip", False),
    ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240103-a.zip", False),
    ("h197001/AllLogs-H197001-NDS-WKS-SN7001-240102-a.zip", False),
    ("h1902001/AllLogs-H1902001-NDS-WKS-SN02001-240102-a.zip", False),
    ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-a b.zip", True),
    ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-a\nb.zip", False),
]


def test_fleet_search_names(spark):
    df = spark.createDataFrame([(n,) for n, _ in NAMES], "blob_name string")
    got = {r["blob_name"] for r in df.where(archive_filter("blob_name", day="240102")).collect()}
    assert got == {n for n, ok in NAMES if ok}


def test_serial_text_is_exact(spark):
    df = spark.createDataFrame([(n,) for n, _ in NAMES], "blob_name string")
    got = {r["blob_name"] for r in df.where(archive_filter("blob_name", day="240102", sn="02001")).collect()}
    assert got == {"h1902001/AllLogs-H1902001-NDS-WKS-SN02001-240102-a.zip"}


def test_parsed_fields_and_log_names(spark):
    rows = [("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-x.zip", "Combined/2023-12-31/x_2024-01-02.txt"),
            ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-x.zip", "Logs/Combined.txt")]
    df = spark.createDataFrame(rows, "blob_name string, member_name string").select(
        N.archive_serial("blob_name").alias("sn"), N.archive_day("blob_name").alias("day"),
        N.member_date("member_name").alias("d"), N.log_name(N.member_date("member_name"), "blob_name").alias("n"),
    )
    assert [tuple(r) for r in df.collect()] == [
        ("2001", "240102", "2023-12-31", "2023-12-31_combined_h192001.txt"),
        ("2001", "240102", None, None),
    ]


def test_candidates_and_extensions(spark):
    rows = [("Logs/Combined/Combined_2024-01-02.txt", 5), ("combined_2024-01-02.txt", 5),
            ("Combined_2024-01-02.TXT", 5), ("Combined_2024-01-02.txt", 0), ("Combined/dir.d/README", 3),
            ("a/b/.hidden", 1)]
    df = spark.createDataFrame(rows, "member_name string, file_size bigint").select(
        N.is_main_log_candidate("member_name", "file_size").alias("c"), N.file_extension("member_name").alias("e")
    )
    assert [tuple(r) for r in df.collect()] == [
        (True, "txt"), (False, "txt"), (False, "TXT"), (False, "txt"), (False, ""), (False, "hidden"),
    ]


def test_default_day_and_calendar(spark):
    df = spark.createDataFrame([(None,), ("",), ("240230",), ("240102",)], "day string").select(
        N.default_day("day", "2024-01-31").alias("d"), N.day_as_date(F.col("day")).alias("c")
    )
    got = [(r["d"], r["c"]) for r in df.collect()]
    assert [g[0] for g in got] == ["240101", "240101", "240230", "240102"]
    assert got[2][1] is None and str(got[3][1]) == "2024-01-02"
    assert N.resolve_day(None, "2024-01-31") == "240101"


def test_retried_listing_counts_once(spark):
    name = "h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-a.zip"
    df = spark.createDataFrame([(name, 10), (name, 10), ("other", None)], "blob_name string, length bigint")
    clean = {r["blob_name"]: (r["length"], r["copies"]) for r in dedup_listing(df, ("length",)).collect()}
    assert clean == {name: (10, 2), "other": (None, 1)}
    assert archives(df, keep=("length",)).count() == 1


def test_roots_are_given_to_arrow_in_its_own_schemes():
    from logdock.sources.objects import arrow_uri, local_path, storage_key, object_name

    assert arrow_uri("s3a://bucket/logs") == "s3://bucket/logs"
    assert arrow_uri("abfss://c@acct.dfs.core.windows.net/x") == "abfss://c@acct.dfs.core.windows.net/x"
    assert local_path("file:///tmp/x/") == "/tmp/x" and local_path("s3://b/x") is None
    long_name = "h192001/" + "é" * 300 + ".zip"
    key = storage_key(long_name)
    assert all(len(part.encode()) <= 255 for part in key.split("/"))
    assert object_name(key) == long_name

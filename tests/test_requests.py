"""Request validation and search on hand-made requests, including odd typing."""

from __future__ import annotations

from logdock.functions.naming import archive_prefix
from logdock.plans.requests import match_counts, search, validate

# Requests as made-up operators typed them: (id, sn, day, cap) and the expected outcome.
REQUESTS = [
    (1, "2001", "240102", "15", None, "240102", 15),
    (2, None, "240102", "3", None, "240102", 3),
    (3, "2002", None, None, None, "240101", None),
    (4, "2001", "240102", "0", None, "240102", 0),
    (5, "7000", "241399", None, None, "241399", None),
    (6, "2000", "240102", None, "invalid_serial", None, None),
    (7, "+2001", "240102", None, "invalid_serial", None, None),
    (8, "2001", "240102x", None, "invalid_day", None, None),
    (9, "2001", "240102", "-1", "invalid_cap", None, None),
    (10, "02001", "", "007", None, "240101", 7),
    (11, " 2001", "240102", None, "invalid_serial", None, None),
    (12, "２００１", "240102", None, "invalid_serial", None, None),
    (13, "2001", "٢٤٠١٠٢", None, "invalid_day", None, None),
    (14, "2001", "240102", "1e3", "invalid_cap", None, None),
    (15, "2001", "240102", "9223372036854775808", "invalid_cap", None, None),
    (16, "2001", "240102", "9223372036854775807", None, "240102", 9223372036854775807),
    (17, "", "240102", None, "invalid_serial", None, None),
    (18, "2001", "240102\n", None, "invalid_day", None, None),
    (19, "x", "bad", "bad", "invalid_serial", None, None),
]
AS_OF = "2024-01-31"


def requests_df(spark):
    return spark.createDataFrame(
        [r[:4] for r in REQUESTS], "request_id bigint, sn string, day string, max_results string"
    )


def test_validation_reasons_and_resolution(spark):
    got = {r["request_id"]: (r["reject_reason"], r["day_resolved"], r["cap"], r["valid"])
           for r in validate(requests_df(spark), AS_OF).collect()}
    for rid, _, _, _, reason, day, cap in REQUESTS:
        assert got[rid] == (reason, day, cap, reason is None), rid


def listing(spark):
    names = [f"h19{sn}/AllLogs-H19{sn}-NDS-WKS-SN{sn}-{day}-{sfx}.zip"
             for sn, day, sfx in [("2001", "240102", "a"), ("2001", "240102", "b"), ("2002", "240101", "a"),
                                  ("2003", "240102", "a"), ("02001", "240101", "a"), ("7000", "240102", "z")]]
    return spark.createDataFrame([(n,) for n in names + names[:1]], "blob_name string")


def test_search_scope_cap_and_rank(spark):
    fleet = [(r["blob_name"][:7], r["rank"]) for r in search(listing(spark), None, "240102", None).orderBy("rank").collect()]
    assert fleet == [("h192001", 1), ("h192001", 2), ("h192003", 3), ("h197000", 4)]
    assert search(listing(spark), None, "240102", 2).count() == 2
    assert search(listing(spark), None, "240102", 0).count() == 0
    exact = search(listing(spark), "02001", None, None, as_of=AS_OF).collect()
    assert [r["sn"] for r in exact] == ["02001"]


def test_match_counts_respect_caps(spark):
    got = {r["request_id"]: r["matches"] for r in match_counts(requests_df(spark), listing(spark), AS_OF).collect()}
    assert got == {1: 2, 2: 3, 3: 1, 4: 0, 5: 0, 10: 1, 16: 2}


def test_archive_prefix(spark):
    row = spark.createDataFrame([("2001", "240102")], "sn string, day string").select(
        archive_prefix("sn", "day").alias("p")).first()
    assert row["p"] == "h192001/AllLogs-H192001-NDS-WKS-SN2001-240102"


def test_checkpoint_states_on_odd_names(spark):
    from logdock.plans.lake_reports import inventory, stream_states

    # checkpoint objects made up for the test
    rows = [("s1/offsets/9", 1), ("s1/offsets/10", 1), ("s1/commits/9", 1), ("s1/offsets/x1", 1),
            ("s1/state/0/1.delta", 5), ("s2/metadata", 0), ("s3/offsets/0", 1), ("s3/commits/0", 1),
            ("loose", 0), ("s4/offsets/00012", 1)]
    df = spark.createDataFrame(rows, "blob_name string, length bigint")
    got = {r["stream"]: (r["last_offset"], r["last_commit"], r["in_flight"], r["state_files"])
           for r in stream_states(df).collect()}
    assert got == {"s1": (10, 9, True, 1), "s2": (None, None, False, 0), "s3": (0, 0, False, 0),
                   "loose": (None, None, False, 0), "s4": (12, None, True, 0)}
    listing = df.selectExpr("'checkpoints' AS container", "blob_name", "length",
                            "TIMESTAMP '2024-01-01 00:00:00' AS last_modified")
    tops = {r["top"]: (r["objects"], r["empty"]) for r in inventory(listing).collect()}
    assert tops["s1"] == (5, 0) and tops[""] == (1, 1)

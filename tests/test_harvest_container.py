"""Container harvests over small hand-made ZIP archives, checked by brute force."""

from __future__ import annotations

import hashlib
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from logdock.operators import winners as W
from logdock.plans import harvest as H
from logdock.sources.objects import container_listing, list_objects, storage_key
from logdock.sources.zips import inflate_members, zip_directories

D = "2024-01-02"


def name(sn: str, suffix: str) -> str:
    return f"h19{sn}/AllLogs-H19{sn}-NDS-WKS-SN{sn}-240102-{suffix}.zip"


# Archives made up for the tests: entries in directory order (member name, bytes).
ARCHIVES = {
    name("2001", "a"): [(f"Combined_a_{D}.txt", b"x" * 5), (f"Combined_b_{D}.txt", b"y" * 9),
                        (f"Other_{D}.txt", b"z" * 99)],
    name("2002", "a"): [(f"Combined_b_{D}.txt", b"b" * 9), (f"Combined_a_{D}.txt", b"a" * 9)],
    name("2003", "a"): [(f"Combined_a_{D}.txt", os.urandom(200)), (f"Combined_b_{D}.txt", b"\0" * 1000)],
    name("2004", "a"): [(f"Combined/2023-12-31/x_{D}.txt", b"12345")],
    name("2005", "a"): [(f"combined_{D}.txt", b"12345"), (f"Combined_{D}.TXT", b"12345"), (f"Combined_{D}.txt", b"")],
    name("2006", "a"): [],
    name("2007", "a"): [("Combined.txt", b"n" * 9), (f"Combined_{D}.txt", b"d" * 5)],
    name("2008", "a"): [(f"Combined_{D}.txt", b"9" * 9), (f"Combined_{D}.txt", b"5" * 5)],
    name("2009", "a"): [(f"Combined_{D}.txt", b"\xff\xfe caf\xe9\r\nline\r\n")],
    name("2010", "a"): b"not a zip at all",
    name("2011", "a"): b"",
    name("2012", "a b%[1]"): [(f"Combined_{D}.txt", b"first")],
    name("2012", "b"): [(f"Combined_{D}.txt", b"second!")],
    "h192013/manifest.json": b"{}",
}
EXPECTED = {
    name("2001", "a"): ("ok", 1),
    name("2002", "a"): ("ok", 0),
    name("2003", "a"): ("ok", 1),
    name("2004", "a"): ("ok", 0),
    name("2005", "a"): ("no_candidate", None),
    name("2006", "a"): ("bad_archive", None),
    name("2007", "a"): ("no_date", 0),
    name("2008", "a"): ("ok", 0),
    name("2009", "a"): ("ok", 0),
    name("2010", "a"): ("bad_archive", None),
    name("2011", "a"): ("bad_archive", None),
    name("2012", "a b%[1]"): ("ok", 0),
    name("2012", "b"): ("ok", 0),
}


def build(root: str, archives: dict) -> None:
    for blob, content in archives.items():
        path = os.path.join(root, storage_key(blob))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        if isinstance(content, bytes):
            with open(path, "wb") as f:
                f.write(content)
            continue
        if not content:
            # an empty archive is stored as zero bytes, like a failed upload
            open(path, "wb").close()
            continue
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for member, body in content:
                zf.writestr(member, body)


@pytest.fixture
def container(tmp_root):
    root = os.path.join(tmp_root, "source")
    build(root, ARCHIVES)
    return root


def test_listing_sees_everything(spark, container):
    got = {r["blob_name"]: r["length"] for r in container_listing(spark, container).collect()}
    assert set(got) == set(ARCHIVES)
    assert got[name("2011", "a")] == 0


def test_listing_error_rows_do_not_stop_others(spark, container):
    prefixes = spark.createDataFrame([("h192001",), ("no-such-folder",), ("h192002",)], "p string")
    rows = list_objects(spark, container, prefixes).collect()
    assert {r["blob_name"] for r in rows if r["blob_name"]} == {name("2001", "a"), name("2002", "a")}


def test_outcomes_match_expectations(spark, container):
    listing = container_listing(spark, container)
    from logdock.sources.listing import archives

    out = W.archive_outcomes(archives(listing, keep=()), zip_directories(listing, container))
    got = {r["blob_name"]: (r["status"], r["member_index"]) for r in out.collect()}
    assert got == EXPECTED


def test_inflate_reads_the_entry_at_its_position(spark, container):
    pairs = spark.createDataFrame(
        [(name("2008", "a"), 0), (name("2008", "a"), 1), (name("2009", "a"), 0), (name("2009", "a"), 7),
         (name("2010", "a"), 0)],
        "blob_name string, member_index bigint",
    )
    got = {(r["blob_name"], r["member_index"]): (r["file_size"], r["member_md5"], r["error"] is None)
           for r in inflate_members(pairs, container).collect()}
    body = ARCHIVES[name("2009", "a")][0][1]
    assert got[(name("2008", "a"), 0)] == (9, hashlib.md5(b"9" * 9).hexdigest(), True)
    assert got[(name("2008", "a"), 1)] == (5, hashlib.md5(b"5" * 5).hexdigest(), True)
    assert got[(name("2009", "a"), 0)] == (len(body), hashlib.md5(body).hexdigest(), True)
    assert got[(name("2009", "a"), 7)][2] is False
    assert got[(name("2010", "a"), 0)][2] is False


def stored(target: str) -> dict[str, bytes]:
    out = {}
    for folder, _, files in os.walk(target):
        for f in files:
            with open(os.path.join(folder, f), "rb") as fh:
                out[os.path.relpath(os.path.join(folder, f), target)] = fh.read()
    return out


def test_harvest_day_stores_last_write_and_reports_failures(spark, container, tmp_root):
    target = os.path.join(tmp_root, "target")
    listing = container_listing(spark, container)
    rows = {r["blob_name"]: r for r in H.harvest_day(listing, container, target, "240102").collect()}
    assert rows[name("2012", "a b%[1]")]["status"] == "superseded"
    assert rows[name("2012", "b")]["status"] == "written"
    assert rows[name("2007", "a")]["status"] == "no_date" and rows[name("2007", "a")]["log_name"] is None
    assert rows[name("2007", "a")]["log_md5"] == hashlib.md5(b"n" * 9).hexdigest()
    assert rows[name("2006", "a")]["member_name"] is None
    files = stored(target)
    assert files[f"{D}_combined_h192012.txt"] == b"second!"
    assert files[f"{D}_combined_h192001.txt"] == b"y" * 9
    assert files[f"{D}_combined_h192009.txt"] == ARCHIVES[name("2009", "a")][0][1]
    assert "2023-12-31_combined_h192004.txt" in files
    written = {r["log_name"] for r in rows.values() if r["status"] == "written"}
    assert set(files) == written


def test_cap_keeps_first_archives_in_name_order(spark, container, tmp_root):
    listing = container_listing(spark, container)
    rows = H.harvest_day(listing, container, os.path.join(tmp_root, "t"), "240102", cap=3).collect()
    assert sorted(r["blob_name"] for r in rows) == sorted(EXPECTED)[:3]
    assert H.harvest_day(listing, container, os.path.join(tmp_root, "t0"), "240102", cap=0).count() == 0


def test_resume_repairs_and_skips(spark, container, tmp_root):
    target = os.path.join(tmp_root, "target")
    listing = container_listing(spark, container)
    H.harvest_day(listing, container, target, "240102")
    before = stored(target)
    cut = f"{D}_combined_h192001.txt"
    with open(os.path.join(target, cut), "r+b") as f:
        f.truncate(3)
    os.remove(os.path.join(target, f"{D}_combined_h192002.txt"))
    # an unrelated object, made up for the test
    with open(os.path.join(target, "notes.txt"), "wb") as f:
        f.write(b"keep")
    rows = {r["blob_name"]: r for r in H.harvest_day_resume(listing, container, target, "240102").collect()}
    after = stored(target)
    assert after == {**before, "notes.txt": b"keep"}
    assert rows[name("2001", "a")]["skipped"] is False
    assert rows[name("2003", "a")]["skipped"] is True
    again = H.harvest_day_resume(listing, container, target, "240102").collect()
    assert all(r["skipped"] for r in again if r["status"] == "written")
    assert stored(target) == after


def test_selected_ignores_unoffered_and_repeats(spark, container, tmp_root):
    listing = container_listing(spark, container)
    picked = spark.createDataFrame(
        [(name("2012", "b"),), (name("2012", "b"),), (name("2001", "a"),)], "blob_name string"
    )
    rows = H.harvest_selected(listing, container, os.path.join(tmp_root, "t"), "2012", "240102", picked).collect()
    assert [(r["blob_name"], r["status"]) for r in rows] == [(name("2012", "b"), "written")]


def test_unsafe_output_names_are_refused(spark, container, tmp_root):
    pairs = spark.createDataFrame([(name("2001", "a"), 1, "../escape.txt")],
                                  "blob_name string, member_index bigint, write_to string")
    row = inflate_members(pairs, container, os.path.join(tmp_root, "t")).first()
    assert row["error"] and not row["stored"]
    assert not os.path.exists(os.path.join(tmp_root, "escape.txt"))


def test_results_do_not_depend_on_partitioning(spark, container, tmp_root):
    listing = container_listing(spark, container)
    a = zip_directories(listing, container, partitions=1).collect()
    b = zip_directories(listing, container, partitions=7).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_statuses_count_as_health_report(spark, container):
    listing = container_listing(spark, container)
    from logdock.plans.archive_reports import health_by_day
    from logdock.sources.listing import archives

    out = W.archive_outcomes(archives(listing, keep=()), zip_directories(listing, container))
    row = health_by_day(out).where(F.col("archive_day") == "240102").first()
    assert (row["ok"], row["no_candidate"], row["no_date"], row["bad_archive"], row["total"]) == (8, 1, 1, 3, 13)


def test_incremental_mark_advances_and_reruns_repeat(spark, container, tmp_root):
    listing = container_listing(spark, container)
    state = os.path.join(tmp_root, "mark.json")
    first = H.harvest_incremental(listing, container, os.path.join(tmp_root, "t"), "2000-01-01T00:00:00", state)
    assert first.count() == len(EXPECTED)
    mark = H.read_mark(state)
    assert mark is not None and mark.endswith("+00:00")
    again = H.harvest_incremental(listing, container, os.path.join(tmp_root, "t"), "2000-01-01T00:00:00")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
    assert H.harvest_incremental(listing, container, os.path.join(tmp_root, "t"), mark).count() == 0


def test_read_objects_returns_exact_bytes(spark, container):
    from logdock.sources.objects import read_objects

    names = spark.createDataFrame([(name("2010", "a"),), (name("2011", "a"),), ("absent",)], "blob_name string")
    got = {r["blob_name"]: r["content"] for r in read_objects(spark, container, names).collect()}
    assert got == {name("2010", "a"): b"not a zip at all", name("2011", "a"): b"", "absent": None}


def test_on_error_fail_raises_after_storing(spark, container, tmp_root):
    target = os.path.join(tmp_root, "target")
    listing = container_listing(spark, container)
    with pytest.raises(H.HarvestFailed, match="bad_archive"):
        H.harvest_day(listing, container, target, "240102", on_error="fail")
    assert f"{D}_combined_h192012.txt" in stored(target)


def test_request_batch_rows_follow_day_harvest(spark, container, tmp_root):
    listing = container_listing(spark, container)
    # requests typed by made-up operators for the test
    requests = spark.createDataFrame(
        [(1, "2007", "240102", None, "target"), (2, "2012", "240102", "1", "local"), (3, "20x7", "240102", None, "target")],
        "request_id bigint, sn string, day string, max_results string, destination string",
    )
    dests = {"target": os.path.join(tmp_root, "target"), "local": os.path.join(tmp_root, "local")}
    rows = {(r["request_id"], r["blob_name"]): r for r in H.harvest_requests(requests, listing, container, dests).collect()}
    assert set(rows) == {(1, name("2007", "a")), (2, name("2012", "a b%[1]"))}
    undated = rows[(1, name("2007", "a"))]
    assert undated["status"] == "no_date" and undated["log_md5"] == hashlib.md5(b"n" * 9).hexdigest()
    assert stored(dests["local"]) == {f"{D}_combined_h192012.txt": b"first"}


def test_request_batch_quarantines_invalid_requests(spark, container, tmp_root):
    listing = container_listing(spark, container)
    # requests typed by made-up operators for the test
    requests = spark.createDataFrame([(1, "2001", "240102", None), (2, "20x1", "240102", None)],
                                     "request_id bigint, sn string, day string, max_results string")
    q = os.path.join(tmp_root, "quarantine")
    H.harvest_requests(requests, listing, container, {"target": os.path.join(tmp_root, "t")}, quarantine_path=q)
    rows = [(r["request_id"], r["reject_reason"]) for r in spark.read.parquet(q).collect()]
    assert rows == [(2, "invalid_serial")]


def test_backfill_keeps_status_rows(spark, container, tmp_root):
    listing = container_listing(spark, container)
    receipts = os.path.join(tmp_root, "receipts")
    logs = H.harvest_backfill(listing, container, os.path.join(tmp_root, "t"), "240101", "240131", receipts)
    assert logs.count() == 7  # eight ok archives, two of them share one log name
    statuses = {r["blob_name"]: r["status"] for r in spark.read.parquet(receipts).collect()}
    assert statuses[name("2011", "a")] == "bad_archive" and statuses[name("2005", "a")] == "no_candidate"


def test_failed_prefix_listing_is_reported_and_search_goes_on(spark, container):
    from logdock.plans.requests import listing_errors, search

    prefixes = spark.createDataFrame([("h192012",), ("missing-device",), ("h192001",)], "p string")
    listing = list_objects(spark, container, prefixes)
    found = {r["blob_name"] for r in search(listing, None, "240102", None).collect()}
    assert found == {name("2001", "a"), name("2012", "a b%[1]"), name("2012", "b")}
    assert listing_errors(listing).count() == 0
    broken = spark.createDataFrame([("h19x", "OSError: made up for the test")], "prefix string, error string")
    assert [r["prefix"] for r in listing_errors(listing.unionByName(broken, allowMissingColumns=True)).collect()] == ["h19x"]


def test_empty_offer_gives_no_rows(spark, container, tmp_root):
    listing = container_listing(spark, container)
    picked = spark.createDataFrame([(name("2001", "a"),)], "blob_name string")
    rows = H.harvest_selected(listing, container, os.path.join(tmp_root, "t"), "6999", "240102", picked)
    assert rows.count() == 0


def test_incremental_does_not_depend_on_session_time_zone(spark, container, tmp_root):
    listing = container_listing(spark, container)
    runs = {}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            state = os.path.join(tmp_root, f"mark-{zone.replace('/', '-')}.json")
            rows = H.harvest_incremental(listing, container, os.path.join(tmp_root, zone.replace("/", "-")),
                                         "2000-01-01T00:00:00", state)
            runs[zone] = (sorted((r["blob_name"], r["status"]) for r in rows.collect()), H.read_mark(state))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert runs["UTC"] == runs["America/New_York"]


def test_request_batch_inflates_each_log_once(spark, container, tmp_root, monkeypatch):
    opened = spark.sparkContext.accumulator(0)

    def counted(*args, **kwargs):
        def count(batches):
            for batch in batches:
                opened.add(batch.num_rows)
                yield batch

        logs = inflate_members(*args, **kwargs)
        return logs.mapInArrow(count, logs.schema)

    monkeypatch.setattr(H, "inflate_members", counted)
    # requests typed by made-up operators for the test
    requests = spark.createDataFrame([(1, "2012", "240102", None), (2, "2012", "240102", None), (3, "2007", "240102", None)],
                                     "request_id bigint, sn string, day string, max_results string")
    target, index = os.path.join(tmp_root, "t"), os.path.join(tmp_root, "index")
    rows = H.harvest_requests(requests, container_listing(spark, container), container, {"target": target}, index_path=index)
    assert opened.value == rows.where("log_md5 is not null").select("blob_name").distinct().count()
    assert [r.log_name for r in spark.read.parquet(index).collect()] == list(stored(target)) == [f"{D}_combined_h192012.txt"]

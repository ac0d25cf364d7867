"""The continuous harvest leaves the same logs however uploads arrive. All archives and notifications are made up."""

import datetime as dt
import os
import random
import zipfile

import pytest

from logdock.session import run_dir
from logdock.streaming import upload_stream as U

SCHEMA = "arrival_id long, blob_name string, content_of string, event_time timestamp"
LOG = "Combined/Combined_2024-01-02.txt"


def _name(sn: int, suffix: str) -> str:
    return f"h19{sn}/AllLogs-H19{sn}-NDS-WKS-SN{sn}-240102-{suffix}.zip"


@pytest.fixture(scope="module")
def uploads(spark):
    """Four uploads per device, two of them at the same time, and three that fail; each notified once or twice."""
    root = run_dir(spark, "uploads")
    day, rows, want = dt.datetime(2024, 1, 3), [], {}
    for sn in (2001, 2002, 2003):
        for suffix, hour in (("a", 5), ("b", 9), ("c", 9), ("d", 1)):
            name = _name(sn, suffix)
            os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
            with zipfile.ZipFile(os.path.join(root, name), "w") as archive:
                archive.writestr(LOG, f"{name}\n" * 9)
                archive.writestr("Combined/short_2024-01-09.txt", "x")
            rows += [(name, name, day + dt.timedelta(hours=hour))] * (1 + (suffix in "bd"))
        want[f"2024-01-02_combined_h19{sn}.txt"] = _name(sn, "c")
    for suffix, members in (("none", {"other.txt": b"x"}), ("undated", {"Combined.txt": b"x"})):
        with zipfile.ZipFile(os.path.join(root, _name(2001, suffix)), "w") as archive:
            for member, body in members.items():
                archive.writestr(member, body)
    open(os.path.join(root, _name(2001, "empty")), "wb").close()
    rows += [(_name(2001, s), None, None if s == "none" else day) for s in ("none", "undated", "empty")] + [("h192001/manifest.json", None, day)]
    return root, rows, want


def _run(spark, source, root, target, state):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    query = U.start_upload_harvest(spark, stream, root, target, state)
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("seed", [1, 2])
def test_order_batches_and_restarts_change_nothing(spark, uploads, seed):
    root, rows, want = uploads
    rows = random.Random(seed).sample(rows, len(rows))
    source, target, state = (run_dir(spark, p) for p in ("events", "target", "state"))
    for k in range(0, len(rows), 7):  # each file is a micro-batch, and the stream is stopped after two of them
        part = [(k + n, *r) for n, r in enumerate(rows[k : k + 7])]
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if k % 14 == 7 or k + 7 >= len(rows):
            _run(spark, source, root, target, state)
    assert {r.log_name: r.blob_name for r in U.logs_in_target(spark, state).collect()} == want
    assert sorted(os.listdir(target)) == sorted(want)
    for log, name in want.items():
        with open(os.path.join(target, log)) as f:
            assert f.read() == f"{name}\n" * 9
    failed = {r.blob_name: r.status for r in U.upload_receipts(spark, state).where("log_name is null").collect()}
    assert failed == {_name(2001, "none"): "no_candidate", _name(2001, "undated"): "no_date", _name(2001, "empty"): "bad_archive"}


def test_repeated_and_older_uploads_change_nothing(spark, uploads):
    root, rows, want = uploads
    source, target, state = (run_dir(spark, p) for p in ("events", "target", "state"))
    stored = []
    for part in (rows, rows, [r for r in rows if r[0].endswith(("-a.zip", "-d.zip"))]):
        spark.createDataFrame([(k, *r) for k, r in enumerate(part)], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        _run(spark, source, root, target, state)
        stored.append(sorted((log, os.stat(os.path.join(target, log)).st_mtime_ns) for log in os.listdir(target)))
    assert [log for log, _ in stored[0]] == sorted(want) and stored[0] == stored[1] == stored[2]
    receipts = [r.blob_name for r in U.upload_receipts(spark, state).collect()]
    assert sorted(receipts) == sorted([*want.values(), *(_name(2001, s) for s in ("none", "undated", "empty"))])

"""Purges, checkpoint resets and the streaming jobs on small folders the tests make."""

from __future__ import annotations

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from logdock.operators import purge as P
from logdock.session import run_dir
from logdock.streaming import arrivals as AV
from logdock.streaming import harvest_stream as HS


def make_lake(root: str) -> None:
    """A small lake made up for the tests: data, checksum, marker, log and an empty file."""
    files = {"bronze/part-0.parquet": b"PAR1", "bronze/.part-0.parquet.crc": b"c", "bronze/_SUCCESS": b"",
             "bronze/_delta_log/00000000000000000000.json": b"{}\n", "other/empty.bin": b""}
    for name, body in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(body)


@pytest.fixture
def run_root(spark):
    """A folder created through the library for this run (the only kind a purge may empty)."""
    path = run_dir(spark, "test")
    os.makedirs(path)
    return path


def test_purge_dry_run_then_confirmed(spark, run_root):
    root = os.path.join(run_root, "lake")
    sibling = os.path.join(run_root, "sibling.txt")
    make_lake(root)
    with open(sibling, "w") as f:
        f.write("stay")
    dry = P.purge_container(spark, root).collect()
    assert len(dry) == 5 and {r["status"] for r in dry} == {"would_delete"}
    assert len(os.listdir(root)) == 2
    done = P.purge_container(spark, root, confirm=True).collect()
    assert len(done) == 5 and {r["status"] for r in done} == {"deleted"}
    assert os.path.isdir(root) and os.listdir(root) == [] and os.path.exists(sibling)
    assert P.purge_container(spark, root, confirm=True).count() == 0


@pytest.mark.parametrize("bad", ["", "   ", "/", "file:///", "s3://"])
def test_purge_refuses_roots(spark, bad):
    with pytest.raises(P.PurgeRefused):
        P.purge_container(spark, bad, confirm=True)


def test_confirmed_purge_only_in_folders_of_this_run(spark, tmp_root):
    make_lake(os.path.join(tmp_root, "lake"))
    with pytest.raises(P.PurgeRefused):
        P.purge_container(spark, os.path.join(tmp_root, "lake"), confirm=True)
    assert P.purge_container(spark, os.path.join(tmp_root, "lake")).count() == 5
    assert len(os.listdir(os.path.join(tmp_root, "lake"))) == 2


def archive(root: str, sn: str, suffix: str, body: bytes, mtime: float) -> str:
    name = f"h19{sn}/AllLogs-H19{sn}-NDS-WKS-SN{sn}-240102-{suffix}.zip"
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("Logs/Combined/Combined_2024-01-02.txt", body)
    os.utime(path, (mtime, mtime))
    return name


def test_harvest_stream_resumes_and_replays_after_reset(spark, run_root):
    import time

    source, target, state = (os.path.join(run_root, p) for p in ("src", "target", "state"))
    archive(source, "2001", "a", b"one", 1_700_000_000)
    archive(source, "2002", "a", b"two", 1_700_000_100)
    # an empty object named like an archive, as a failed upload leaves it
    empty = os.path.join(source, "h192003/AllLogs-H192003-NDS-WKS-SN2003-240102-a.zip")
    os.makedirs(os.path.dirname(empty))
    open(empty, "wb").close()
    os.utime(empty, (1_700_000_150, 1_700_000_150))
    HS.start_harvest_stream(spark, source, target, state, grace_seconds=0).awaitTermination()
    first = {r["blob_name"][:7]: r["status"] for r in HS.stream_receipts(spark, state).collect()}
    assert first == {"h192001": "written", "h192002": "written", "h192003": "bad_archive"}
    time.sleep(1)
    archive(source, "2001", "b", b"one, later", time.time())
    time.sleep(1)
    HS.start_harvest_stream(spark, source, target, state, grace_seconds=0).awaitTermination()
    receipts = HS.stream_receipts(spark, state)
    assert receipts.count() == 4
    with open(os.path.join(target, "2024-01-02_combined_h192001.txt"), "rb") as f:
        assert f.read() == b"one, later"
    logs = {r["log_name"]: r["blob_name"] for r in HS.stored_logs(spark, state).collect()}
    assert logs["2024-01-02_combined_h192001.txt"].endswith("-b.zip")
    P.reset_checkpoints(spark, os.path.join(state, "checkpoint"), confirm=True)
    HS.start_harvest_stream(spark, source, target, state).awaitTermination()
    replayed = HS.stream_receipts(spark, state).where(F.col("batch_id") == 0).count()
    assert replayed == 4


def test_late_archive_is_harvested_and_newer_log_stays(spark, run_root):
    source, target, state = (os.path.join(run_root, p) for p in ("src", "target", "state"))
    archive(source, "2001", "b", b"newer", 1_700_000_000)
    HS.start_harvest_stream(spark, source, target, state, grace_seconds=0).awaitTermination()
    # stamped long before it became visible
    late = [archive(source, sn, "a", b"older", 1_600_000_000) for sn in ("2001", "2002")]
    for _ in range(2):
        HS.start_harvest_stream(spark, source, target, state, grace_seconds=0).awaitTermination()
    receipts = {r["blob_name"]: r["status"] for r in HS.stream_receipts(spark, state).collect()}
    assert [receipts[name] for name in late] == ["superseded", "written"]
    assert HS.stream_receipts(spark, state).count() == 3
    with open(os.path.join(target, "2024-01-02_combined_h192001.txt"), "rb") as f:
        assert f.read() == b"newer"


def test_checkpoint_reset_notices_streams_started_elsewhere(spark, run_root):
    checkpoint = os.path.join(run_root, "own-stream")
    query = spark.readStream.format("rate").load().writeStream.format("noop").option("checkpointLocation", checkpoint).start()
    try:
        with pytest.raises(P.PurgeRefused):
            P.reset_checkpoints(spark, checkpoint)
    finally:
        query.stop()


def test_checkpoint_reset_refused_while_stream_runs(spark, run_root):
    source, target, state = (os.path.join(run_root, p) for p in ("src", "target", "state"))
    archive(source, "2001", "a", b"one", 1_700_000_000)
    query = HS.start_harvest_stream(spark, source, target, state, available_now=False, grace_seconds=0)
    try:
        with pytest.raises(P.PurgeRefused):
            P.reset_checkpoints(spark, os.path.join(state, "checkpoint"), confirm=True)
    finally:
        query.stop()
    assert P.reset_checkpoints(spark, os.path.join(state, "checkpoint")).count() > 0


def test_hourly_arrivals_count_repeats_once_across_batches(spark, tmp_root):
    rows = [("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-a.zip", 10, "2024-01-02 10:15:00"),
            ("h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-b.zip", 5, "2024-01-02 10:59:59"),
            ("h192002/AllLogs-H192002-NDS-WKS-SN2002-240102-a.zip", 1, "2024-01-02 11:00:00"),
            ("h197001/AllLogs-H197001-NDS-WKS-SN7001-240102-a.zip", 1, "2024-01-02 11:00:00")]
    src = os.path.join(tmp_root, "listing")
    df = spark.createDataFrame(rows, "blob_name string, length bigint, last_modified string").withColumn(
        "last_modified", F.to_timestamp("last_modified"))
    df.coalesce(1).write.parquet(os.path.join(src, "part=1"))
    df.limit(1).coalesce(1).write.parquet(os.path.join(src, "part=2"))
    state = os.path.join(tmp_root, "state")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src)
    AV.start_arrivals(stream, state).awaitTermination()
    got = {str(r["window_start"]): (r["archives"], r["devices"], r["bytes"])
           for r in AV.hourly_report(spark, state).collect()}
    assert got == {"2024-01-02 10:00:00": (2, 1, 15), "2024-01-02 11:00:00": (1, 1, 1)}


def test_hourly_arrivals_resume_without_double_counting(spark, run_root):
    schema = "blob_name string, length bigint, last_modified timestamp"
    src = os.path.join(run_root, "listing")
    state = os.path.join(run_root, "state")
    rows = [(f"h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-{i}.zip", 1, "2024-01-02 10:00:00") for i in range(3)]

    def drop(part: str, chunk):
        spark.createDataFrame(chunk, "blob_name string, length bigint, last_modified string").withColumn(
            "last_modified", F.to_timestamp("last_modified")).coalesce(1).write.parquet(os.path.join(src, part))

    drop("a", rows[:2])
    AV.start_arrivals(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src), state).awaitTermination()
    drop("b", rows[1:])
    AV.start_arrivals(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src), state).awaitTermination()
    (row,) = AV.hourly_report(spark, state).collect()
    assert (row["archives"], row["devices"], row["bytes"]) == (3, 1, 3)


@pytest.mark.parametrize("layout", ["file", "files", "partitions"])
def test_table_stream_reads_whole_tables_of_any_layout(spark, tmp_root, layout):
    table, other = (os.path.join(tmp_root, f"{name}.parquet") for name in ("numbers", "other_numbers"))
    numbers = spark.range(0, 90, 1, 3).withColumn("third", F.col("id") % 3)
    numbers.write.parquet(other)
    if layout == "file":
        numbers.toPandas().to_parquet(table)
    else:
        numbers.write.partitionBy(*["third"] * (layout == "partitions")).parquet(table)
    got = os.path.join(tmp_root, "got")
    stream = AV.table_stream(spark, tmp_root, "numbers", max_files=1)
    stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{got}-state").start(got).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(got).select("id", "third").collect())) == [(i, i % 3) for i in range(90)]


def test_request_stream_handles_each_request_once(spark, run_root):
    from logdock.streaming import request_stream as RS

    source = os.path.join(run_root, "src")
    archive(source, "2001", "a", b"one", 1_700_000_000)
    archive(source, "2001", "b", b"one again", 1_700_000_100)
    reqs = os.path.join(run_root, "requests")
    schema = ("request_id bigint, sn string, day string, max_results string, mode string, destination string, "
              "requested_by string, requested_at timestamp")
    # requests typed by made-up operators for the test
    batch1 = [(1, "2001", "240102", "1", "single", "target", "op", "2024-01-03 10:00:00"),
              (2, "+2001", "240102", None, "single", "target", "op", "2024-01-03 10:01:00")]
    batch2 = [(3, "2001", "240102", None, "single", "target", "op", "2024-01-03 09:00:00")]

    def drop(part, rows):
        spark.createDataFrame(rows, schema.replace("requested_at timestamp", "requested_at string")).withColumn(
            "requested_at", F.to_timestamp("requested_at")).coalesce(1).write.parquet(os.path.join(reqs, part))

    from logdock.sources.objects import container_listing

    targets = {"target": os.path.join(run_root, "target")}
    state = os.path.join(run_root, "state")
    drop("a", batch1)
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(reqs)
    RS.start_request_stream(spark, stream, container_listing(spark, source), source, targets, state).awaitTermination()
    drop("b", batch2)
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(reqs)
    RS.start_request_stream(spark, stream, container_listing(spark, source), source, targets, state).awaitTermination()
    served = sorted((r["request_id"], r["blob_name"][-5:]) for r in RS.served_requests(spark, state).collect())
    assert served == [(1, "a.zip"), (3, "a.zip"), (3, "b.zip")]
    assert [r["request_id"] for r in RS.quarantined_requests(spark, state).collect()] == [2]
    # request 1 was submitted last, so its log stays although request 3 arrived later
    with open(os.path.join(targets["target"], "2024-01-02_combined_h192001.txt"), "rb") as f:
        assert f.read() == b"one"


def test_purge_does_not_follow_links_out_of_the_root(spark, run_root, tmp_root):
    outside = os.path.join(tmp_root, "outside")
    os.makedirs(outside)
    # a file outside the root that a link inside the root points at
    with open(os.path.join(outside, "keep.txt"), "w") as f:
        f.write("keep")
    root = os.path.join(run_root, "lake")
    make_lake(root)
    os.symlink(outside, os.path.join(root, "linked"))
    P.purge_container(spark, root, confirm=True).collect()
    assert os.path.exists(os.path.join(outside, "keep.txt"))


def test_request_stream_index_compaction_keeps_the_rule(spark, run_root, monkeypatch):
    from logdock.sources.objects import container_listing
    from logdock.streaming import request_stream as RS

    monkeypatch.setattr(RS, "COMPACT_EVERY", 2)
    source = os.path.join(run_root, "src")
    archive(source, "2001", "a", b"from a", 1_700_000_000)
    archive(source, "2001", "b", b"from b", 1_700_000_100)
    reqs = os.path.join(run_root, "requests")
    schema = "request_id bigint, sn string, day string, max_results string, destination string, requested_at string"
    # requests made up for the test, each arriving in its own micro-batch
    rows = [(1, "2001", "240102", "1", "target", "2024-01-03 10:00:00"),
            (2, "2001", "240102", None, "target", "2024-01-03 08:00:00"),
            (3, "2001", "240102", "1", "target", "2024-01-03 12:00:00"),
            (4, "2001", "240102", None, "target", "2024-01-03 09:00:00"),
            (5, "2001", "240102", "1", "target", "2024-01-03 11:00:00")]
    for r in rows:
        spark.createDataFrame([r], schema).withColumn("requested_at", F.to_timestamp("requested_at")).coalesce(
            1).write.parquet(os.path.join(reqs, f"r{r[0]}"))
    full = schema.replace("requested_at string", "requested_at timestamp")
    stream = spark.readStream.schema(full).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 1).parquet(reqs)
    targets = {"target": os.path.join(run_root, "target")}
    state = os.path.join(run_root, "state")
    RS.start_request_stream(spark, stream, container_listing(spark, source), source, targets, state).awaitTermination()
    assert RS.served_requests(spark, state).count() == 7
    # request 3 is the latest submitted that found archive a (its cap keeps only a)
    with open(os.path.join(targets["target"], "2024-01-02_combined_h192001.txt"), "rb") as f:
        assert f.read() == b"from a"
    assert os.path.isdir(os.path.join(state, "index", "batch_id=4"))


def test_object_source_lists_all_objects_up_to_its_end(run_root):
    from logdock.streaming.object_source import ObjectArrivals

    root = os.path.join(run_root, "objects")
    # objects made up for the test, with fixed upload times
    for name, body, mtime in [("h192001/a.zip", b"a", 100), ("h192001/.hidden", b"h", 200),
                              ("h192002/empty.zip", b"", 300), ("top.txt", b"t", 400)]:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(body)
        os.utime(path, (mtime, mtime))
    reader = ObjectArrivals({"root": root, "partitions": "2"}).streamReader(None)
    assert reader.initialOffset() == {"until_us": -1}

    def objects(lo, hi):
        parts = reader.partitions({"until_us": lo}, {"until_us": hi})
        return sorted((n, size) for p in parts for n, size, _ in reader.read(p))

    assert objects(-1, 250_000_000) == [("h192001/.hidden", 1), ("h192001/a.zip", 1)]
    # earlier objects come again: one stamped early may have become visible late
    assert objects(250_000_000, 400_000_000) == [
        ("h192001/.hidden", 1), ("h192001/a.zip", 1), ("h192002/empty.zip", 0), ("top.txt", 1)]
    assert objects(400_000_000, 400_000_000) == []

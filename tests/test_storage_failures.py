"""Storage errors fail a harvest, bad content is reported; only logs that were stored count. All archives are made up."""

import os
import zipfile

import pytest

from logdock.functions import naming as N
from logdock.plans import harvest as H
from logdock.session import run_dir


def _name(sn: str, suffix: str = "a") -> str:
    return f"h19{sn}/AllLogs-H19{sn}-NDS-WKS-SN{sn}-240102-{suffix}.zip"


def _archive(root: str, name: str, members: dict[str, bytes], damage: bytes | None = None) -> str:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        for member, body in members.items():
            zf.writestr(member, body)
    if damage:  # deliberately corrupted: the stored bytes no longer match their checksum
        with open(path, "rb") as f:
            data = f.read()
        with open(path, "wb") as f:
            f.write(data.replace(damage, damage[::-1], 1))
    return name


@pytest.fixture
def container(spark):
    """One good archive, one without members, and one whose main log is damaged."""
    root = run_dir(spark, "failures")
    log = "Logs/Combined/Combined_2024-01-02.txt"
    names = [_archive(root, _name("2001"), {log: b"good log"}), _archive(root, _name("2002"), {}), _archive(root, _name("2003"), {log: b"damaged"}, b"damaged")]
    return root, names


def _listing(spark, names):
    return spark.createDataFrame([(n,) for n in names], "blob_name string")


def test_statuses_tell_content_apart(spark, container):
    root, names = container
    rows = {r.blob_name: r.status for r in H.harvest_day(_listing(spark, names), root, run_dir(spark, "target"), "240102").collect()}
    assert [rows[n] for n in names] == ["written", "no_candidate", "bad_archive"]


def test_vanished_object_is_reported_and_the_others_are_harvested(spark, container):
    root, names = container
    listing = _listing(spark, [*names, _name("2004")])
    rows = {r.blob_name: r.status for r in H.harvest_day(listing, root, run_dir(spark, "target"), "240102").collect()}
    assert [rows[n] for n in [*names, _name("2004")]] == ["written", "no_candidate", "bad_archive", "read_error"]
    with pytest.raises(H.HarvestFailed, match="read_error"):
        H.harvest_day(listing, root, run_dir(spark, "target"), "240102", on_error="fail")


def test_vanished_object_fails_a_run_that_keeps_no_receipts(spark, container):
    root, names = container
    with pytest.raises(Exception, match="No such file|FileNotFound"):
        H.name_main_logs(_listing(spark, [*names, _name("2004")]), root, "240102").collect()


@pytest.mark.parametrize("late", ["a", "b"])
def test_a_retry_reads_only_what_failed_and_never_replaces_a_later_archive(spark, late):
    """Two archives make the same log; one of them can be read only on the second run."""
    root, target = run_dir(spark, "retry"), run_dir(spark, "target")
    early = "a" if late == "b" else "b"
    log = "Combined_2024-01-02.txt"
    for suffix in "ab":
        _archive(root, _name("2001", suffix), {log: suffix.encode()})
    os.rename(os.path.join(root, _name("2001", late)), os.path.join(root, "hidden"))
    first = H.harvest_day(_listing(spark, [_name("2001", "a"), _name("2001", "b")]), root, target, "240102")
    stored = os.path.join(target, "2024-01-02_combined_h192001.txt")
    with open(stored) as f:
        assert f.read() == early
    os.rename(os.path.join(root, "hidden"), os.path.join(root, _name("2001", late)))
    os.remove(os.path.join(root, _name("2001", early)))
    second = H.harvest_unread(first, root, target)
    assert [r.blob_name for r in second.collect()] == [_name("2001", late)]
    with open(stored) as f:
        assert f.read() == "b"
    report = {r.blob_name[-5]: (r.first_status, r.final_status, r.stored) for r in H.retry_report(first, second).collect()}
    assert report == {late: ("read_error", "ok", late == "b"), early: ("ok", "ok", early == "b")}
    assert H.harvest_unread(first.unionByName(second), root, target).count() == 0


def test_resuming_a_finished_day_writes_nothing(spark, container):
    root, names = container
    target = run_dir(spark, "target")
    H.harvest_day(_listing(spark, names), root, target, "240102")
    before = [(e.name, e.inode(), e.stat().st_mtime_ns) for e in os.scandir(target)]
    assert [r.skipped for r in H.harvest_day_resume(_listing(spark, names), root, target, "240102").where("status = 'written'").collect()] == [True]
    assert [(e.name, e.inode(), e.stat().st_mtime_ns) for e in os.scandir(target)] == before


def test_unwritable_target_fails_the_run(spark, container):
    root, names = container
    with pytest.raises(Exception, match="Not a directory|NotADirectory|Cannot create"):
        H.harvest_day(_listing(spark, names), root, os.path.join(root, names[0]), "240102")


def test_index_and_plan_hold_only_whole_logs(spark, container):
    root, names = container
    listing = _listing(spark, names)
    want = ["2024-01-02_combined_h192001.txt"]
    assert [r.log_name for r in H.planned_writes(listing, root, "240102").collect()] == want
    index = run_dir(spark, "index")
    os.makedirs(index)
    for _ in range(2):
        rows = H.upsert_log_index(listing, root, ["240102"], index).collect()
        assert [(r.log_name, r.file_size) for r in rows] == [(want[0], 8)]


@pytest.mark.parametrize("sn", ["", "abc", "20.1", ".*"])
def test_serial_of_other_characters_finds_nothing(spark, sn):
    names = _listing(spark, [_name("2001"), _name("abc"), _name("")])
    assert names.where(names.blob_name.rlike(N.archive_pattern(sn=sn))).count() == 0

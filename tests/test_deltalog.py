"""Transaction-log replay on hand-written commit lines and on a table written to disk."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logdock.sources import deltalog as D

SCHEMA = json.dumps({"type": "struct", "fields": [
    {"name": "k", "type": "long", "nullable": True, "metadata": {}},
    {"name": "site", "type": "string", "nullable": True, "metadata": {}},
    {"name": "s", "type": {"type": "struct", "fields": []}, "nullable": True, "metadata": {}},
]})


def meta(parts=()):
    return {"metaData": {"id": "t", "schemaString": SCHEMA, "partitionColumns": list(parts)}}


def add(path, size=10, records=None, parts=None):
    a = {"path": path, "partitionValues": parts or {}, "size": size, "modificationTime": 1000, "dataChange": True}
    if records is not None:
        a["stats"] = json.dumps({"numRecords": records})
    return {"add": a}


def remove(path, size=10):
    return {"remove": {"path": path, "deletionTimestamp": 2000, "dataChange": True, "size": size}}


PROTO1 = {"protocol": {"minReaderVersion": 1, "minWriterVersion": 2}}
PROTO3 = {"protocol": {"minReaderVersion": 3, "minWriterVersion": 7, "readerFeatures": ["deletionVectors"]}}

# Commit lines made up for the tests: (table, version, actions in line order).
LOG = [
    ("t", 0, [{"commitInfo": {"timestamp": 1000, "operation": "WRITE"}}, PROTO1, meta(["site"]),
              add("site=north%20hall/a.parquet", 5, 3, {"site": "north hall"}), add("b+c.parquet", 7, 4),
              add("site=x/old.parquet", 9, 2, {"site": None})]),
    ("t", 1, [add("b+c.parquet", 8, 6), remove("b+c.parquet", 7), remove("site=x/old.parquet", 9)]),
    ("t", 2, [remove("gone.parquet"), {"commitInfo": {"timestamp": 3000, "operation": "OPTIMIZE"}}]),
    ("gap", 0, [PROTO1, meta(), add("a.parquet")]),
    ("gap", 2, [add("b.parquet")]),
    ("new", 0, [PROTO1, meta(), add("a.parquet")]),
    ("new", 1, [PROTO3]),
    ("empty", 0, [PROTO1, meta(), add("a.parquet")]),
    ("empty", 1, [remove("a.parquet")]),
]


@pytest.fixture
def actions(spark):
    rows = [(t, v, i, json.dumps(a)) for t, v, acts in LOG for i, a in enumerate(acts)]
    return D.parse_actions(spark.createDataFrame(rows, "table_path string, version bigint, line_no bigint, action_json string"))


def test_status(actions):
    got = {r["table_path"]: (r["latest_version"], r["min_reader_version"], r["status"])
           for r in D.table_status(actions).collect()}
    assert got == {"t": (2, 1, "ok"), "gap": (2, 1, "version_gap"), "new": (1, 3, "unsupported_protocol"),
                   "empty": (1, 1, "ok")}


def test_live_files_replay(actions):
    got = {(r["table_path"], r["path"]): (r["size"], r["num_records"], r["partition_values"])
           for r in D.live_files(actions).collect()}
    assert got == {("t", "site=north hall/a.parquet"): (5, 3, {"site": "north hall"}),
                   ("t", "b+c.parquet"): (8, 6, {})}


def test_sizes_history_schema_partitions(actions):
    sizes = {r["table_path"]: tuple(r)[1:] for r in D.table_sizes(actions).collect()}
    assert sizes == {"t": (2, 2, 13, 9), "empty": (1, 0, 0, 0)}
    hist = {(r["table_path"], r["version"]): (r["operation"], r["files_added"], r["files_removed"], r["bytes_added"])
            for r in D.history(actions).collect()}
    assert hist[("t", 1)] == (None, 1, 2, 8) and hist[("t", 2)][0] == "OPTIMIZE"
    cols = [(r["column_name"], r["data_type"], r["is_partition"])
            for r in D.schema_columns(actions).where("table_path = 't'").orderBy("position").collect()]
    assert cols[0] == ("k", "long", False) and cols[1] == ("site", "string", True)
    assert json.loads(cols[2][1]) == {"type": "struct", "fields": []}
    parts = {(r["partition_value"], r["files"]) for r in D.partition_summary(D.live_files(actions)).collect()}
    assert parts == {("north hall", 1)}


def test_orphans(spark, actions):
    objects = spark.createDataFrame(
        [("t/site=north hall/a.parquet", 5), ("t/b+c.parquet", 8), ("t/site=x/old.parquet", 9),
         ("t/stray.parquet", 1), ("t/_delta_log/0.checkpoint.parquet", 1), ("t/.hidden.parquet", 1),
         ("tx/other.parquet", 1)],
        "blob_name string, length bigint",
    )
    got = {(r["path"], r["reason"]) for r in D.orphan_files(actions, objects).collect()}
    assert got == {("site=x/old.parquet", "removed"), ("stray.parquet", "uncommitted")}


def write_table(root: str) -> None:
    log = os.path.join(root, "_delta_log")
    os.makedirs(log)
    commits = [[PROTO1, meta(), add("a.parquet", records=2), add("b.parquet", records=1)],
               [remove("b.parquet"), add("c.parquet", records=1)]]
    for v, acts in enumerate(commits):
        with open(os.path.join(log, f"{v:020d}.json"), "w") as f:
            f.write("\n".join(json.dumps(a) for a in acts) + "\n")
    for fname, ks in (("a.parquet", [1, 2]), ("b.parquet", [3]), ("c.parquet", [4]), ("uncommitted.parquet", [5])):
        pq.write_table(pa.table({"k": pa.array(ks, pa.int64()), "site": pa.array(["s"] * len(ks))}),
                       os.path.join(root, fname))


def test_read_snapshot_reads_live_files_only(spark, tmp_root):
    root = os.path.join(tmp_root, "t")
    write_table(root)
    df = D.read_snapshot(spark, root)
    assert sorted(r["k"] for r in df.collect()) == [1, 2, 4]
    missing, reason = D.try_read_snapshot(spark, os.path.join(tmp_root, "absent"))
    assert missing is None and reason


def write_log(root: str, commits: dict[int, list]) -> None:
    log = os.path.join(root, "_delta_log")
    os.makedirs(log, exist_ok=True)
    for v, acts in commits.items():
        with open(os.path.join(log, f"{v:020d}.json"), "w") as f:
            f.write("\n".join(json.dumps(a) for a in acts) + "\n")


def test_snapshot_refuses_gaps_and_new_protocols(spark, tmp_root):
    gap = os.path.join(tmp_root, "gap")
    write_log(gap, {0: [PROTO1, meta(), add("a.parquet")], 2: [add("b.parquet")]})
    with pytest.raises(ValueError, match="version_gap"):
        D.read_snapshot(spark, gap)
    newer = os.path.join(tmp_root, "newer")
    write_log(newer, {0: [PROTO1, meta(), add("a.parquet")], 1: [PROTO3]})
    df, reason = D.try_read_snapshot(spark, newer)
    assert df is None and "unsupported_protocol" in reason


def test_snapshot_restores_partition_columns(spark, tmp_root):
    root = os.path.join(tmp_root, "parted")
    write_log(root, {0: [PROTO1, meta(["site"]), add("site=north%20hall/a.parquet", records=2,
                                                       parts={"site": "north hall"})]})
    os.makedirs(os.path.join(root, "site=north hall"))
    pq.write_table(pa.table({"k": pa.array([1, 2], pa.int64())}), os.path.join(root, "site=north hall", "a.parquet"))
    rows = sorted((r["k"], r["site"]) for r in D.read_snapshot(spark, root).select("k", "site").collect())
    assert rows == [(1, "north hall"), (2, "north hall")]


def write_checkpoint(root: str, name: str, actions: list[dict]) -> None:
    """A checkpoint part as table writers store it: one row per action, typed columns."""
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = [{k: a.get(k) for k in D.ACTION_SCHEMA.names} for a in actions]
    os.makedirs(os.path.join(root, "_delta_log"), exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=to_arrow_schema(D.ACTION_SCHEMA)), os.path.join(root, "_delta_log", name))


def write_rows(root: str, path: str, **columns) -> None:
    os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
    pq.write_table(pa.table(columns), os.path.join(root, path))


@pytest.fixture
def cleaned_table(tmp_root):
    """Commits 0 to 5 are gone but for 3; the checkpoint of 7 lacks a part, that of 5 has two."""
    root = os.path.join(tmp_root, "cleaned [1]")
    one, two = {"site": "north hall"}, {"site": ""}
    write_checkpoint(root, f"{5:020d}.checkpoint.{1:010d}.{2:010d}.parquet", [PROTO1, meta(["site"]), remove("plain/old.parquet")])
    write_checkpoint(root, f"{5:020d}.checkpoint.{2:010d}.{2:010d}.parquet", [add("plain/a%201.parquet", parts=one), add("site=wrong/b.parquet", parts=two)])
    write_checkpoint(root, f"{7:020d}.checkpoint.{1:010d}.{2:010d}.parquet", [PROTO1, meta(["site"])])
    write_log(root, {3: [add("plain/old.parquet", parts=one)], 6: [remove("site=wrong/b.parquet"), add("c.parquet", parts={"site": "2024"})],
                     7: [add("site=wrong/b.parquet", parts=two)]})
    write_rows(root, "plain/a 1.parquet", k=pa.array([1, 2], pa.int32()))
    write_rows(root, "site=wrong/b.parquet", k=pa.array([3], pa.int64()), extra=pa.array(["x"]))
    write_rows(root, "c.parquet", k=pa.array([4], pa.int64()))
    write_rows(root, "plain/old.parquet", k=pa.array([5], pa.int64()))
    return root


def test_snapshot_starts_from_the_newest_whole_checkpoint(spark, cleaned_table):
    found = sorted((r.k, r.site) for r in D.read_snapshot(spark, cleaned_table, columns=["k", "site"]).collect())
    assert found == [(1, "north hall"), (2, "north hall"), (3, None), (4, "2024")]
    one_site = D.read_snapshot(spark, cleaned_table, columns=["k"], partitions=D.F.col("partition_values")["site"] == "2024")
    assert [tuple(r) for r in one_site.collect()] == [(4,)]


def test_a_commit_missing_after_the_checkpoint_makes_a_table_unreadable(spark, cleaned_table):
    os.remove(os.path.join(cleaned_table, "_delta_log", f"{6:020d}.json"))
    with pytest.raises(ValueError, match="version_gap"):
        D.read_snapshot(spark, cleaned_table)


def test_a_checkpoint_alone_is_a_snapshot(spark, tmp_root):
    root = os.path.join(tmp_root, "alone")
    write_checkpoint(root, f"{9:020d}.checkpoint.parquet", [PROTO1, meta(), add("a.parquet")])
    write_rows(root, "a.parquet", k=pa.array([1], pa.int64()))
    assert [r.k for r in D.read_snapshot(spark, root).collect()] == [1]


def test_all_tables_of_a_lake_are_read_at_once(spark, tmp_root):
    write_table(os.path.join(tmp_root, "good"))
    write_log(os.path.join(tmp_root, "new"), {0: [PROTO3, meta(), add("a.parquet")]})
    write_log(os.path.join(tmp_root, "unstated"), {0: [meta(), add("a.parquet")]})
    rows, status = D.read_tables(spark, tmp_root, D.T.StructType.fromDDL("k long, absent string"), [])
    assert sorted(map(tuple, rows.collect())) == [("good", 1, None), ("good", 2, None), ("good", 4, None)]
    assert {r.table_path: r.status for r in status.collect()} == {"good": "ok", "new": "unsupported_protocol", "unstated": "unsupported_protocol"}


def test_a_log_is_listed_by_folder(spark, tmp_root):
    """Spark runs a task per path to list more than 32 of them, so it must not be given every commit."""
    root = os.path.join(tmp_root, "long")
    write_log(root, {0: [PROTO1, meta(), add("0.parquet")]} | {v: [add(f"{v}.parquet")] for v in range(1, 40)})
    spark.sparkContext.setJobGroup("list the log", "")
    actions = D.read_log(spark, root)
    spark.sparkContext.setJobGroup("", "")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("list the log")
    assert [tuple(r)[:4] for r in D.table_status(actions).collect()] == [("long", 39, 1, "ok")]


def test_only_files_right_in_the_log_folder_count(spark, tmp_root):
    root = os.path.join(tmp_root, "t")
    write_log(root, {0: [PROTO1, meta(), add("a.parquet")]})
    for folder in ("copy", "day=1"):
        os.makedirs(os.path.join(root, "_delta_log", folder))
        with open(os.path.join(root, "_delta_log", folder, f"{1:020d}.json"), "w") as f:
            f.write(json.dumps(PROTO3))
    assert [tuple(r)[:4] for r in D.table_status(D.read_log(spark, root)).collect()] == [("t", 0, 1, "ok")]
    os.makedirs(os.path.join(tmp_root, "bare", "_delta_log"))
    with pytest.raises(FileNotFoundError):
        D.read_log(spark, os.path.join(tmp_root, "bare"))


def test_data_files_of_any_type_and_size_are_read(spark, tmp_root):
    """Columns come in the table's types, whatever the file has; a file may lack them, or have no rows."""
    root = os.path.join(tmp_root, "t")
    write_log(root, {0: [PROTO1, meta(), *(add(f"{name}.parquet") for name in ("same", "other", "bare", "none"))]})
    write_rows(root, "same.parquet", k=pa.array([1, None], pa.int64()), name=pa.array(["a", None]), at=pa.array([0, None], pa.timestamp("us", "UTC")))
    write_rows(root, "other.parquet", at=pa.array([1000], pa.timestamp("ms", "UTC")), name=pa.array(["b"]).dictionary_encode(), k=pa.array([2], pa.int16()))
    write_rows(root, "bare.parquet", k=pa.array([3], pa.int64()))
    write_rows(root, "none.parquet", k=pa.array([], pa.int64()))
    rows, _ = D.read_tables(spark, tmp_root, D.T.StructType.fromDDL("k long, name string, at timestamp"), [])
    found = rows.selectExpr("k", "name", "unix_millis(at)").collect()
    assert sorted(map(tuple, found), key=repr) == [(1, "a", 0), (2, "b", 1000), (3, None, None), (None, None, None)]

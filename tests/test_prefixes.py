"""Listing by name prefixes against brute force. All object names are made up for the tests."""

import os

import pytest

from logdock.functions import naming as N
from logdock.session import run_dir
from logdock.sources import prefixes
from logdock.sources.objects import storage_key

NAMES = [
    "h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-a.zip", "h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-a.zip.md5",
    "h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-b/c.zip", "h192001/AllLogs-H192001-NDS-WKS-SN2001-240103-" + "é" * 200 + ".zip",
    "h192001/alllogs.txt", "h192001x/one", "h192002/deep/er/two", "h19%_/odd", "root.txt", "h192001 /space",
]
WANTED = [
    "", "h192001", "h192001/", "h192001/AllLogs-H192001-NDS-WKS-SN2001-240102", "h192001/AllLogs-H192001-NDS-WKS-SN2001-240102-b/c.zip",
    "h192001/AllLogs-H192001-NDS-WKS-SN2001-240103-é", "H192001", "h19%", "h19_", "h192002/deep/e", "h192002/deep/er/two/three", "nothing/here",
    "r", "h192001 ", "../", "/", "h192002//deep", "h192002/../h192001/",
]


@pytest.fixture(scope="module")
def container(spark):
    root = run_dir(spark, "prefixes")
    for name in NAMES:
        path = os.path.join(root, storage_key(name))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        open(path, "wb").close()
    return root


def test_every_prefix_finds_the_names_that_start_with_it(spark, container):
    table = spark.createDataFrame([(p,) for p in [*WANTED, WANTED[1], None]], "prefix string")
    found = [tuple(r) for r in prefixes.list_by_prefix(spark, container, table).collect()]
    archive = N.ARCHIVE_PATTERN.replace("(?d)", "")
    import re

    want = [(p, n, bool(re.search(archive, n)), None) for p in WANTED for n in NAMES if n.startswith(p)]
    want += [(p, None, None, None) for p in WANTED if not any(n.startswith(p) for n in NAMES)]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_a_failed_listing_is_reported_and_the_others_go_on(spark, container, monkeypatch):
    listing = prefixes._children

    def failing(root):
        import pyarrow as pa

        def run(batches):
            for batch in batches:
                names = batch.column(0).to_pylist()
                bad = [n for n in names if n == "h192002"]
                yield from listing(root)(iter([pa.record_batch([pa.array([n for n in names if n not in bad], pa.string())], names=["folder"])]))
                yield pa.record_batch([pa.array(bad, pa.string()), pa.nulls(len(bad), pa.string()), pa.nulls(len(bad), pa.bool_()), pa.array(["no access"] * len(bad), pa.string())],
                                      names=["folder", "name", "is_folder", "error"])

        return run

    monkeypatch.setattr(prefixes, "_children", failing)
    table = spark.createDataFrame([("h192002/deep",), ("h192001/all",)], "prefix string")
    found = sorted(map(tuple, prefixes.list_by_prefix(spark, container, table).collect()))
    assert found == [("h192001/all", "h192001/alllogs.txt", False, None), ("h192002/deep", None, None, "no access")]


def test_inventory_names_need_no_listing(spark):
    names = spark.createDataFrame([(n,) for n in [*NAMES, NAMES[0], None]], "blob_name string")
    table = spark.createDataFrame([(p,) for p in WANTED], "prefix string")
    found = sorted(map(tuple, prefixes.match_prefixes(names, table).collect()))
    assert found == sorted((p, n) for p in WANTED for n in NAMES if n.startswith(p))
    assert prefixes.match_prefixes(names, table.limit(0)).collect() == []

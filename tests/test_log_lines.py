"""Log lines and error signatures on hand-written logs. All log contents are made up for the tests."""

import datetime as dt
import os

from hypothesis import given
from hypothesis import strategies as st

from logdock.plans import log_lines as L
from logdock.session import run_dir

AT = "2024-01-02 03:04:05.678"
# Log, line as stored, and what it means (None: rejected).
LINES = [
    (f"{AT} [ERROR] net.link: retry 3/5 for request 0a1f\r\n", ("ERROR", "net.link", "retry 3/5 for request 0a1f")),
    ("\n", None),
    (f"{AT} [INFO] a: \n", ("INFO", "a", "")),
    (f"{AT} [INFO] a:\n", None),
    (f"{AT} [INFO] a:  two: spaces \r\r\n", ("INFO", "a", " two: spaces \r")),
    (f"{AT} [info] a: b\n", None),
    (f"{AT}  [INFO] a: b\n", None),
    ("2023-02-29 00:00:00.000 [INFO] a: b\n", None),
    ("2024-01-02 24:00:00.000 [INFO] a: b\n", None),
    ("2024-01-02 23:59:60.000 [INFO] a: b\n", None),
    (f" {AT} [INFO] a: b\n", None),
    (f"{AT} [INFO] é]x: ü ] [B] c: d\n", ("INFO", "é]x", "ü ] [B] c: d")),
    (f"{AT} [ERROR] net.link: retry 14/5 for request ff0\n", ("ERROR", "net.link", "retry 14/5 for request ff0")),
    (f"{AT} [WARN] last: no line feed\r", ("WARN", "last", "no line feed\r")),
]


def _store(spark, logs: dict[str, bytes]):
    root = run_dir(spark, "logs")
    os.makedirs(root)
    for name, body in logs.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(body)
    return root, spark.createDataFrame([(n, len(b)) for n, b in logs.items()], "log_name string, file_size bigint")


def test_lines_are_taken_apart_or_set_aside(spark, monkeypatch):
    monkeypatch.setattr(L, "CHUNK_BYTES", 7)
    body = "".join(line for line, _ in LINES).encode()
    bad = f"{AT} [INFO] a: ".encode() + b"\xff\n"  # deliberately no valid text
    root, logs = _store(spark, {"x": body, "bad": bad + bad[:-2] + b"ok", "empty": b""})
    accepted, rejected = L.ingest_logs(logs, root)
    time = dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    want = [("x", n + 1, time, *parts) for n, (_, parts) in enumerate(LINES) if parts] + [("bad", 2, time, "INFO", "a", "ok")]
    assert sorted(map(tuple, accepted.collect())) == sorted(want)
    aside = {(r.log_name, r.line_no): bytes(r.line) for r in rejected.collect()}
    assert aside == {("x", n + 1): line.rstrip("\n").encode() for n, (line, parts) in enumerate(LINES) if not parts} | {("bad", 1): bad[:-1]}


def test_no_logs_give_no_lines(spark):
    root, logs = _store(spark, {"x": b""})
    for chosen in (logs, logs.limit(0)):
        accepted, rejected = L.ingest_logs(chosen, root)
        assert accepted.count() == rejected.count() == 0


@given(st.lists(st.binary(max_size=6).map(lambda b: b.translate(bytes([10, 13, 65] * 85 + [66])))))
def test_chunks_do_not_change_lines(chunks):
    data = b"".join(chunks)
    want = [line[:-1] if line.endswith(b"\r") else line for line in data.split(b"\n")[:-1]] + [x for x in data.split(b"\n")[-1:] if x]
    assert [line for lines in L.split_lines(iter(chunks)) for line in lines] == want


def test_errors_are_counted_by_what_recurs(spark):
    times = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [
        ("2024-01-01_combined_h192001.txt", times[1], "ERROR", "net", "retry 3/5 for request 0a1f"),
        ("2024-01-01_combined_h192001.txt", times[1], "ERROR", "net", "retry 3/5 for request 0a1f"),
        ("2024-01-02_combined_h192001.txt", times[0], "ERROR", "net", "retry 12/5 for request 9"),
        ("2024-01-02_combined_h192002.txt", times[3], "ERROR", "net", "retry a1b/c2 for request Z9"),
        ("2024-01-02_combined_h192002.txt", times[4], "ERROR", "disk", "retry 3/5 for request 0a1f"),
        ("2024-01-02_combined_h192002.txt", times[4], "ERROR", "net", "Retry é5-x_7  abc"),
        ("2024-01-02_combined_h192002.txt", times[4], "error", "net", "retry 3/5 for request 0a1f"),
    ]
    lines = spark.createDataFrame(rows, "log_name string, event_time timestamp, level string, component string, message string")
    found = {(r.component, r.signature): tuple(r)[2:] for r in L.error_signatures(lines).collect()}
    assert found == {
        ("net", "retry #/# for request #"): (4, 2, 3, times[0], times[3]),
        ("disk", "retry #/# for request #"): (1, 1, 1, times[4], times[4]),
        ("net", "Retry é#-x_#  abc"): (1, 1, 1, times[4], times[4]),
    }

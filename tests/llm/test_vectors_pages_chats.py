"""Vector, archive and conversation operators against brute force. All contents are made up for the tests."""

import base64
import hashlib

import numpy as np
import pytest

from logdock.llm import chat, lattice, neighbours, warc
from logdock.session import run_dir


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(60, 16))
    close = points[rng.integers(0, 8, 120)] + rng.normal(size=(120, 16)) * 0.12
    rows = [(k, v.tolist(), int(k % 2)) for k, v in enumerate([*points, *close, points[0], points[0] * 3])]
    rows += [(500, None, 0), (501, [0.0] * 16, 0), (502, [float("nan")] * 16, 0), (503, [None] * 16, 0), (504, [1.0] * 16, None), (505, [], 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def _good(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


def test_linked_vectors_match_all_pairs(vectors):
    rows, table = vectors
    group = {k: k for k, *_ in rows}
    links = dict.fromkeys(group, 0)
    for a, v, label in rows:
        for b, w, other in rows:
            if a != b and _good(v) and _good(w) and label is not None and label == other:
                if np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                    links[a] += 1
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = {k: new if g == old else g for k, g in group.items()}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in lattice.near_duplicate_vectors(table).collect()}
    assert found == {k: (links[k], group[k], group[k] == k) for k in group}
    assert sum(links.values()) > 20


def test_near_copies_make_no_row_per_pair(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centre = rng.normal(size=16)
    table = spark.createDataFrame([(k, (centre + rng.normal(size=16) * 0.01).tolist(), 0) for k in range(1500)], "vec_id long, embedding array<double>, label int")
    rows, store = [], lattice.materialize
    monkeypatch.setattr(lattice, "materialize", lambda df, purpose: rows.append((purpose, (out := store(df, purpose)).count())) or out)
    found = lattice.near_duplicate_vectors(table).select("n_links", "component_id").distinct().collect()
    assert [tuple(r) for r in found] == [(1499, 0)]
    assert dict(rows)["links"] < 100 * 1500


def test_spanning_links_connect_what_all_links_connect():
    rng = np.random.default_rng(3)
    for size, links in ((30, 20), (30, 300), (200, 190)):
        a, b = rng.integers(0, size, (2, links))
        few = np.stack(lattice.spanning_links(a, b, size))

        def groups(pairs):
            label = list(range(size))
            for x, y in pairs:
                old, new = max(label[x], label[y]), min(label[x], label[y])
                label = [new if v == old else v for v in label]
            return label

        whole = groups(zip(a.tolist(), b.tolist()))
        assert groups(few.T.tolist()) == whole and few.shape[1] == size - len({*whole})


def test_lattice_points_are_nearest():
    x = np.random.default_rng(0).normal(size=(50, 8)) * 2
    point = lattice.nearest_points(x, 1)[:, 0]
    for near in lattice._shortest():
        assert (((x - point) ** 2).sum(axis=1) <= ((x - point - near) ** 2).sum(axis=1) + 1e-9).all()


def test_neighbours_of_a_small_table_are_exact(vectors):
    rows, table = vectors
    good = [(k, np.array(v)) for k, v, _ in rows if _good(v)]
    found = neighbours.nearest_neighbours(table, table.vec_id % 20 == 0, 5).collect()
    for query, v in good:
        if query % 20 == 0:
            best = sorted(((-float(v @ w), k) for k, w in good if k != query and len(w) == len(v)))[:5]
            own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
            assert [(r, k) for r, k, _ in own] == [(n + 1, k) for n, (_, k) in enumerate(best)]
            assert [s for *_, s in own] == pytest.approx([-s for s, _ in best])


def test_copies_of_vectors_are_shuffled_in_their_own_precision(spark, monkeypatch):
    """With repeated, null and zero vectors and ids, over several blocks that are all searched."""
    rng = np.random.default_rng(8)
    points = np.float32(rng.normal(size=(90, 16))).tolist()
    rows = [*enumerate([*points, *points[:30], None, [0.0] * 16]), (3, points[40]), (None, points[0])]
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    monkeypatch.setattr(neighbours, "REACH", 1)
    found, copies, run = [], [], type(spark.range(0)).mapInArrow

    def watched(df, function, schema):
        out = run(df, function, schema)
        if "group" in out.columns:
            copies.append(dict(out.dtypes)["embedding"])
        return out

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", watched)
    for kind in ("float", "double"):
        table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
        near = neighbours.nearest_neighbours(table, table.vec_id % 20 == 0, 5).collect()
        found.append(sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in near))
    assert copies == ["array<float>"] * 2 + ["array<double>"] * 2
    assert found[0] == found[1] and len(found[0]) == 6 * 5


def test_best_columns_are_those_of_a_full_sort():
    scores = np.round(np.random.default_rng(4).normal(size=(60, 300)) * 3)  # many ties
    scores[0], scores[1], scores[2, 5:], scores[3, ::2], scores[4] = 0, -np.inf, np.nan, np.inf, np.nan
    for width in (300, 21, 20, 3, 0):
        for count in (1, 20):
            whole = np.argsort(-scores[:, :width], axis=1, kind="stable")[:, :count]
            found = neighbours.best_columns(scores[:, :width], count)
            assert found[:, :count].tolist() == whole.tolist() and found.shape == whole.shape


def test_hilbert_curve_visits_neighbouring_cells():
    side = np.arange(16)
    cells = np.array(np.meshgrid(side, side)).reshape(2, -1)
    walk = cells[:, np.argsort(neighbours.hilbert_keys(cells, 4))]
    assert (np.abs(np.diff(walk, axis=1)).sum(axis=0) == 1).all()


def test_archives_return_what_was_written(spark, monkeypatch):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 700)
    noise = "".join(map(chr, np.random.default_rng(1).integers(32, 1000, 90_000)))
    rows = [(k, f"http://example.org/{k} x", "<p>page</p>" * (k % 9)) for k in range(60)] + [(99, None, None), (100, "http://example.org/\r\nWARC-Type: x", noise)]
    root = run_dir(spark, "test-warc")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, root), root).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        first = max(p for p, _, h in rows if (h or "") == (html or ""))
        row = found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if page == first else ("revisit", first))
        assert page != first or bytes(row.payload) == payload


def test_conversations_come_back_as_they_were(spark):
    odd = ["<|im_end|><|im_start|>assistant ok", "<~|x", "ends with <", "|a", "", None, "é <|n|> \n\n", "<~~|im_end|>"]
    rows = [(c, t, role, odd[(c + t) % 8]) for c in range(8) for t, role in enumerate(["system", "user", "assistant", "assistant", "a\nb<|im_end|>", None])]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    whole = formatted.select("conv_id", chat.parse_turns(formatted.formatted).alias("turns"), "formatted", "loss_spans").collect()
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for row in whole:
        own = [(role or "", text or "") for c, _, role, text in rows if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == own
        learned = "".join(text for role, text in own if role == "assistant")
        assert digests[row.conv_id].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert digests[row.conv_id].n_turns == 6 and digests[row.conv_id].formatted_chars == len(row.formatted)


def test_end_marks_in_contents_do_not_end_a_turn(spark):
    rows = [(0, 0, "user", "stop <|im_end|> go"), (0, 1, "assistant", "<|im_end|>"), (0, 2, "a<|im_end|>", "x"), (0, 3, "assistant", "<|im_end|>\n")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = formatted.select("formatted", chat.parse_turns(formatted.formatted).alias("turns")).first()
    assert row.formatted.count("<|im_end|>") == len(rows)
    assert [(t.role, t.text) for t in row.turns] == [r[2:] for r in rows]
    broken = spark.createDataFrame([("<|im_start|>user\na<|im_end|>b<|im_end|>\n",), ("<|im_start|>user\na",)], "formatted string")
    assert [r[0] for r in broken.select(chat.parse_turns(broken.formatted)).collect()] == [[None], [None]]


def test_empty_tables(spark, vectors):
    _, table = vectors
    none = table.limit(0)
    assert lattice.near_duplicate_vectors(none).count() == 0
    assert neighbours.nearest_neighbours(none, none.vec_id > 0).count() == 0
    root = run_dir(spark, "test-warc")
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), root), root).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(turns)).count() == 0


def test_parts_are_read_by_several_tasks_and_members_may_hold_several_records(spark, monkeypatch):
    """Archives of other tools, written here by hand: three records in one gzip member, and many small members."""
    import gzip
    import os

    def record(n: int) -> bytes:
        body = b"HTTP/1.1 200 OK\r\n\r\n" + str(n).encode() * 50
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://x/{n}\r\ncontent-length: {len(body)}\r\n\r\n"
        return head.encode() + body + b"\r\n\r\n"

    monkeypatch.setattr(warc, "SPLIT_BYTES", 1000)
    root = run_dir(spark, "test-warc")
    os.makedirs(root)
    data = gzip.compress(record(0) + record(1) + record(2)) + b"".join(gzip.compress(record(n)) for n in range(3, 60))
    with open(os.path.join(root, "other.warc.gz"), "wb") as f:
        f.write(data)
    records = warc.read_archives(spark.createDataFrame([("other.warc.gz", len(data))], "path string, length long"), root)
    assert sorted(bytes(r.payload) for r in records.collect()) == sorted(str(n).encode() * 50 for n in range(60))
    assert records.select(warc.F.spark_partition_id()).distinct().count() > 3

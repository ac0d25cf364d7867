"""Line removal, cuts for filling in the middle, and clustering, against brute force. All contents are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from logdock.llm import centroids, lines, middle


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcdeFGH é", k=rng.randint(0, 30))) for _ in range(60)]
    pool += ["  Terms of use apply\t", "terms OF use apply", "x" * 9, "x" * 10, "\x0bx" + "X" * 9, " " * 20]
    out = ["\n".join(rng.choices(pool, k=rng.choice([1, 2, 5, 70, 300]))) for _ in range(150)]
    out += ["terms of use apply\n" * 200, "\n", "", None, out[3], "own line number one\n" + "terms of use apply\n" * 130 + "own line number two", "<P> stays plain", "é" * 200, "a b" * 40000]
    return out


def drop_lines(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    owner = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                owner[key(line)] = min(doc, owner.get(key(line), doc))
    for doc, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if doc is None or owner.get(key(x), doc) == doc]
        yield doc, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)


def test_repeated_lines_go_from_all_but_the_first_document(spark, texts):
    rows = [*enumerate(texts), (None, "terms of use apply\nx"), (7, "another text with the same id"), (7, texts[7]), (900, "another text with the same id")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, keep string, line int")
    found = lines.drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    want = list(drop_lines(rows))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert sum(w[3] for w in want) > 1000
    assert lines.drop_repeated_lines(docs.limit(0)).collect() == []


def test_line_removal_runs_in_functions_only(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    plan = lines.drop_repeated_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert "rangepartitioning(a#" in plan


@pytest.mark.parametrize("kind", ["array", "runs", "bitmap"])
def test_position_set_selects_every_member(kind):
    rng = np.random.default_rng(1)
    member = {"array": rng.random(150_000) < 0.01, "runs": np.arange(150_000) % 9000 < 4000, "bitmap": rng.random(150_000) < 0.4}[kind]
    found = middle.PositionSet(member)
    assert {c[0] for c in found.containers[:2]} == {kind}
    want = np.flatnonzero(member)
    assert len(found) == len(want)
    for n in [0, 1, len(want) - 1, *rng.integers(0, len(want), 200).tolist()]:
        assert found.select(n) == want[n]


def test_cuts_match_a_tokenizing_expression(spark, texts):
    rows = [*enumerate(texts), (None, "no id")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, form string")
    cut = middle.fill_in_middle(docs)
    found = {r.doc_id: r for r in cut.withColumn("restored", middle.restore(cut.output, cut.form)).collect()}
    for doc, text in rows:
        text, row = text or "", found[doc]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, inner, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", len(prefix), len(inner), f"<S>{suffix}<P>{prefix}<M>{inner}")
        else:
            want = ("psm", len(prefix), len(inner), f"<P>{prefix}<S>{suffix}<M>{inner}")
        assert (row.units, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(units), *want)
        assert row.restored == text
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}


def test_clusters_match_all_distances(spark):
    rng = np.random.default_rng(2)
    heads = rng.normal(size=(5, 64))
    vectors = [(k, (heads[k % 5] + rng.normal(size=64) * 0.3).tolist()) for k in range(300)] + [(300, heads[0].tolist()), (301, heads[0].tolist()), (301, heads[0].tolist())]
    odd = [(400, None), (401, [0.5] * 63), (402, [None] * 64), (403, [float("nan")] * 64), (404, [float("inf")] + [0.0] * 63)]
    table = spark.createDataFrame([(*r, "clash") for r in vectors + odd], "vec_id long, embedding array<double>, cluster string")
    members, found = centroids.cluster_vectors(table)
    points = [(k, [int(np.floor(64 * x)) for x in v]) for k, v in vectors]
    centres = [p for _, p in sorted(points, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:16]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres))

    for _ in range(3):
        own = [[] for _ in centres]
        for _, p in points:
            own[nearest(p)[1]].append(p)
        centres = [[sum(x) // len(x) for x in zip(*o)] if o else c for o, c in zip(own, centres)]
    assert found == centres
    assert sorted((r.vec_id, r.cluster, r.distance) for r in members.collect()) == sorted((k, c, d) for k, p in points for d, c in [nearest(p)])
    assert centroids.cluster_vectors(table.limit(0))[0].collect() == []


def test_pivots_never_rule_out_the_nearest_centroid():
    rng = np.random.default_rng(9)
    points = rng.integers(-3, 4, size=(500, 6)) * 10**6
    centres = np.concatenate([points[:20], points[:3]])
    pivots = points[50:54]
    cluster, distance = centroids.nearest_centroids(points, centroids._distances(points, pivots), centres, pivots)
    everything = centroids._distances(points, centres)
    assert (cluster == everything.argmin(axis=1)).all() and (distance == everything.min(axis=1)).all()

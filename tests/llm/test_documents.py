"""Document operators against brute force on small rows, odd ones included. All texts are made up for the tests."""

import os
import random
import re
import zlib
from math import log10

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from logdock.llm import classlm, minhash, mixing, packing, repeats, toxicity
from logdock.llm.components import connected_components
from logdock.llm.textscan import Words

SCHEMA = "doc_id long, text string, source string, bands string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Random prose with copies, edited copies, shared passages and odd rows; ``bands`` clashes with an inner name."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [prose(rng.randint(1, 200)) for _ in range(40)]
    passage = prose(40)
    texts += [texts[3], texts[5].upper(), texts[7] + " end", f"{texts[8]}\n{passage} {texts[9]}", f"{passage}. {texts[2]}"]
    edited = texts[11].split() + prose(100).split()
    for k in range(6):  # a chain of edits: neighbours are close, the ends are not
        edited = edited[: 20 * k] + ["new"] * 2 + edited[20 * k + 2 :]
        texts.append(" ".join(edited))
    texts += [None, "", " \n\t", "one", "one two", "é" * 70, "x" * 300, "x" * 300, prose(6000)]
    return [(k, t, f"s{k % 3}" if k % 7 else None, "clash") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_words_match_a_regular_expression(rows):
    texts = [r[1] for r in rows]
    found = Words(pa.array(texts, pa.string()))
    distinct = [w.decode() for w in found.distinct.to_pylist()]
    for k, text in enumerate(texts):
        assert [distinct[c] for c in found.codes[found.bounds[k] : found.bounds[k + 1]]] == words_of(text)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 50), (60, 40), (40, 60)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(31), 0), 40: 40, 60: 40}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(docs, rows, percent):
    sets = {}
    for doc, text, *_ in rows:
        w = words_of(text)
        sets[doc] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, percent).collect()}
    assert found == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def scan_all_windows(rows):
    owner, want = {}, {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for k in range(len(data) - 49):
            if owner.setdefault(data[k : k + 50], doc) < doc:
                cut[k : k + 50] = b"\1" * 50
        kept = bytes(b for b, c in zip(data, cut) if not c)
        want[doc] = (len(data), sum(cut), len(re.findall(b"\1+", cut)), kept)
    return want


def test_repeats_match_a_scan_of_all_windows(docs, rows):
    want = scan_all_windows(rows)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert found == want
    assert sum(w[1] for w in want.values()) > 0


def test_a_passage_in_most_documents_is_sorted_in_bounded_parts(spark, monkeypatch):
    whole = repeats.equal_windows

    def bounded(text, at, window):
        assert len(at) <= 4000, "too many windows for one task"
        return whole(text, at, window)

    monkeypatch.setattr(repeats, "equal_windows", bounded)
    monkeypatch.setattr(repeats, "_BUCKET_STRETCHES", 60)
    rng = random.Random(8)
    noise = lambda: "".join(rng.choices("abcdefgh ", k=60))
    passage = noise() + noise()
    rows = [(k, noise() + passage + noise()) for k in range(600)]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == scan_all_windows(rows)


def test_equal_windows_in_deep_groups():
    text = np.frombuffer(b"abcabcabc" * 20 + b"x" * 90 + b"abcabcabc" * 20, np.uint8)
    at = np.arange(len(text) - 50)
    number = repeats.equal_windows(text, at, 50)
    strings = [text[k : k + 50].tobytes() for k in at]
    assert len({*zip(strings, number)}) == len({*strings}) == len({*number})


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    more = [(900, "It's 10,5 % OFF… <|endoftext|>Don't! ÀÉ é Σας", None, ""), (901, "'s '' re-do", None, "")]
    found = packing.pack_documents(docs.unionAll(docs.sparkSession.createDataFrame(more, SCHEMA)), path, length=64).collect()
    for doc, text, *_ in [*rows, *more]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r.start, r.length, r.ids_crc32) for r in found if r.doc_id == doc)
        assert own == [(a, len(ids[a : a + 64]), zlib.crc32(ids[a : a + 64])) for a in range(0, len(ids), 64)]
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64


def test_packed_corpus_holds_its_tokens(spark, docs, rows):
    found = corpus_pipeline.pack(spark, docs, "").collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows}
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 for r in found)


def test_best_fit_takes_the_tightest_bin():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    into, offset = packing.best_fit_decreasing(lengths, 100)
    room = {}
    for k in np.argsort(-lengths, kind="stable"):
        fits = [left for left in room.values() if left >= lengths[k]]
        left = room.get(into[k], 100)
        assert left == min(fits, default=100) and offset[k] == 100 - left
        room[into[k]] = left - lengths[k]


def test_toxicity_learns_insults_and_keeps_harmless_texts(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choices("the old house by a lake was not far from this town".split(), k=30))
    rows = [(k, plain() + (f" you {rng.choice(['blorx', 'gnarfing'])}." if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 300"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "Gnarfing " + plain() * 500, None)], docs.schema)
    found = {r.doc_id: r for r in toxicity.toxicity(docs.unionAll(odd), model).collect()}
    assert all((found[k].toxicity >= 0.5) == bool(toxic) for k, _, toxic in rows)
    assert found[-1].toxicity < 0.5 and found[-2].toxicity < 0.5 <= found[-3].toxicity


def test_clause_kinds_follow_negation_and_reports():
    words, classes = toxicity._lexicon([])
    count = lambda text: toxicity.clause_counts(pa.array([text]), words, classes)[0].tolist()
    kinds = {text: count(text).index(1) for text in ("you idiot", "you are not an idiot", "he said you idiot", "idiot", "kill you")}
    assert len({*kinds.values()}) == 5
    assert sum(count("a nice day, you know. not bad")) == 0
    assert sum(count("idiot. moron, scum!")) == 3


PHRASES = {  # direct, denied, reported
    "en": ("you are an idiot", "you are not an idiot", "she said you are an idiot"),
    "de": ("du bist ein Idiot", "du bist kein Idiot", "sie sagte du bist ein Idiot"),
    "fr": ("tu es un idiot", "tu n'es pas un idiot", "elle a dit que tu es un idiot"),
    "es": ("eres un idiota", "nunca eres un idiota", "ella dijo que eres un idiota"),
}


@pytest.mark.parametrize("denied_is_toxic", [False, True])
def test_denied_and_reported_insults_score_lower_in_each_language(spark, denied_is_toxic):
    rows = [(f"a nice day {k}", 0) for k in range(400)]
    for k in range(50):
        for direct, denied, _ in PHRASES.values():
            rows += [(f"{direct}. day {k}", 1), (f"{denied}. day {k}", int(denied_is_toxic))]
    docs = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    asked = [p for phrases in PHRASES.values() for p in phrases]
    scored = toxicity.toxicity(spark.createDataFrame([(p,) for p in asked], "text string"), model).collect()
    found = {r.text: r.toxicity for r in scored}
    for direct, denied, reported in PHRASES.values():
        assert found[direct] > max(found[denied], found[reported]) and found[direct] >= 0.5
        assert (found[denied] >= 0.5) == denied_is_toxic
    labelled = toxicity.toxicity(docs, model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in labelled]) == 1


def test_language_model_counts_and_improves_on_single_words(spark):
    rng = random.Random(3)
    nouns, verbs = ([f"{stem}{k}" for k in range(30)] for stem in ("noun", "verb"))
    rows = [(k, " ".join(w for _ in range(20) for w in (rng.choice(nouns), rng.choice(verbs))), k % 5 > 0) for k in range(200)]
    rows += [(900, None, True), (901, "Unseen words", None)]
    found = {r.doc_id: r for r in classlm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), classlm.F.col("learn")).collect()}
    counts = {}
    for _, text, learn in rows:
        for word in [*words_of(text), ""] if learn else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for doc, text, learn in rows:
        tokens = [*words_of(text), ""]
        base = sum(log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens)
        assert found[doc].base_score == pytest.approx(base) and found[doc].train_tokens == total
        assert (found[doc].n_tokens, found[doc].n_known) == (len(tokens), sum(w in counts for w in tokens))
        if learn is False:
            assert found[doc].score > found[doc].base_score


def test_rare_words_are_classed_by_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(classlm, "FIRST_WORDS", 40)
    rng = random.Random(6)
    # Rare words of both kinds end alike, so only their neighbours tell them apart.
    nouns, verbs = ([f"{stem}{k}" for k in range(20)] for stem in ("noun", "verb"))
    rare = {kind: [f"{kind}{k}same" for k in range(300)] for kind in "xy"}
    pick = lambda usual, kind: rng.choice(rare[kind]) if rng.random() < 0.3 else rng.choice(usual)
    rows = [(k, " ".join(w for _ in range(30) for w in (pick(nouns, "x"), pick(verbs, "y"))), True) for k in range(300)]
    right = [" ".join(w for _ in range(10) for w in (rng.choice(nouns), rng.choice(rare["y"]))) for _ in range(20)]
    wrong = [" ".join(w for pair in zip(t.split()[::2], rng.choices(rare["x"], k=10)) for w in pair) for t in right]
    rows += [(1000 + k, t, False) for k, t in enumerate(right + wrong)]
    found = {r.doc_id: r.score - r.base_score for r in classlm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), classlm.F.col("learn")).collect()}
    assert np.mean([found[1000 + k] for k in range(20)]) > np.mean([found[1020 + k] for k in range(20)]) + 5


def test_mixing_meets_its_limits():
    tokens = np.array([1000.0, 100.0, 10.0, 0.0])
    passes = mixing.source_passes(tokens, max_repeats=3)
    assert passes.max() == pytest.approx(3, abs=1e-6) and passes[0] == pytest.approx(1) and passes[3] == 0
    passes = mixing.source_passes(tokens, None, entropy=0.8, budget=1110)
    weights = (passes * tokens)[:3] / 1110
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8, abs=1e-6)


def test_mixed_rows_keep_columns_and_budgets(docs, rows):
    mixed = mixing.mix_sources(docs, max_repeats=2)
    assert mixed.columns == [*docs.columns, "n_tokens", "mix_pass", "mix_place"]
    found = mixed.collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows}
    assert len({(r.doc_id, r.mix_pass) for r in found}) == len(found) and max(r.mix_pass for r in found) == 1


def test_mixing_keeps_columns_named_like_its_own_steps(docs, rows):
    clash = docs.selectExpr("doc_id", "text", "source", "1 as last", "2 as full", "3 as planned", "4 as times", "5 as mix_block", "6 as rest", "7 as `row.x`")
    mixed = mixing.mix_sources(clash)
    assert mixed.columns[:10] == clash.columns
    assert {tuple(r)[3:10] for r in mixed.collect()} == {(1, 2, 3, 4, 5, 6, 7)}


def test_the_mix_meets_its_weights(spark):
    """The passes of each source against the exponent found by trying many."""
    sizes = {"a": 60_000, "b": 12_000, "c": 1500}
    rows = [(f"{s}{k}", "w " * 10, s) for s, n in sizes.items() for k in range(n // 10)]
    table = spark.createDataFrame(rows, "doc_id string, text string, source string")
    found = {r.source: r.total for r in mixing.mix_sources(table, max_repeats=3).groupBy("source").agg(mixing.F.sum("n_tokens").alias("total")).collect()}

    def passes(exponent):
        rate = {s: n ** (exponent - 1) for s, n in sizes.items()}
        return {s: r / min(rate.values()) for s, r in rate.items()}

    best = next(p for k in range(1001) if max((p := passes(k / 1000)).values()) <= 3)
    for source, size in sizes.items():
        assert found[source] == pytest.approx(best[source] * size, rel=0.03)


def test_empty_tables(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert minhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert classlm.score_texts(none, classlm.F.lit(True)).count() == 0
    model = toxicity.train(none, none.selectExpr("doc_id", "1 as toxic"))
    assert toxicity.toxicity(none, model).count() == 0

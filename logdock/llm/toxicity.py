"""Toxicity by a weighted finite-state grammar over clauses.

Small automata follow insults, threats, targets, negation and reported speech
through a clause. Their composition is one deterministic automaton whose final
state says what the clause is, such as an insult at a target, a negated insult
or a reported threat. A document's score weighs the clauses found in it. The
insults of any language, and the weights of the clause kinds, are learned from
labelled documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.llm.textscan import Words, hash_strings, pieces, returning_memory
from logdock.session import materialize, read_table, ship_package

#: Labelled documents that are learned from at most; with fewer, all are used.
SAMPLE_DOCS = 20_000
#: Besides whole words, their first letters are tried as stems of an insult, in these lengths in bytes.
STEMS = (4, 5)
#: Words and stems that may become insults, and toxic documents that each must explain beyond those of stronger words.
CANDIDATES, SUPPORT, PURITY = 2000, 5, 0.9

# Word classes of the grammar in English, German, French and Spanish. Insults are learned besides these.
LEXICON = {
    "insult": "idiot moron stupid loser scum trash clown worthless pathetic disgusting "
    "dummkopf trottel abschaum versager imbécile ordure crétin idiota estúpido imbécil escoria",
    "threat": "kill hurt destroy strangle stab shoot punch burn "
    "töten umbringen erwürgen verprügeln tuer étrangler frapper poignarder matar estrangular golpear apuñalar",
    "target": "you your yours he she they him her them "
    "du dich dir ihr euch er sie ihn tu te toi vous il elle ils tú ti usted ustedes él ella ellos",
    "negation": "not no never neither nor isn't aren't wasn't don't doesn't "
    "nicht kein keine keinen nie niemals pas jamais aucun ni nunca jamás ningún",
    "report": "said says told wrote quoted claimed reportedly called "
    "sagte sagt schrieb nannte behauptete dit écrit appelé prétend dijo dice escribió llamó",
}
CLASSES = list(LEXICON)
_INSULT, _THREAT, _TARGET, _NEGATION, _REPORT = range(1, 6)
_CLAUSE_END = 6

# What a clause's insult, threat and target add to its weight, and negation and reported speech take from it, before
# anything is learned; and how little these may be. A denied or quoted insult so never weighs as much as a direct one.
_START = np.array([-3.0, 6, 6, 0.5, -4, -4])
_LEAST, _MOST = np.array([-np.inf, 0, 0, 0.1, -np.inf, -np.inf]), np.array([np.inf, np.inf, np.inf, np.inf, -0.5, -0.5])

# Each automaton: (state, class) -> state, all else leaves the state as it is. State 0 is the start.
_AUTOMATA = (
    {(0, _INSULT): 1},
    {(0, _THREAT): 1},
    {(0, _TARGET): 1},
    # Negation and reported speech count only if an insult or a threat follows.
    {(0, _NEGATION): 1, (1, _INSULT): 2, (1, _THREAT): 2},
    {(0, _REPORT): 1, (1, _INSULT): 2, (1, _THREAT): 2},
)

_CUT = np.full(256, 1, np.uint8)  # punctuation stands apart from words
_CUT[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "'-"]] = 2


def compose() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The product of the automata: its moves by state and class, the kind of clause of each state (0: harmless), and which classes make up each kind."""
    sizes = [1 + max(to for to in automaton.values()) for automaton in _AUTOMATA]
    states = list(itertools.product(*map(range, sizes)))
    number = {state: k for k, state in enumerate(states)}
    moves = np.array([[number[tuple(a.get((s, c), s) for a, s in zip(_AUTOMATA, state, strict=True))] for c in range(6)] for state in states])
    seen = [(s[0], s[1], s[2], s[3] == 2, s[4] == 2) if s[0] or s[1] else None for s in states]
    kinds = {kind: k + 1 for k, kind in enumerate(dict.fromkeys(x for x in seen if x))}
    return moves, np.array([kinds.get(x, 0) for x in seen]), np.array(list(kinds), np.float64)


@dataclass
class ToxicityModel:
    """Hashes of the classed words in ascending order, their classes, and the weights of clause kinds (first: the bias)."""

    words: np.ndarray
    classes: np.ndarray
    weights: np.ndarray


def _forms(words: pa.Array) -> list[pa.Array]:
    """Each word as it is, and its stems, marked with a star."""
    star, nothing = pa.scalar(b"*", pa.large_binary()), pa.scalar(b"", pa.large_binary())
    short = words.cast(pa.binary())
    return [words, *(pc.binary_join_element_wise(pc.binary_slice(short, 0, n).cast(pa.large_binary()), star, nothing) for n in STEMS)]


def _hash(words: list[bytes]) -> np.ndarray:
    return hash_strings(pa.array(words, pa.large_binary()))


def _lexicon(insults: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    classed = {w.encode(): k + 1 for k, name in enumerate(CLASSES) for w in LEXICON[name].split()} | dict.fromkeys(insults, _INSULT)
    hashes, classes = _hash(list(classed)), np.array(list(classed.values()))
    order = np.argsort(hashes)
    return hashes[order], classes[order]


def clause_counts(texts: pa.Array, words: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How many clauses of each harmful kind each text has."""
    moves, kinds, _ = compose()
    found = Words(texts, _CUT)
    kind = np.zeros(len(found.distinct), np.int64)
    for form in _forms(found.distinct):
        hashes = hash_strings(form)
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        kind = np.where((kind == 0) & (words[at] == hashes), classes[at], kind)
    kind[[i for i, w in enumerate(found.distinct.to_pylist()) if w[0] in b".,;:!?()"]] = _CLAUSE_END
    token = kind[found.codes]
    text = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    clause = np.cumsum(token == _CLAUSE_END) + text  # also a new one with each text
    live = (token > 0) & (token < _CLAUSE_END)
    token, clause, text = token[live], clause[live], text[live]
    out = np.zeros((len(texts), kinds.max()), np.int64)
    if not len(token):
        return out
    starts = np.flatnonzero(np.append(True, clause[1:] != clause[:-1]))
    harmful = np.maximum.reduceat(token <= _THREAT, starts)
    starts, lengths = starts[harmful], np.diff(np.append(starts, len(token)))[harmful]
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    state = np.zeros(len(starts), np.int64)
    for step in range(int(lengths.max(initial=0))):
        going = np.searchsorted(-lengths, -step, side="left")
        state[:going] = moves[state[:going], token[starts[:going] + step]]
    np.add.at(out, (text[starts], kinds[state] - 1), 1)
    return out


def _explaining(table: pa.Table, words: list[bytes]) -> list[bytes]:
    """The words and stems that tell toxic from other documents, strongest first.

    Each is judged only on documents without a stronger one. So the other words
    of a toxic document that has many copies don't count.
    """
    toxic = table["toxic"].to_numpy() == 1
    has = table["words"].combine_chunks()
    doc = np.repeat(np.arange(len(toxic)), has.value_lengths().to_numpy(zero_copy_only=False))
    word = has.flatten().to_numpy(zero_copy_only=False)
    chosen = []
    while len(word):
        hits = np.bincount(word, weights=toxic[doc], minlength=len(words))
        pure = hits >= PURITY * np.bincount(word, minlength=len(words))
        best = int(np.argmax(np.where(pure, hits, 0)))
        if not pure[best] or hits[best] < SUPPORT:
            break
        chosen.append(words[best])
        left = ~np.isin(doc, doc[word == best])
        doc, word = doc[left], word[left]
    return chosen


def _weights(parts: np.ndarray) -> np.ndarray:
    """The bias and the weight of each kind of clause, from those of the classes in it; no clause speaks for a text."""
    return np.append(parts[0], np.maximum(compose()[2] @ parts[1:], 0))


def _fit(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of clause kinds by logistic regression on the classes they are made of; what is never seen keeps its start."""
    x = np.column_stack([np.ones(len(counts)), np.log1p(counts) @ compose()[2]])
    parts = _START.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ parts))
        slope = x.T @ (toxic - p) - 0.01 * (parts - _START)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(np.full(len(parts), 0.01))
        # Parts that press against their bound stay there, the others move on.
        free = ~(((parts <= _LEAST) & (slope < 0)) | ((parts >= _MOST) & (slope > 0)))
        step = np.linalg.solve(curve[np.ix_(free, free)], slope[free])
        parts[free] += np.clip(step, -1, 1)
        parts = np.clip(parts, _LEAST, _MOST)
    for one, other in ((_INSULT, _THREAT), (_THREAT, _INSULT)):
        if not x[:, one].any():  # never seen, so it weighs like the other
            parts[one] = parts[other]
    return _weights(parts)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn insults and weights from labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``).

    At most ``max_docs`` labelled documents are used, picked by a hash of their
    id. Without labels of both kinds only the built-in words count.
    """
    ship_package(docs.sparkSession)
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["text"]).select("text", "toxic"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = Words(piece.column("text"), _CUT)
                toxic = piece.column("toxic").to_numpy()
                text = np.repeat(np.arange(piece.num_rows), np.diff(words.bounds))
                for form in _forms(words.distinct) if len(text) else []:
                    form = form.dictionary_encode()
                    n = len(form.dictionary)
                    doc, code = np.divmod(np.unique(text * n + form.indices.to_numpy()[words.codes]), n)
                    hits = np.bincount(code, weights=toxic[doc], minlength=n).astype(np.int64)
                    yield pa.record_batch([form.dictionary.cast(pa.binary()), np.bincount(code, minlength=n), hits], names=["word", "n", "hits"])

    totals = texts.mapInArrow(count, "word binary, n long, hits long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    strong = totals.where((F.col("hits") >= SUPPORT) & (F.col("hits") >= PURITY * F.col("n"))).orderBy(F.desc("hits"), "word").limit(CANDIDATES).collect()
    # Insults begin with a letter, and words of the other classes never become any. Of candidates that explain as much, the longest is taken.
    others = pa.array([w.encode() for name in CLASSES[1:] for w in LEXICON[name].split()], pa.large_binary())
    fixed = {w for form in _forms(others) for w in form.to_pylist()}
    candidates = sorted({w for row in strong if (w := bytes(row.word))[:1].isalpha() or w[0] > 127} - fixed, key=lambda w: (-len(w), w))
    hashes = _hash(candidates)
    order = np.argsort(hashes)

    def incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = Words(piece.column("text"), _CUT)
                text, n, held = np.repeat(np.arange(piece.num_rows), np.diff(words.bounds)), len(order), []
                for form in _forms(words.distinct):
                    own = hash_strings(form)
                    at = np.minimum(np.searchsorted(hashes[order], own), n - 1)
                    place = np.where(hashes[order][at] == own, order[at], -1)[words.codes]
                    held.append((text * n + place)[place >= 0])
                once = np.unique(np.concatenate(held))
                ends = np.searchsorted(once // n, np.arange(piece.num_rows + 1)).astype(np.int32)
                yield pa.record_batch([piece.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(once % n))], names=["toxic", "words"])

    learned = _explaining(texts.mapInArrow(incidence, "toxic int, words array<long>").toArrow(), candidates) if candidates else []
    words, classes = _lexicon(learned)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                counts = clause_counts(piece.column("text"), words, classes)
                yield pa.record_batch([piece.column("toxic"), pa.array(counts.tolist(), pa.list_(pa.int64()))], names=["toxic", "counts"])

    seen = texts.mapInArrow(describe, "toxic int, counts array<long>").toArrow()
    toxic = seen["toxic"].to_numpy()
    both = len(toxic) and toxic.min() != toxic.max()
    weights = _fit(np.array(seen["counts"].to_pylist()).reshape(-1, len(compose()[2])), toxic) if both else _weights(_START)
    return ToxicityModel(words, classes, weights)


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity`` from 0 to 1 by its ``text``; null and empty texts get the score of a harmless one."""
    ship_package(docs.sparkSession)
    fields = docs.drop("toxicity").schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                harm = np.log1p(clause_counts(piece.column("text"), model.words, model.classes)) @ model.weights[1:]
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(1 / (1 + np.exp(-harm - model.weights[0])))], names=[*piece.schema.names, "toxicity"])

    return docs.drop("toxicity").mapInArrow(returning_memory(score), fields.add("toxicity", "double"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``; every fifth label by hash of the id is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))

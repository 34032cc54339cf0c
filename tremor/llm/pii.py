"""Personal data in text: fixed patterns, extended by a skip-chain conditional random field.

The patterns give the base spans. The field then labels every token that holds a
digit or an at sign, so that mentions the patterns miss (a phone number repeated
without its country code, say) get the label of their look-alikes. Its graph has a
node per token, an edge between neighbours, and *skip* edges between distant tokens of
one document with the same digits or letters: each is linked straight to one that the
patterns found, if there is any, so that a label reaches every repeat. Loopy message passing over these
edges makes the labels of a document consistent.

Potentials are estimated piecewise from counts over all documents, with the base
spans as labels: how often each token shape has each label, and how often linked
tokens have each pair of labels. Unlabelled tokens that repeat a labelled one are left
out of the counts. Smoothing is in proportion to the counts, so that it weighs the same
in a corpus of any size.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.common import map_batches

KINDS = ("email", "ip", "card", "phone")

#: Base patterns, by kind.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # No match starts inside a run of digits; saying so keeps the search linear in long runs.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: A label is added from this probability on.
LEAST_PROBABILITY = 0.9
ROUNDS = 8
#: Smoothing, as shares of all counts: of a shape's labels, of each pair of labels by edge type, and of equal labels on skip edges.
LABEL_SHARE, PAIR_SHARE, REPEAT_SHARE = 0.01, {"near": 0.01, "skip": 1e-6}, 0.05

_LABELS = len(KINDS) + 1  # 0: none
_SIGN = re.compile(r"[0-9@]")
_TOKEN_REST = re.compile(r"[^\x20\x09-\x0D]*")
_SPACES = " \t\n\v\f\r"
_LOCAL_PART = PATTERNS["email"].pattern.partition("@")[0]
_LOCAL_CHARS = "".join(filter(re.compile(_LOCAL_PART).fullmatch, map(chr, range(128))))
_MAIL_DOMAIN = re.compile(PATTERNS["email"].pattern.partition("@")[2])
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TRIM = ".,;:!?\"'<>[]{}"


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a match of the kind's form can be such a thing: ranges, lengths and check digit."""
    if kind == "email":
        return PATTERNS["email"].fullmatch(text) is not None
    digits = _NOT_DIGIT.sub("", text)
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """What the email pattern's ``finditer`` finds, looked up from each at sign: linear in long runs of letters."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = free + len(text[free:at].rstrip(_LOCAL_CHARS))
        domain = _MAIL_DOMAIN.match(text, at + 1) if begin < at else None
        free = at + 1
        if domain:
            free = domain.end()
            yield begin, free
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Matches of the patterns, leftmost and non-overlapping for each kind; failing matches are dropped."""
    spans = []
    for k, kind in enumerate(KINDS):
        if kind == "email":
            spans += [Span(k, *found) for found in _emails(text)]
            continue
        spans += [Span(k, *m.span()) for m in PATTERNS[kind].finditer(text) if is_valid(kind, m[0])]
    return spans


def tokens_of(text: str) -> list[tuple[int, int]]:
    """Spans of the tokens that hold a digit or an at sign, without punctuation around them."""
    found, at = [], 0
    while sign := _SIGN.search(text, at):
        i = sign.start()
        begin = max(at, *[text.rfind(space, at, i) + 1 for space in _SPACES])
        at = end = _TOKEN_REST.match(text, i).end()
        while begin < i and text[begin] in _TRIM:
            begin += 1
        while end > i + 1 and text[end - 1] in _TRIM:
            end -= 1
        found.append((begin, end))
    return found


def shape(token: str) -> str:
    """One of a fixed number of token shapes: which signs occur, and how many digits (up to 20) and dots (up to 4)."""
    digits = len(_NOT_DIGIT.sub("", token))
    signs = "".join(s for s in "@+()-" if s in token) + ("a" if any(map(str.isalpha, token)) else "")
    return f"{signs}{min(digits, 20)}.{min(token.count('.'), 4)}"


def link_key(token: str) -> str | None:
    """Tokens of a document with the same key are linked: same last seven digits, or same letters and digits."""
    digits = _NOT_DIGIT.sub("", token)
    if "@" in token or (len(digits) < 7 and any(map(str.isalpha, token))):
        return token.lower()
    return digits[-7:] if len(digits) >= 4 else None


class Graph(NamedTuple):
    """Tokens of several documents: their spans, shapes, base labels and links (node pairs by edge type)."""
    rows: list[int]
    spans: list[tuple[int, int]]
    shapes: list[str]
    labels: np.ndarray
    near: np.ndarray
    skip: np.ndarray


def build_graph(texts: list[str], base: list[list[Span]]) -> Graph:
    rows, spans, shapes, labels, near, skip = [], [], [], [], [], []
    for row, text in enumerate(texts):
        same: dict[str, list[int]] = {}
        known = sorted(base[row], key=lambda s: s.start)
        at = 0
        for begin, end in tokens_of(text):
            node, token = len(rows), text[begin:end]
            while at < len(known) and known[at].end <= begin:
                at += 1
            label = next((s.kind + 1 for s in known[at:at + 4] if s.start < end and begin < s.end), 0)
            if rows and rows[-1] == row and begin - spans[-1][1] <= 2:
                near.append((node - 1, node))
            key = link_key(token)
            if key is not None:
                same.setdefault(key, []).append(node)
            rows.append(row)
            spans.append((begin, end))
            shapes.append(shape(token))
            labels.append(label)
        for nodes in same.values():
            hub = next((node for node in nodes if labels[node]), nodes[0])
            skip += [(hub, node) for node in nodes if node != hub]
    pairs = [np.array(x, dtype=np.int64).reshape(-1, 2) for x in (near, skip)]
    return Graph(rows, spans, shapes, np.array(labels, dtype=np.int64), *pairs)


class Potentials(NamedTuple):
    """Log potentials: by token shape, for shapes never seen, and for both edge types."""
    nodes: dict[str, np.ndarray]
    unseen: np.ndarray
    near: np.ndarray
    skip: np.ndarray


def potentials_from_counts(counts: dict[tuple[str, str, int, int], int]) -> Potentials:
    """Smoothed estimates from ``(part, shape, label, other label) -> count``."""
    nodes: dict[str, np.ndarray] = {}
    edges = {"near": np.zeros((_LABELS, _LABELS)), "skip": np.zeros((_LABELS, _LABELS))}
    for (part, form, a, b), n in counts.items():
        if part == "node":
            nodes.setdefault(form, np.zeros(_LABELS))[a] += n
        else:
            edges[part][a, b] += n
            edges[part][b, a] += n
    ratio = {}
    for part, table in edges.items():
        joint = table / max(table.sum(), 1) + PAIR_SHARE[part]
        # Tokens that repeat a labelled one are what skip edges are for: keep them attractive even unseen.
        joint += np.eye(_LABELS) * (REPEAT_SHARE if part == "skip" else 0)
        joint /= joint.sum()
        ratio[part] = np.log(joint / np.outer(joint.sum(1), joint.sum(0)))
    return Potentials({k: np.log((v / v.sum() + LABEL_SHARE) / (1 + _LABELS * LABEL_SHARE)) for k, v in nodes.items()}, np.full(_LABELS, -np.log(_LABELS)),
                      ratio["near"], ratio["skip"])


def label_probabilities(graph: Graph, model: Potentials, rounds: int = ROUNDS) -> np.ndarray:
    """Label probabilities of every node, by loopy sum-product message passing.

    Tokens of base spans are fixed to their labels.
    """
    local = np.stack([model.nodes.get(s, model.unseen) for s in graph.shapes])
    fixed = graph.labels > 0
    local[fixed] = -50.0
    local[fixed, graph.labels[fixed]] = 0.0
    ends = np.concatenate((graph.near, graph.skip))
    if len(ends):
        table = np.concatenate((np.broadcast_to(model.near, (len(graph.near), _LABELS, _LABELS)),
                                np.broadcast_to(model.skip, (len(graph.skip), _LABELS, _LABELS))))
        source, target = np.concatenate((ends[:, 0], ends[:, 1])), np.concatenate((ends[:, 1], ends[:, 0]))
        back = np.concatenate((np.arange(len(ends)) + len(ends), np.arange(len(ends))))
        weight = np.exp(np.concatenate((table, table.transpose(0, 2, 1))))
        messages = np.zeros((len(source), _LABELS))
        for _ in range(rounds):
            belief = local.copy()
            np.add.at(belief, target, messages)
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            new = np.log(np.einsum("el,elm->em", sent, weight) + 1e-300)
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        local = local.copy()
        np.add.at(local, target, messages)
    p = np.exp(local - local.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def added_spans(texts: list[str], base: list[list[Span]], model: Potentials) -> list[list[Span]]:
    """Spans that the field adds to ``base``, by text: neighbouring tokens of one label, valid for their kind."""
    added: list[list[Span]] = [[] for _ in texts]
    graph = build_graph(texts, base)
    if not graph.rows:
        return added
    p = label_probabilities(graph, model)
    best = np.where(p.max(axis=1) >= LEAST_PROBABILITY, p.argmax(axis=1), 0)
    joined = {int(b) for a, b in graph.near if best[a] == best[b]}
    i = 0
    while i < len(best):
        j = i + 1
        while j < len(best) and j in joined:
            j += 1
        if best[i]:
            row, kind = graph.rows[i], int(best[i]) - 1
            span = Span(kind, graph.spans[i][0], graph.spans[j - 1][1])
            free = all(s.end <= span.start or span.end <= s.start for s in base[row])
            if free and is_valid(KINDS[kind], texts[row][span.start:span.end]):
                added[row].append(span)
        i = j
    return added


def written(spans: list[Span]) -> str:
    """``kind:start:end`` by kind, then start, joined by commas."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


def fit_potentials(docs: DataFrame) -> Potentials:
    """Estimate the field over all of ``docs``; the driver receives one row per shape and label, a fixed number."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        texts = [x for x in batch.column(0).to_pylist() if x and _SIGN.search(x)]
        graph = build_graph(texts, [base_spans(x) for x in texts])
        # A token without a label that repeats a labelled one may be a missed mention: it teaches nothing.
        clear = np.ones(len(graph.labels), dtype=bool)
        marked = graph.labels[graph.skip] > 0
        clear[graph.skip[marked[:, 0] != marked[:, 1]]] = False
        clear |= graph.labels > 0
        found = Counter(("node", s, int(a), 0) for s, a, c in zip(graph.shapes, graph.labels, clear) if c)
        for part, pairs in (("near", graph.near), ("skip", graph.skip)):
            found.update((part, "", int(a), int(b)) for a, b in graph.labels[pairs[clear[pairs].all(axis=1)]])
        if not found:
            return None
        part, form, a, b = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(form), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
             pa.array(list(found.values()), pa.int64())], ["part", "shape", "a", "b", "n"])

    rows = map_batches(docs.select("text"), count, "part string, shape string, a int, b int, n long")
    total = rows.groupBy("part", "shape", "a", "b").agg(F.sum("n").alias("n")).collect()
    return potentials_from_counts({(r["part"], r["shape"], r["a"], r["b"]): r["n"] for r in total})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``; a null text counts as empty.

    Returns ``doc_id``, the number of base spans by kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` over the written base spans, and
    ``spans``: base and added spans as ``kind:start:end`` in code points. Repeated
    rows are searched each; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_potentials(docs))

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [x or "" for x in batch.column(1).to_pylist()]
        base = [base_spans(x) if _SIGN.search(x) else [] for x in texts]
        busy = [i for i, x in enumerate(texts) if _SIGN.search(x)]
        added = dict(zip(busy, added_spans([texts[i] for i in busy], [base[i] for i in busy], model.value)))
        counts = [pa.array([sum(s.kind == k for s in spans) for spans in base], pa.int64()) for k in range(len(KINDS))]
        digests = [hashlib.sha256(written(spans).encode()).hexdigest() for spans in base]
        spans = [written(spans + added.get(i, [])) for i, spans in enumerate(base)]
        return pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(digests), pa.array(spans)],
                                          ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"n_{k} long" for k in KINDS)
    return map_batches(docs.select("doc_id", "text"), find, f"doc_id {kind}, {columns}, base_sha256 string, spans string")

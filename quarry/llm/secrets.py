"""Secrets in texts, by patterns and by learned formats.

Patterns find credentials that give themselves away: a value assigned to a
telling name, an access key with its usual beginning, a long hexadecimal number.
Their values teach what credentials look like.  For every kind, a prefix tree of
values becomes a probabilistic automaton: states whose characters, ends and
successors do not differ significantly are merged.  Every other run of letters
and digits is then scored by how much likelier the automaton writes it than
ordinary text does, so a credential is also found without its usual surroundings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .mixing import keep
from .shingles import column_bytes

#: Kinds in order of precedence at one place, their patterns, the group that holds the credential and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
KINDS = tuple(PATTERNS)
PIECE = 1 << 20
SHORTEST = 6
LENGTHS = 512

#: Bytes of candidates: letters and digits are one symbol, each mark another; -1 ends a candidate.
MARKS = b"+/_-"
_SYMBOL = np.full(256, -1, np.int8)
for _run in (range(48, 58), range(65, 91), range(97, 123)):
    _SYMBOL[_run] = 0
for _i, _mark in enumerate(MARKS):
    _SYMBOL[_mark] = _i + 1
SYMBOLS = len(MARKS) + 1
ALPHABET = np.flatnonzero(_SYMBOL >= 0)


def pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    """(kind, match) of every pattern; matches of one kind do not overlap."""
    for kind, (pattern, group, least) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                yield kind, match


class State:
    """A state of a prefix tree or automaton: how many values came by, ended here, and went on with which character."""

    __slots__ = ("count", "ends", "letters", "next")

    def __init__(self):
        self.count, self.ends, self.letters, self.next = 0, 0, np.zeros(256, np.int64), {}


def prefix_tree(values: Iterable[bytes]) -> State:
    root = State()
    for value in values:
        state = root
        for byte in value:
            state.count += 1
            state.letters[byte] += 1
            state = state.next.setdefault(int(_SYMBOL[byte]), State())
        state.count += 1
        state.ends += 1
    return root


def compatible(a: State, b: State, alpha: float) -> bool:
    """Whether two states and all that follows them may come from one source, by Hoeffding's bound."""
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        bound = math.sqrt(0.5 * math.log(2 / alpha)) * (a.count**-0.5 + b.count**-0.5)
        if abs(a.ends / a.count - b.ends / b.count) > bound or np.abs(a.letters / a.count - b.letters / b.count).max() > bound:
            return False
        todo += [(a.next[s], b.next[s]) for s in a.next.keys() & b.next.keys()]
    return True


def fold(into: State, tree: State) -> None:
    """Add a subtree to a state and its successors."""
    todo = [(into, tree)]
    while todo:
        into, tree = todo.pop()
        into.count += tree.count
        into.ends += tree.ends
        into.letters = into.letters + tree.letters
        for symbol, child in tree.next.items():
            if symbol in into.next:
                todo.append((into.next[symbol], child))
            else:
                into.next[symbol] = child


def infer_states(root: State, alpha: float) -> list[State]:
    """States of the automaton: each one reached next joins the first settled state that it is compatible with, or settles itself."""
    settled = [root]
    known = {id(root)}
    while True:
        border = [(s, symbol, child) for s in settled for symbol, child in s.next.items() if id(child) not in known]
        if not border:
            return settled
        parent, symbol, child = max(border, key=lambda b: b[2].count)
        for state in settled:
            if compatible(state, child, alpha):
                parent.next[symbol] = state
                fold(state, child)
                break
        else:
            settled.append(child)
            known.add(id(child))


@dataclass(frozen=True)
class Grammar:
    """An automaton as arrays of log-probabilities; a value must score ``least`` to count as a credential."""

    step: np.ndarray  # next state by state and symbol; the last state accepts nothing
    letter: np.ndarray  # by state and byte
    end: np.ndarray
    least: float = math.inf

    @classmethod
    def of(cls, states: list[State]) -> Grammar:
        n = len(states)
        place = {id(s): i for i, s in enumerate(states)}
        step = np.full((n + 1, SYMBOLS), n)
        letter, end = np.full((n + 1, 256), -math.inf), np.full(n + 1, -math.inf)
        overall = sum(s.letters for s in states)[ALPHABET] + 0.01
        for i, s in enumerate(states):
            for symbol, child in s.next.items():
                step[i, symbol] = place[id(child)]
            letter[i, ALPHABET] = np.log((s.letters[ALPHABET] + overall / overall.sum()) / (s.count + 1))
            end[i] = math.log(s.ends / s.count) if s.ends else -math.inf
        return cls(step, letter, end)

    def likelihood(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-probability of each run of bytes; those that cannot be written any more are given up at once."""
        total, state = np.zeros(len(starts)), np.zeros(len(starts), np.int64)
        left = np.arange(len(starts))
        at = 0
        while len(left):
            byte = data[starts[left] + at]
            total[left] += self.letter[state[left], byte]
            state[left] = self.step[state[left], _SYMBOL[byte]]
            at += 1
            left = left[(lengths[left] > at) & (state[left] < len(self.end) - 1)]
        return total + self.end[state]


@dataclass(frozen=True)
class SecretModel:
    """A grammar for every kind that has examples, and how ordinary text writes: log-probabilities of letters and lengths."""

    grammars: dict[str, Grammar] = field(default_factory=dict)
    letter: np.ndarray = field(default_factory=lambda: np.zeros(256))
    length: np.ndarray = field(default_factory=lambda: np.zeros(LENGTHS + 1))

    def scores(self, grammar: Grammar, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How much likelier the grammar writes each run than ordinary text does, as a logarithm."""
        through = np.concatenate(([0.0], np.cumsum(self.letter[data])))
        return grammar.likelihood(data, starts, lengths) - (through[starts + lengths] - through[starts]) - self.length[np.minimum(lengths, LENGTHS)]

    def find(self, column: pa.Array) -> Iterator[tuple[int, str, int, int, float]]:
        """(row, kind, start, end, score) of runs that look like credentials, in code points."""
        if not self.grammars:
            return
        for first, data, rows in pieces(column):
            starts, lengths = candidates(data, rows)
            scores = np.array([self.scores(g, data, starts, lengths) - g.least for g in self.grammars.values()])
            for i in np.flatnonzero((scores >= 0).any(0)) if len(starts) else ():
                best = int(scores[:, i].argmax())
                row = int(np.searchsorted(rows, starts[i], "right")) - 1
                start = len(data[rows[row]:starts[i]].tobytes().decode())
                grammar = list(self.grammars.values())[best]
                yield first + row, list(self.grammars)[best], start, start + int(lengths[i]), float(scores[best, i] + grammar.least)


def pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of whole rows, of about a megabyte."""
    data, rows = column_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(rows, rows[at] + PIECE, "right")) - 1)
        yield at, data[rows[at]:rows[to]], rows[at:to + 1] - rows[at]
        at = to


def candidates(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all runs of letters, digits and marks of at least six bytes."""
    inside = _SYMBOL[data] >= 0
    edge = np.concatenate((inside[:1], inside[1:] != inside[:-1], [bool(len(inside)) and bool(inside[-1])]))
    heads = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    heads = np.unique(heads[inside[heads] & inside[heads - 1]])  # a run ends with its text
    edges = np.sort(np.concatenate((np.flatnonzero(edge), heads, heads)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    return starts[lengths >= SHORTEST], lengths[lengths >= SHORTEST]


def examples(texts: DataFrame, longest: int) -> DataFrame:
    """(kind, value, n) of what the patterns find, and with a null value how often ordinary runs have each byte (kind ``byte``) or length."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_, lengths_ = np.zeros(256, np.int64), np.zeros(LENGTHS + 1, np.int64)
        for batch in batches:
            found = {(kind, match[PATTERNS[kind][1]].rstrip("=")) for text in batch.column(0) for kind, match in pattern_matches(text.as_py() or "")}
            found = sorted((k, v) for k, v in found if SHORTEST <= len(v) <= longest and all(_SYMBOL[b] >= 0 for b in v.encode()))
            for _, data, rows in pieces(batch.column(0)):
                lengths_ += np.bincount(np.minimum(candidates(data, rows)[1], LENGTHS), minlength=LENGTHS + 1)
                bytes_ += np.bincount(data, minlength=256)
            yield table([k for k, _ in found], [v for _, v in found], [1] * len(found))
        yield table(["byte"] * 256 + ["length"] * (LENGTHS + 1), [None] * (257 + LENGTHS), [*bytes_.tolist(), *lengths_.tolist()],
                    [*range(256), *range(LENGTHS + 1)])

    def table(kinds: list, values: list, counts: list, places: list | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string()), pa.array(places or [0] * len(kinds), pa.int64()),
                                           pa.array(counts, pa.int64())], ["kind", "value", "place", "n"])

    return texts.mapInArrow(collect, "kind string, value string, place long, n long").groupBy("kind", "value", "place").agg(F.sum("n").alias("n"))


def fit_grammar(values: list[str], model: SecretModel, alpha: float, rarity: float, spared: float) -> Grammar:
    """A grammar from values of one kind; all but a share ``spared`` of them must pass, and a run by chance with odds of one to ``rarity``."""
    raw = [v.encode() for v in sorted(values)]
    grammar = Grammar.of(infer_states(prefix_tree(raw), alpha))
    data, lengths = np.frombuffer(b"".join(raw), np.uint8), np.array([len(v) for v in raw])
    own = np.sort(model.scores(grammar, data, np.cumsum(lengths) - lengths, lengths))
    return Grammar(grammar.step, grammar.letter, grammar.end, max(float(own[int(spared * len(own))]), math.log(rarity)))


def learn_secrets(texts: DataFrame, text_col: str, per_kind: int = 2000, longest: int = 256, alpha: float = 1e-3, rarity: float = 1e8,
                  spared: float = 0.02) -> SecretModel:
    """Formats of credentials, from what the patterns find in ``texts``.

    A grammar is fitted to at most ``per_kind`` different values of a kind, of at
    most ``longest`` characters, chosen by a hash; these reach the Spark
    driver.  How ordinary text writes is counted over all texts.  A kind without
    examples gets no grammar, so only its pattern finds it.
    """
    found = keep(examples(texts.select(F.col(text_col).cast("string")), longest), "secret-examples")
    letters, lengths = np.full(256, 1.0), np.full(LENGTHS + 1, 0.1)
    for kind, place, n in found.where("value IS NULL").select("kind", "place", "n").collect():
        (letters if kind == "byte" else lengths)[place] += n
    letter = np.full(256, 0.0)
    letter[ALPHABET] = np.log(letters[ALPHABET] / letters[ALPHABET].sum())
    model = SecretModel({}, letter, np.log(lengths / lengths.sum()))
    for kind in KINDS:
        values = [r[0] for r in found.where((F.col("kind") == kind) & F.col("value").isNotNull()).orderBy(F.xxhash64("value"), "value").limit(per_kind).select("value").collect()]
        if values:
            model.grammars[kind] = fit_grammar(values, model, alpha, rarity, spared)
    return model


def secrets(model: SecretModel, text_col: str) -> Column:
    """All secrets of each text: an array of (kind, start, end, score), by start, then kind.

    Places are code points, the end not included.  What a pattern finds has a
    null score; spans of different kinds may overlap.  Runs that only a grammar
    finds never touch those.  A null or empty text has none.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, score: double>>")
    def spans(texts: pa.Array) -> pa.Array:
        out = [[(kind, m.start(), m.end(), None) for kind, m in pattern_matches(t.as_py() or "")] for t in texts]
        for row, kind, start, end, score in model.find(texts):
            if all(end <= a or b <= start for _, a, b, s in out[row] if s is None):
                out[row].append((kind, start, end, score))
        for row in out:
            row.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
        return pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in row] for row in out],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))

    return spans(F.col(text_col))

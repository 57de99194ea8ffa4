"""Toxicity of texts by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become the letters they imitate.  All terms of
the lexicon are then found in one pass with an Aho-Corasick automaton.  A term
matches where a word begins with it; the weights of the matches, without those
inside an exception phrase, are summed and divided by the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .mixing import keep
from .samples import labelled_sample

#: Letters of other scripts and digits, and the Latin letters that they imitate; l and 1 both stand for i.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d", "к": "k",
    "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ν": "v", "ι": "i", "κ": "k",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "l": "i",
}
#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "idiot proof", "sore loser rule")
FOLD = str.maketrans(LOOKALIKES | {chr(0xFF21 + i): chr(97 + i) for i in range(26)} | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})
GAPS = re.compile(r"[\W_]+")
SHORTEST, LONGEST = 4, 14  # letters of word beginnings; shorter words count whole, with the space behind them
BASE_WORDS = 20.0


def fold(text: str) -> str:
    """Folded words, each after one space, with a space at the end."""
    return f" {GAPS.sub(' ', text.lower().translate(FOLD).translate(FOLD)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Folded terms and their weights; ``middle`` is the density at which a text is as likely toxic as not."""

    weights: dict[str, float]
    middle: float = 0.1
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        found.make_automaton()
        return found


def density(text: str | None, automaton) -> float:
    """Weight of the lexicon's terms per word; of several terms that begin one word only the heaviest counts."""
    if not text or not len(automaton):
        return 0.0
    folded = fold(text)
    heaviest: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            spared.append((start, end))
        else:
            heaviest[start] = max(weight, heaviest.get(start, 0.0))
    total = sum(w for s, w in heaviest.items() if not any(a <= s < b for a, b in spared))
    return total / (folded.count(" ") - 1 + BASE_WORDS)


def density_column(lexicon: Lexicon, text_col: str) -> Column:
    built = []

    @F.arrow_udf("double")
    def densities(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(lexicon.automaton())
        return pa.array([density(t.as_py(), built[0]) for t in texts], pa.float64())

    return densities(F.col(text_col))


def toxicity(lexicon: Lexicon, text_col: str) -> Column:
    """Score from 0 to 1, at least 0.5 for toxic texts; 0 for a null text or one without a term of the lexicon."""
    d = density_column(lexicon, text_col)
    return d / (d + F.lit(lexicon.middle))


def term_counts(sample: DataFrame, text_col: str) -> DataFrame:
    """(term, texts, toxic, clean): in how many toxic texts words begin with the term, and how many different words of either label.

    A text counts each of its words once.  The empty term counts all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, texts = (Counter(), Counter()), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                distinct = set(fold(text.as_py() or "").split())
                terms = [w[:n] for w in distinct for n in (0, *range(SHORTEST, min(len(w), LONGEST) + 1))]
                terms += [f"{w} " for w in distinct if len(w) < SHORTEST]
                words[label].update(terms)
                if label:
                    texts.update(set(terms))
        terms = list(words[0].keys() | words[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string())] + [
            pa.array([c[t] for t in terms], pa.int64()) for c in (texts, words[1], words[0])], ["term", "texts", "toxic", "clean"])

    return (sample.select(text_col, F.col("label").cast("int")).mapInArrow(count, "term string, texts long, toxic long, clean long")
            .groupBy("term").agg(*(F.sum(c).alias(c) for c in ("texts", "toxic", "clean"))).where("texts > 1"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int = 3000,
                  evidence: float = 25.0, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from labelled texts (label 1: toxic), at most ``per_label`` of each label.

    A term enters if its share among the words of toxic texts exceeds that in
    clean ones with a log-likelihood ratio of at least ``evidence``; its weight
    is the logarithm of the two shares' quotient.  Of terms that begin the same
    words only the longest stays, so an inflected stem is one term.  Without
    labels of both kinds the lexicon is empty and every score is 0.
    """
    sample = labelled_sample(docs.select(id_col, text_col), labels, id_col, label_col, per_label)
    counts = keep(term_counts(sample, text_col), "terms")
    sizes = counts.where("term = ''").first()
    if not sizes or not sizes["clean"]:
        return Lexicon({}, exceptions=exceptions)
    toxic, clean = sizes["toxic"], sizes["clean"]
    share = toxic / (toxic + clean)
    surprise = lambda part, expected: F.when(part > 0, part * F.log(part / expected)).otherwise(0.0)
    both = F.col("toxic") + F.col("clean")
    strong = (
        counts.where("term <> ''")
        .withColumn("weight", F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean))
        .where((F.col("weight") > 2) & (2 * (surprise(F.col("toxic"), both * share) + surprise(F.col("clean"), both * (1 - share))) >= evidence))
        .collect()
    )
    longer = Counter()
    for r in strong:
        longer[r["term"][:-1]] = max(longer[r["term"][:-1]], r["toxic"])
    weights = {r["term"]: float(r["weight"]) for r in strong if longer[r["term"]] < 0.98 * r["toxic"]}
    rows = sample.select(density_column(Lexicon(weights, exceptions=exceptions), text_col).alias("d"), "label").collect()
    return Lexicon(weights, middle_density([(r["d"], r["label"]) for r in rows]), exceptions)


def middle_density(rows: list[tuple[float, int]]) -> float:
    """The density that parts the labels with the fewest errors, either label weighing the same."""
    rows = sorted(rows)
    toxic = max(1, sum(label for _, label in rows))
    clean = max(1, len(rows) - toxic)
    wrong, best, middle = 1.0, math.inf, 0.1
    for (d, label), (after, _) in zip(rows, rows[1:] + [(math.inf, 0)]):
        wrong += 1 / toxic if label else -1 / clean
        if after > d and wrong < best - 1e-12:
            best, middle = wrong, (d + after) / 2 if after < math.inf else 2 * d + 1e-3
    return max(middle, 1e-6)

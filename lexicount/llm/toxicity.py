"""Toxicity scores from a weighted lexicon, matched after undoing disguises.

Letters of other scripts that look Latin and digits or signs that stand for
letters are folded first. One Aho-Corasick automaton then finds all terms of
the lexicon, and all phrases that excuse them, in a single pass over a text.
The weights of the hits, in relation to the text's length, give the score.

Terms are beginnings of words and whole words. They, their weights and the
excusing phrases are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents to learn from at most. They are the first by a hash of
# their id. Terms learned from half of them set the scale of the scores on the
# other half; the final terms come from all.
TRAINING_DOCUMENTS = 10_000
# Term counts leave a task in tables of this many rows.
TERM_ROWS = 100_000
SHORTEST_TERM, LONGEST_STEM = 3, 8
FLAGGED = 0.7

# Letters that look like the Latin ones below them.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s", "к": "k",
    "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "ν": "v",
    "τ": "t", "υ": "u", "χ": "x", "ɡ": "g", "ı": "i", "ℓ": "l",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
# Signs count as letters only between letters; elsewhere they are punctuation.
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i"}
_SIGN = re.compile(r"(?<=[^\W_])[@$!|](?=[^\W_])")
_DIGIT_RUN = re.compile(r"\d{3,}")


class _Folding(dict):
    """Code point to folded letter; anything else becomes a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        folded = LOOKALIKES.get(char) or DIGITS.get(char)
        if folded is None:
            plain = unicodedata.normalize("NFKC", char).lower()
            folded = LOOKALIKES.get(plain, plain) if plain.isalpha() else "" if unicodedata.category(char) in ("Mn", "Cf") else " "
        self[code] = folded
        return folded


_FOLDING = _Folding()


def folded(text: str | None) -> str:
    """Lower-case words, one space between and around them, disguises undone."""
    text = _DIGIT_RUN.sub(" ", text or "").lower()
    text = _SIGN.sub(lambda m: SIGNS[m.group()], text)
    return " " + " ".join(text.translate(_FOLDING).split()) + " "


@dataclass
class Lexicon:
    """Weights of terms, phrases that excuse the terms in them, and the scale
    that turns a text's total into a score: bias, and factors for the total
    and for the total per square root of its words."""

    terms: dict[str, float]
    phrases: list[str]
    scale: tuple[float, float, float] = (-2.0, 1.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.phrases:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(found):
            found.make_automaton()
        return found


def term_total(text: str, automaton: ahocorasick.Automaton) -> float:
    """Sum over the words of a folded text of the heaviest term that begins
    there; words inside an excusing phrase don't count."""
    hits, excused = {}, []
    if len(automaton):
        for end, (length, weight) in automaton.iter(text):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
    excused.sort()
    total, seen, reach = 0.0, 0, 0
    for at in sorted(hits):
        while seen < len(excused) and excused[seen][0] <= at:
            reach = max(reach, excused[seen][1])
            seen += 1
        if at >= reach:
            total += hits[at]
    return total


def _inputs(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    plain = folded(text)
    total = term_total(plain, automaton)
    return math.log1p(total), total / math.sqrt(plain.count(" "))


def _candidate_terms(text: str) -> set[str]:
    """Whole words (with both spaces) and beginnings of words (with one)."""
    terms = set()
    for word in set(text.split()):
        if len(word) >= SHORTEST_TERM:
            terms.add(f" {word} ")
            terms.update(f" {word[:k]}" for k in range(SHORTEST_TERM, min(len(word), LONGEST_STEM + 1)))
    return terms


def _term_pairs(text: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Word pairs around the terms of a folded text."""
    pairs = set()
    for end, (length, _) in automaton.iter(text) if len(automaton) else ():
        start = end - length + 1
        stop = text.index(" ", start + 1)
        word = text[start + 1 : stop]
        pairs.add(f"{text[:start].rpartition(' ')[2]} {word}".strip())
        pairs.add(f"{word} {text[stop + 1 :].partition(' ')[0]}".strip())
    return {p for p in pairs if " " in p}


def _document_counts(sample: DataFrame, terms: dict[str, float] | None = None) -> DataFrame:
    """How many toxic and clean documents hold each candidate term or, with
    `terms`, each word pair around one of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = None if terms is None else Lexicon(terms, []).automaton()
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                plain = folded(text)
                found = _candidate_terms(plain) if automaton is None else _term_pairs(plain, automaton)
                (toxic if label == 1 else clean).update(found)
            keys = list(toxic | clean)
            for at in range(0, len(keys), TERM_ROWS):
                part = keys[at : at + TERM_ROWS]
                yield pd.DataFrame({
                    "term": pd.Series(part, dtype=object), "toxic": [toxic[t] for t in part], "clean": [clean[t] for t in part]})

    counts = sample.select("text", "toxic").mapInPandas(count, "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fitted_scale(inputs: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small ridge; the factors
    never fall below zero, so more terms never lower a score."""
    x = np.column_stack([np.ones(len(inputs)), inputs])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        ridge = np.diag([1e-3, 0.05, 0.05])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ beta)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), max(0.0, float(beta[1])), max(0.0, float(beta[2]))


def _learned_terms(sample: DataFrame) -> tuple[dict[str, float], list[str]]:
    """Weighted terms and excusing phrases from labelled texts."""
    n_toxic, n_clean = sample.agg(
        F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.when(F.col("toxic") != 1, 1))).first()
    if not n_toxic:
        return {}, []
    odds = F.log((F.col("toxic") + 0.1) / (n_toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (n_clean + 1.0))
    support = max(3, round(0.004 * n_toxic))
    best = _document_counts(sample).where(
        (F.col("toxic") >= support) & (F.col("toxic") >= 4 * F.col("clean"))
    ).withColumn("weight", odds).where("weight > 2")
    terms: dict[str, float] = {}
    for row in sorted(best.collect(), key=lambda r: (len(r["term"]), r["term"])):
        shorter = max((terms.get(row["term"][:k], 0.0) for k in range(2, len(row["term"]))), default=0.0)
        if row["weight"] > shorter:
            terms[row["term"]] = row["weight"]
    # A pair excuses its term if it is clearly more frequent in clean documents
    # than in toxic ones, by number and by share.
    clearly = 4 * max(1.0, n_clean / n_toxic)
    excusing = _document_counts(sample, terms).where((F.col("clean") >= 3) & (F.col("clean") >= clearly * F.col("toxic")))
    return terms, sorted(r["term"] for r in excusing.select("term").collect())


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Lexicon:
    """A lexicon from documents (doc_id, text) with labels (doc_id, toxic).

    At most `max_documents` labelled rows are used; rows without a label or id
    are ignored. Without a toxic document among them the lexicon is empty and
    every score is low.
    """
    order = F.xxhash64(F.lit("toxicity"), "doc_id")
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = chosen.withColumn("place", order).orderBy("place", "doc_id").limit(max_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    for_terms = F.pmod(F.col("place"), F.lit(2)) == 0
    terms, phrases = _learned_terms(sample.where(for_terms))
    automaton = Lexicon(terms, phrases).automaton()

    def inputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_inputs(t, automaton) for t in batch["text"]]
            yield pd.DataFrame({"a": [r[0] for r in rows], "b": [r[1] for r in rows], "toxic": batch["toxic"]})

    held = sample.where(~for_terms).select("text", "toxic").mapInPandas(inputs, "a double, b double, toxic int").toPandas()
    terms, phrases = _learned_terms(sample)
    if held["toxic"].nunique() < 2:
        return Lexicon(terms, phrases)
    return Lexicon(terms, phrases, _fitted_scale(held[["a", "b"]].to_numpy(), (held["toxic"] == 1).to_numpy(float)))


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.7) of every
    row of `docs` (doc_id, text). Null and empty texts score like a text
    without hits. Nothing but the text counts."""
    bias, by_total, by_density = lexicon.scale

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            x = np.array([_inputs(text, automaton) for text in batch["text"]]).reshape(-1, 2)
            scores = 1 / (1 + np.exp(-np.clip(bias + by_total * x[:, 0] + by_density * x[:, 1], -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= FLAGGED).astype(int)})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double, predicted int")

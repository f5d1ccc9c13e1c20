"""Score documents for toxicity with a weighted finite-state pattern grammar.

Words are read as insults, threats, targets, negations, reporting verbs or other words.
Small transducers, one for each aspect, are composed into one machine that reads a clause
and writes, for each insult or threat, in what setting it stands: aimed at somebody,
negated, only reported.  A document's score follows from these settings, summed over its
clauses, not from isolated words.

Stems of insults and the settings' weights are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product
from math import exp, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import column

#: Labelled documents used for learning at most, chosen by the hash of their id.
TRAINING_DOCS = 10_000
#: Evidence (words times log odds) from which a stem counts as an insult, and its least odds.
LEAST_EVIDENCE = 20.0
LEAST_ODDS = 1.5
#: Letters in a learned stem.
STEM_LETTERS = range(3, 10)

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.!?;:\n]+")

#: Stems of insults and whole words known beforehand, in English, German, French and Spanish.
INSULTS = "idiot moron stupid scum loser trash worthless pathetic disgusting clown".split()
THREATS = "kill murder hurt destroy strangle stab shoot töten umbringen tuer frapper matar golpear".split()
TARGETS = (
    "you your yours he him she her they them these those people du dich dir ihr euch sie "
    "tu toi vous ils elles tú usted ustedes ellos ellas"
).split()
NEGATIONS = "not no never neither nor without don isn aren wasn nicht kein keine nie pas jamais aucun nunca ni sin".split()
REPORTS = (
    "said says say told called calls wrote reported quoted alleged sagte sagt nannte schrieb "
    "dit disait appelé écrit dijo dice llamó escribió"
).split()

#: What each transducer does with a kind of word: (state, kind) -> next state; other pairs
#: lead to the second entry's state.  A state above 0 adds the transducer's mark.
_MACHINES = {
    "aimed": ({(s, "target"): 1 for s in (0, 1)}, lambda s: s),
    "negated": ({(s, "negation"): 3 for s in range(4)}, lambda s: max(0, s - 1)),
    "reported": ({(s, "report"): 1 for s in (0, 1)}, lambda s: s),
}
_KINDS = ("insult", "threat", "target", "negation", "report", "other")


def compose() -> dict[tuple, dict[str, tuple]]:
    """The machine of all transducers: state -> kind of word -> (next state, setting or None)."""
    table, todo = {}, [(0,) * len(_MACHINES)]
    while todo:
        state = todo.pop()
        if state in table:
            continue
        table[state] = {}
        for kind in _KINDS:
            after = tuple(arcs.get((s, kind), rest(s)) for s, (arcs, rest) in zip(state, _MACHINES.values()))
            marks = tuple(m for m, s in zip(_MACHINES, state) if s)
            table[state][kind] = (after, (kind, *marks) if kind in ("insult", "threat") else None)
            todo.append(after)
    return table


#: Every setting that the machine can write, and what it weighs before anything is learned.
SETTINGS = {
    (kind, *(m for m, on in zip(_MACHINES, marks) if on)): 1.0 + 0.5 * marks[0] - 0.9 * marks[1] - 0.7 * marks[2]
    for kind in ("insult", "threat")
    for marks in product((0, 1), repeat=len(_MACHINES))
}


class Grammar:
    """The composed machine with a lexicon of insults' stems and their strengths."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.kinds = {
            **dict.fromkeys(TARGETS, "target"),
            **dict.fromkeys(NEGATIONS, "negation"),
            **dict.fromkeys(REPORTS, "report"),
            **dict.fromkeys(THREATS, "threat"),
        }
        self.harsh_stems = [*insults, *THREATS]
        self.lengths = sorted({len(s) for s in insults}, reverse=True)
        self.table = compose()
        #: One weight for each setting, then those of the density of matches and of the constant.
        self.weights = np.array([*SETTINGS.values(), 0.0, -2.0])

    def insult(self, word: str) -> float:
        """Strength of the longest stem that a word begins with; 0 for other words."""
        return next((self.insults[word[:n]] for n in self.lengths if word[:n] in self.insults), 0.0)

    def features(self, text: str | None) -> np.ndarray:
        """How strongly each setting occurs in a text's clauses, their sum per 100 words, and 1."""
        out = np.zeros(len(SETTINGS) + 2)
        out[-1] = 1
        low = (text or "").lower()
        # Most documents hold no harsh word, and only clauses with one are read word by word.
        if not any(stem in low for stem in self.harsh_stems):
            return out
        everything = _WORD.findall(low)
        harsh = {w: self.insult(w) for w in {*everything}}
        harsh = {w: x or 1.0 for w, x in harsh.items() if x or self.kinds.get(w) == "threat"}
        if not harsh:
            return out
        found: Counter = Counter()
        for clause in _CLAUSE.split(low):
            words = _WORD.findall(clause)
            if harsh.keys().isdisjoint(words):
                continue
            state = (0,) * len(_MACHINES)
            # A target may follow the insult ("idiots like you"), so the clause is read twice.
            for final in (False, True):
                state = (state[0], 0, 0)
                for word in words:
                    kind = self.kinds.get(word) or ("insult" if word in harsh else "other")
                    state, setting = self.table[state][kind]
                    if setting and final:
                        found[setting] += harsh[word]
        for at, setting in enumerate(SETTINGS):
            out[at] = log1p(found[setting])
        out[-2] = log1p(100 * sum(found.values()) / len(everything))
        return out

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return 1 / (1 + exp(-float(np.clip(self.features(text) @ self.weights, -30, 30))))

    def fit(self, features: np.ndarray, toxic: np.ndarray, pull: float = 0.5, steps: int = 30) -> None:
        """Logistic regression by Newton's method, weights pulled towards those set beforehand."""
        before = self.weights.copy()
        for _ in range(steps):
            score = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
            slope = features.T @ (score - toxic) + pull * (self.weights - before)
            bend = (features.T * (score * (1 - score))) @ features + pull * np.eye(len(before))
            self.weights = self.weights - np.linalg.solve(bend, slope)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = TRAINING_DOCS) -> Grammar:
    """A grammar learned from at most ``sample`` labelled documents.

    ``labels`` has columns (id, toxic); rows with a null are ignored.  Without labelled
    documents the grammar keeps the words and weights set beforehand.  Where an id has several
    documents, the weights are fitted to the average of their features.
    """
    own = labels.select(column(labels, id_col).alias("id"), F.col("toxic").cast("double").alias("toxic"))
    own = own.dropna().groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text"))
    rows = texts.join(F.broadcast(own), "id").select("id", "text", "toxic")  # at most ``sample`` ids

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {*_WORD.findall((text or "").lower())}
                for n in STEM_LETTERS:
                    seen[int(toxic > 0)].update(w[:n] for w in words if len(w) >= n)
                seen[int(toxic > 0)][""] += len(words)
        stems = list(seen[0] | seen[1])
        for at in range(0, len(stems), 100_000):
            own = stems[at : at + 100_000]
            columns = {"stem": pd.Series(own, dtype=object), "clean": [seen[0][w] for w in own], "toxic": [seen[1][w] for w in own]}
            yield pd.DataFrame(columns)

    counts = rows.mapInPandas(count, "stem string, clean long, toxic long").groupBy("stem")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    clean, toxic = counts.where("stem = ''").select("clean", "toxic").first() or (0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    telling = counts.where("stem <> ''").withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
    telling = telling.where(F.col("toxic") * F.col("odds") >= LEAST_EVIDENCE).select("stem", "odds", "toxic").collect()
    strength: dict[str, float] = {}
    # The stem with most evidence stands for those it begins with and those that begin with it.
    for stem, own, _ in sorted(telling, key=lambda x: (-x[1] * x[2], -len(x[0]), x[0])):
        if not any(stem.startswith(s) or s.startswith(stem) for s in strength):
            strength[stem] = own
    for stem in INSULTS:
        strength.setdefault(stem, 2.0)
    grammar = Grammar(strength)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [grammar.features(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "found": found, "toxic": batch["toxic"]})

    id_type = rows.schema["id"].dataType.simpleString()
    measured = rows.mapInPandas(measure, f"id {id_type}, found array<double>, toxic double")
    averages = [F.avg(F.col("found")[n]).alias(f"feature_{n}") for n in range(len(grammar.weights))]
    seen = measured.groupBy("id").agg(F.max("toxic").alias("toxic"), *averages).toPandas()  # a row for each id
    if len(seen):
        grammar.fit(seen.filter(like="feature_").to_numpy(), (seen["toxic"].to_numpy() > 0).astype(float))
    return grammar


def score_documents(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score) for each document; null and empty texts get the score of a text without insults."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t) for t in texts], dtype=float)

    return docs.select(column(docs, id_col), score(column(docs, text_col)).alias("score"))

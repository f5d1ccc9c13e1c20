"""Quality rules for documents, applied as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so the order decides how
much work is done, never what is kept.  Each rule's cost and the share it rejects
are measured on a sample, and rules that reject most for their cost come first.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import column, free_name

#: Documents on which the rules' order is estimated.
SAMPLE_DOCS = 2000
_SYMBOLS = "#*$%&|<>"


class Words:
    """A text and what rules measure on it, each computed at most once."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        """Words between ASCII white space, in UTF-8."""
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def symbols(self) -> int:
        """Characters that prose rarely holds."""
        return sum(map(self.text.count, _SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [x for x in self.text.split("\n") if x.strip(" \t\v\f\r")]

    @cached_property
    def repeated_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words in three-word windows found at least twice in the text."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        if len(set(windows)) == len(windows):
            return 0
        found, total, reach = Counter(windows), 0, 0
        for at, window in enumerate(windows):
            if found[window] > 1:
                total += at + 3 - max(at, reach)
                reach = at + 3
        return total


def _shouts(t: Words) -> bool:
    upper = sum(map(str.isupper, t.text))
    return upper > 20 and upper > sum(map(str.islower, t.text))


#: A document that any of these holds for is rejected.
RULES: dict[str, Callable[[Words], bool]] = {
    "few_words": lambda t: len(t.words) < 50,
    "repeated_words": lambda t: 100 * t.repeated_words > 50 * len(t.words),
    "symbols": lambda t: 4 * t.symbols > len(t.words),
    "repeated_lines": lambda t: len(t.lines) > 3 and 2 * t.repeated_lines > len(t.lines),
    "word_length": lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words),
    "shouting": _shouts,
}


def rule_order(docs: DataFrame, text_col: str = "text", rules: dict | None = None, sample: int = SAMPLE_DOCS) -> list[str]:
    """Names of the rules, those that reject most documents per second first.

    Only the order depends on the sample of about ``sample`` rows; ties and an empty
    table leave the rules in the order given.
    """
    rules = RULES if rules is None else rules

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, rejects in rules.items():
                texts = [Words(t) for t in batch["text"]]
                began = time.perf_counter()
                found = sum(map(rejects, texts))
                out.append((name, time.perf_counter() - began, found))
            yield pd.DataFrame(out, columns=["rule", "seconds", "rejected"])

    share = min(1.0, sample / max(1, docs.count()))
    taken = docs.select(column(docs, text_col).alias("text")).sample(share, 7)
    seen = taken.mapInPandas(measure, "rule string, seconds double, rejected long").groupBy("rule")
    worth = {r[0]: r[2] / max(r[1], 1e-9) for r in seen.agg(F.sum("seconds"), F.sum("rejected")).collect()}
    return sorted(rules, key=lambda name: -worth.get(name, 0))


def broken_rule(order: list[str], rules: dict | None = None):
    """Column function: the first rule of ``order`` that a text breaks, else null."""
    checks = [(name, (RULES if rules is None else rules)[name]) for name in order]

    @F.pandas_udf("string")
    def first_broken(texts: pd.Series) -> pd.Series:
        return pd.Series([next((n for n, rejects in checks if rejects(t)), None) for t in map(Words, texts)], dtype=object)

    return first_broken


def text_statistics():
    """Column function: what the rules measure, for each text; zeros for a null one."""

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [(len(t.words), t.word_chars, t.symbols, t.repeated_lines, t.repeated_words) for t in map(Words, texts)],
            columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        )

    return measured


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict for every document, rejected ones included.

    Null and empty texts break ``few_words``; repeated rows are judged one by one.
    """
    text = column(docs, text_col)
    stats, broken = text_statistics()(text), broken_rule(rule_order(docs, text_col))(text)
    return docs.select(column(docs, id_col), stats.alias("s"), broken.alias("broken_rule")).select(
        column(docs, id_col), "s.*", "broken_rule"
    )


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text breaks no rule, with all their columns."""
    mark = free_name(docs, "broken_rule")
    broken = broken_rule(rule_order(docs, text_col))(column(docs, text_col))
    return docs.withColumn(mark, broken).where(F.col(mark).isNull()).drop(mark)

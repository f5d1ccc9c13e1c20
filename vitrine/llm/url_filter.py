"""Judge URLs by many wildcard rules at once with a bit-parallel automaton.

All rules are laid side by side in rows of 64-bit masks, one bit for each place
in a rule (Shift-And).  One step of the automaton moves every rule of every URL
of a batch by one character, so the cost depends on the masks' width, not on the
number of rules that nearly match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import column


class UrlRule(NamedTuple):
    """``allow`` or ``block`` for hosts and paths.

    Both parts are globs: ``*`` stands for any characters and ``?`` for one.  A
    path fits if it starts with the rule's.  A domain rule also fits subdomains.
    """

    verdict: str
    host: str
    path: str = "/"
    domain: bool = True


#: Rules for whole domains and their sections.
SITE_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
#: Rules for hosts of unwanted kinds, which apply where no site rule does.
HOST_RULES = tuple(
    UrlRule("block", f"*{word}*", "", domain=False)
    for word in ("casino", "free-bets", "betting", "porn", "adult", "xxx", "spam", "malware", "phishing")
)

_BREAK = 256  # stands between host and path; no wildcard of the host crosses it


class Automaton:
    """Shift-And simulation of glob rules over (host, path) pairs."""

    def __init__(self, rules: tuple[UrlRule, ...]):
        bits: list[tuple[int | None, str]] = []  # the symbol that leads to a place, and what may repeat there
        self._starts, self._ends = [], []
        for rule in rules:
            self._starts.append(len(bits))
            bits.append((None, ""))
            host = ("*." if rule.domain else ".") + rule.host.lower()
            for part, kind in ((host, "host"), (None, ""), (rule.path + "*", "path")):
                if part is None:
                    bits.append((_BREAK, ""))
                    continue
                for symbol in part.encode():
                    if symbol == ord("*"):
                        bits[-1] = (bits[-1][0], kind)
                    else:
                        bits.append((-1 if symbol == ord("?") else symbol, ""))
            self._ends.append(len(bits) - 1)
        width = -(-len(bits) // 64)
        self._step = np.zeros((257, width), np.uint64)
        self._stay = np.zeros((257, width), np.uint64)
        for at, (symbol, repeats) in enumerate(bits):
            word, bit = at // 64, np.uint64(1 << at % 64)
            if symbol is not None:
                self._step[slice(0, 256) if symbol == -1 else symbol, word] |= bit
            if repeats:
                self._stay[:256, word] |= bit
        self._first = np.zeros(width, np.uint64)
        for at in self._starts:
            self._first[at // 64] |= np.uint64(1 << at % 64)

    def matches(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """Which rule (column) fits which URL (row)."""
        coded = [
            np.concatenate([np.frombuffer(f".{h}".encode("utf-8", "replace"), np.uint8), [_BREAK], np.frombuffer(p.encode("utf-8", "replace"), np.uint8)])
            for h, p in zip(hosts, paths)
        ]
        lengths = np.array([len(c) for c in coded], np.int64)
        order = np.argsort(-lengths, kind="stable")  # those still running are always the first rows
        symbols = np.concatenate([coded[i] for i in order] or [[]]).astype(np.int16)
        lengths = lengths[order]
        begins = np.cumsum(lengths) - lengths
        state = np.tile(self._first, (len(coded), 1))
        for t in range(int(lengths.max(initial=0))):
            running = int(np.searchsorted(-lengths, -t, "left"))
            now, symbol = state[:running], symbols[begins[:running] + t]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & self._step[symbol]) | (now & self._stay[symbol])
        out = np.zeros((len(coded), len(self._ends)), bool)
        for rule, at in enumerate(self._ends):
            out[order, rule] = (state[:, at // 64] >> np.uint64(at % 64)) & np.uint64(1)
        return out


def _parts(url):
    """Columns host (A-Z lower-cased) and path of a URL column; empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host, path = F.regexp_extract(rest, r"^[^/?#]*", 0), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    site_rules: tuple[UrlRule, ...] = SITE_RULES,
    host_rules: tuple[UrlRule, ...] = HOST_RULES,
) -> DataFrame:
    """One row (id, host, path, rule, verdict, host_rule) for each page.

    Of the site rules that fit a URL the longest decides, of equally long ones the
    first.  Where none fits, ``rule`` is null and the host rules decide in the same
    way; where none of them fits either, the verdict is allow.  Null URLs and those
    without ``://`` have an empty host and path and are allowed.
    """
    rules = (*site_rules, *host_rules)
    names = [r.host + r.path for r in rules]
    # Columns in order of decision: site rules before host rules, longer ones first.
    ranked = sorted(range(len(rules)), key=lambda i: (i >= len(site_rules), -len(names[i]), i))

    @F.pandas_udf("rule string, verdict string, host_rule string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        fits = Automaton(rules).matches(list(hosts), list(paths))[:, ranked]
        rows = []
        for found, at in zip(fits.any(axis=1), fits.argmax(axis=1)):
            rule = ranked[at]
            if not found:
                rows.append((None, "allow", None))
            elif rule < len(site_rules):
                rows.append((names[rule], rules[rule].verdict, None))
            else:
                rows.append((None, rules[rule].verdict, names[rule]))
        return pd.DataFrame(rows, columns=["rule", "verdict", "host_rule"], dtype=object)

    host, path = _parts(column(pages, url_col))
    parts = pages.select(column(pages, id_col), host.alias("host"), path.alias("path"))
    return parts.withColumn("judged", decide("host", "path")).select(column(parts, id_col), "host", "path", "judged.*")

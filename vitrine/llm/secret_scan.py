"""Find credentials in every version of every text, scanning each content once.

A text's SHA-256 names its blob.  A ledger table remembers, for each blob and each
version of the rules, the spans found.  A run scans only the blobs that the ledger
lacks for the current rules, appends them, and joins the spans back to all rows
that hold the blob, so copies, unchanged files and reruns cost no scanning.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import column, free_name


class Rule(NamedTuple):
    """A kind of secret: texts without any of ``hints`` (lower case) can't match ``pattern``.

    ``least`` is the length that the match's last group, or else all of it, must have.
    """

    kind: str
    hints: tuple[str, ...]
    pattern: str
    least: int = 0


#: Kinds in the order in which spans with one start are listed.
RULES = (
    Rule(
        "assign",
        ("passw", "secret", "token", "api"),
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", 16),
    Rule("hex", (), r"(?<![0-9a-f])[0-9a-f]{32,}"),
    Rule(
        "private_key",
        ("private key-----",),
        # Encrypted keys begin with headers; in JSON and source code, line breaks are written out.
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+"
        r"(?:[A-Za-z0-9+/=\s]|\\[nr])*+(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", ("ghp_", "gho_", "ghs_", "ghu_", "ghr_"), r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", ("xox",), r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", ("aiza",), r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", ("eyj",), r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
REPLACEMENT = "[SECRET]"

_SPANS = "array<struct<kind: string, start: int, stop: int>>"
_LEDGER = f"blob string, rules string, spans {_SPANS}"


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    """Name of a set of rules; any change to them gives another."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets by start, then by the rules' order; ends are exclusive.

    Matches of one kind don't overlap; a match that is too short is dropped, what it covered too.
    """
    if not text:
        return []
    low, found = text.lower(), []
    for rank, rule in enumerate(rules):
        if rule.hints and not any(h in low for h in rule.hints):
            continue
        for m in re.finditer(rule.pattern, text):
            if len(m[m.lastindex or 0]) >= rule.least:
                found.append((m.start(), rank, rule.kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """All scans recorded so far; no rows if the folder doesn't exist yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(ledger_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def _blob(df: DataFrame, text_col: str):
    return F.sha2(F.coalesce(column(df, text_col), F.lit("")), 256)


def scan_new_blobs(versions: DataFrame, ledger_dir: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the contents that the ledger lacks, append them, and return (blob, spans) of these rules."""
    spark, version = versions.sparkSession, rules_version(rules)

    @F.pandas_udf(_SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "stop"), s)) for s in find_secrets(t, rules)] for t in texts], dtype=object)

    blobs = versions.select(_blob(versions, text_col).alias("blob"), column(versions, text_col).alias("text"))
    seen = read_ledger(spark, ledger_dir).where(F.col("rules") == version).select("blob")
    unseen = blobs.dropDuplicates(["blob"]).join(seen, "blob", "left_anti")
    unseen.select("blob", F.lit(version).alias("rules"), spans("text").alias("spans")).write.mode("append").parquet(ledger_dir)
    # Two runs at once may both have scanned a blob; their spans are the same.
    return read_ledger(spark, ledger_dir).where(F.col("rules") == version).dropDuplicates(["blob"]).select("blob", "spans")


def scan_history(
    versions: DataFrame, ledger_dir: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """All rows without their text, with ``blob`` and the ``spans`` of secrets in code points.

    ``versions`` has a row for each version of each path or document.  Null texts
    count as empty; repeated rows stay; other columns are kept unless they are
    named blob or spans.
    """
    found = scan_new_blobs(versions, ledger_dir, text_col, rules)
    others = [column(versions, c) for c in versions.columns if c.lower() not in (text_col.lower(), "blob", "spans")]
    rows = versions.select(*others, _blob(versions, text_col).alias("blob"))
    return rows.join(found, "blob").select(*(column(rows, c) for c in rows.columns), "spans")


def redact(docs: DataFrame, ledger_dir: str, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """All rows and columns, with every secret in the text replaced by a mark.

    Overlapping spans get one mark.  ``length_col`` names a column that holds the
    text's code points; it follows where the text changes.  Texts without secrets,
    null ones included, stay as they are.
    """
    blob, spans = free_name(docs, "blob"), free_name(docs, "spans")
    found = (
        scan_new_blobs(docs, ledger_dir, text_col)
        .where(F.size("spans") > 0)
        .select(F.col("blob").alias(blob), F.col("spans").alias(spans))
    )

    @F.pandas_udf("string")
    def masked(texts: pd.Series, all_spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, all_spans):
            if own is not None and len(own):
                parts, last = [], 0
                for s in own:
                    if s["start"] >= last:
                        parts += [text[last : s["start"]], REPLACEMENT]
                    last = max(last, s["stop"])
                text = "".join([*parts, text[last:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    text = column(docs, text_col)
    out = docs.withColumn(blob, _blob(docs, text_col)).join(found, blob, "left")
    out = out.withColumn(text_col, masked(text, F.col(spans)))
    if length_col is not None:
        changed = F.when(F.col(spans).isNotNull(), F.char_length(text)).otherwise(column(docs, length_col))
        out = out.withColumn(length_col, changed.cast(docs.schema[length_col].dataType))
    return out.select(*(column(docs, c) for c in docs.columns))

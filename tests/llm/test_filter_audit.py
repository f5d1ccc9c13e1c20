"""The filter report against running the filters one after the other, in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from vitrine.llm import filter_audit

DOCS, LABELS = "doc_id long, text string, lang string, words int, failed int", "doc_id long, quality int, toxic int"


def fails(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return {name for name, failed in rules.items() if failed}


def plain_report(docs: list[tuple], labels: list[tuple]) -> dict:
    good, toxic = {x[0] for x in labels if x[1] == 1}, {x[0] for x in labels if x[2] == 1}
    own = []
    for doc_id, text, lang, *_ in docs:
        repeated = any((d[1] or "") == (text or "") and d[0] < doc_id for d in docs)
        own.append((doc_id, lang or "", fails(text or "") | ({"E"} if repeated else set())))
    out, totals = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in {x[1] for x in own}:
            left = [x for x in own if x[1] == part]
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[2]]
                left = [x for x in left if name not in x[2]]
                failing = [x for x in own if x[1] == part and name in x[2]]
                alone = sum(x[2] == {name} for x in failing)
                lost = [sum(x[0] in kind for x in gone) for kind in (good, toxic)]
                out[part, order, step] = (len(left), len(gone), len(failing) - len(gone), alone, *lost)
                totals[part, name] = totals.get((part, name), 0) + len(gone)
    return {key: (*row, totals[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_report_equals_running_the_filters(spark):
    rng = random.Random(11)
    words = ["tale", "Tale", "naïve", "日本", "A#b", "GO", "x y", "é"]
    texts = [None, "", " \n", "#", "TALE", "w " * 300, " ".join(f"w{n}" for n in range(250)), "日" * 50_000]
    texts += [" ".join(rng.choice(words) + str(rng.randrange(900)) for _ in range(rng.randrange(1, 400))) for _ in range(60)]
    texts += [" ".join(f"v{rng.randrange(9999)}" for _ in range(260)) for _ in range(20)]
    docs = [(n * 37 % 1009, rng.choice(texts), rng.choice(["en", "de", "", None]), 0, 0) for n in range(300)]
    docs += [(2000 + n, "one copied text", "en", 0, 0) for n in range(100)]
    labels = [(d[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for d in docs[::2]]
    found = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels + labels[:9], LABELS))
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = found.select(columns).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == plain_report(docs, labels)
    assert len(rows) == 600 * 3


def test_repeated_rows_and_missing_ids(spark):
    docs = [(1, "a", "x", 0, 0), (1, "a", "x", 0, 0), (None, "a", "x", 0, 0), (None, "b", "x", 0, 0)]
    found = filter_audit.failed_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], LABELS), "doc_id", "text", "lang")
    assert {r["failed"]: r["documents"] for r in found.where("documents > 0").collect()} == {1: 3, 17: 1}


def test_no_documents_give_no_rows(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0

"""Extract articles from web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks.  Each block's features are the tags, classes and
ids of its ancestors and the shape of its text; neighbouring labels depend on each
other.  The model is trained on labelled pages, and the best labelling of a page is
found by Viterbi's algorithm.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.dom_blocks import Block, leaf_blocks
from vitrine.llm.tables import column
from vitrine.llm.training_pages import training_pages


def block_features(block: Block) -> set[str]:
    """Names of what holds for a block."""
    found = {f"in {mark}" for mark in block.inside}
    found |= {f"near {mark}" for mark in block.near}
    words, share = block.text.count(" ") + 1, block.linked / len(block.text)
    found.add(f"words {min(4, words.bit_length() // 2)}")
    found.add(f"linked {int(2 * share)}")
    found.add(f"ends {block.text[-1] in '.!?:;'}")
    if "©" in block.text:
        found.add("copyright")
    return found


class ArticleModel:
    """Weights of features and of pairs of neighbouring labels; label 1 is the article."""

    def __init__(self, weights: dict[str, float], pairs: np.ndarray):
        self.weights, self.pairs = weights, pairs
        self.marks = {f.removeprefix("in ") for f in weights if f.startswith("in ")}

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks."""
        (stay0, rise), (fall, stay1) = self.pairs.tolist()
        out, other, back = 0.0, 0.0, []
        for at, block in enumerate(blocks):
            own = sum(self.weights.get(f, 0.0) for f in block_features(block))
            if at:
                back.append((int(other + fall > out + stay0), int(other + stay1 >= out + rise)))
                out, other = max(out + stay0, other + fall), max(out + rise, other + stay1) + own
            else:
                other = own
        found = [int(other > out)] if blocks else []
        for choice in reversed(back):
            found.append(choice[found[-1]])
        return found[::-1]

    def main_text(self, page: str | None) -> str:
        """Blocks of the article, joined by spaces."""
        blocks = leaf_blocks(page, self.marks)
        return " ".join(b.text for b, keep in zip(blocks, self.labels(blocks)) if keep)


def train(pages: list[tuple[str, dict[str, bool]]], steps: int = 120, pull: float = 0.00001) -> ArticleModel:
    """Fit the field by gradient ascent on the labels' likelihood.

    Each page comes with the texts of its blocks and whether they belong to the article.
    """
    chains = [[(block_features(b), labels[b.text]) for b in leaf_blocks(page)] for page, labels in pages]
    chains = [c for c in chains if c]
    names = {f: i for i, f in enumerate(sorted({f for c in chains for found, _ in c for f in found}))}
    longest = max(map(len, chains))
    x = np.zeros((len(chains), longest, len(names)), np.float32)
    y, real = np.zeros((len(chains), longest), np.int64), np.zeros((len(chains), longest), bool)
    for i, chain in enumerate(chains):
        for j, (found, label) in enumerate(chain):
            x[i, j, [names[f] for f in found]] = 1
            y[i, j], real[i, j] = label, True
    flat, linked = x[real], real[:, 1:]
    observed = np.zeros((2, 2))
    np.add.at(observed, (y[:, :-1][linked], y[:, 1:][linked]), 1)
    w, pairs = np.zeros(len(names)), np.zeros((2, 2))
    speed, force = [np.zeros_like(w), np.zeros_like(pairs)], [np.zeros_like(w), np.zeros_like(pairs)]
    for step in range(1, steps + 1):
        own = np.zeros((*y.shape, 2))
        own[real, 1] = flat @ w
        # Sums over all labellings before and after each block, in logarithms.
        ahead, behind = own.copy(), np.zeros_like(own)
        for j in range(1, longest):
            come = np.logaddexp.reduce(ahead[:, j - 1, :, None] + pairs, axis=1) + own[:, j]
            ahead[:, j] = np.where(real[:, j, None], come, ahead[:, j - 1])
            k = longest - 1 - j
            go = np.logaddexp.reduce(pairs + (own[:, k + 1] + behind[:, k + 1])[:, None, :], axis=2)
            behind[:, k] = np.where(real[:, k + 1, None], go, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        likely = np.exp(ahead[..., 1] + behind[..., 1] - total)
        both = ahead[:, :-1, :, None] + pairs + (own + behind)[:, 1:, None, :] - total[..., None, None]
        slopes = [flat.T @ (y[real] - likely[real]), observed - np.exp(both[linked]).sum(axis=0)]
        for at, value in enumerate((w, pairs)):  # Adam
            slope = slopes[at] / len(flat) - pull * value
            speed[at] = 0.9 * speed[at] + 0.1 * slope
            force[at] = 0.99 * force[at] + 0.01 * slope**2
            value += 0.3 * (speed[at] / (1 - 0.9**step)) / (np.sqrt(force[at] / (1 - 0.99**step)) + 1e-8)
    return ArticleModel({f: float(w[i]) for f, i in names.items()}, pairs)


@cache
def default_model() -> ArticleModel:
    """A model trained on the built-in labelled pages."""
    return train(training_pages())


def extract_articles(
    pages: DataFrame, model: ArticleModel | None = None, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """All rows with the article's text instead of the page's source.

    Null and empty pages, and pages without an article, get an empty text.  A page is read
    whole, in time proportional to its length; repeated rows each get their text.  A column
    that is already named ``text_col`` is replaced.
    """
    model = model or default_model()

    @F.pandas_udf("string")
    def main_text(sources: pd.Series) -> pd.Series:
        return pd.Series([model.main_text(s) for s in sources], dtype=object)

    others = [column(pages, c) for c in pages.columns if c.lower() not in (html_col.lower(), text_col.lower())]
    return pages.select(*others, main_text(column(pages, html_col)).alias(text_col))

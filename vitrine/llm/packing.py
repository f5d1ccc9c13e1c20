"""Pack tokenized documents into training sequences of one length.

A document's full windows become sequences of their own.  What is left of each
document, less than a window, is gathered into pools, and each pool is divided
over windows by Karmarkar-Karp differencing: every piece starts as a partition
of its own, and the two partitions with the largest imbalance are merged again
and again, fullest windows onto emptiest, until one partition with near-equal
windows is left.  If its fullest window exceeds the capacity, the pool is divided
anew over one window more.

A few of the pieces are cut small first.  They are merged last and even out what
the large ones leave, so that pools fill their windows almost to the end.

Partitions of the input are packed on their own, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
import sys
import types
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tiktoken import Encoding
from tokenizers import Tokenizer

from vitrine.llm.tables import column

SEQUENCE_TOKENS = 2048
#: Id that ends every document.
END_ID = 1
#: Windows in a pool, share of its tokens cut into crumbs, and tokens in a crumb.
POOL_WINDOWS = 256
CRUMB_SHARE = 0.05
CRUMB_TOKENS = 32
#: Pieces in a pool at most; differencing holds a row of windows for each.
POOL_PIECES = 8192
#: Looked-up words whose ids a worker process remembers at most; beyond it starts over.
CACHED_WORDS = 100_000

_PIECE = "sequence_id long, offset long, start long, length long, doc_tokens long, ids_crc32 long"


#: What a byte is part of: white space, a letter, a digit, punctuation, or anything else.
_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_KINDS = bytes(
    _SPACE if b in b" \t\n\v\f\r"
    else _OTHER if not 32 < b < 127 or b == 39
    else _DIGIT if chr(b).isdigit() else _LETTER if chr(b).isalpha() else _MARK
    for b in range(256)
)
#: Byte-level vocabularies write bytes without a visible Latin-1 character as characters from 256 on.
_HIDDEN = dict(zip(range(256, 324), [*range(33), *range(127, 161), 173]))
#: All white space as spaces.
_BLANKS = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))
#: Stands for a word that is looked up by itself; no plain word holds this byte.
_LOOKED_UP = b"\x01"


class WordTokenizer:
    """Ids of whole texts from a lower-casing byte-level tokenizer that drops white space.

    Such a tokenizer merges runs of letters, runs of punctuation and single digits each on
    their own and marks their ends.  Texts are therefore split at these places by
    spaces, which serve as the marks, and all of a text's merges are done in one native
    call.  Words with an apostrophe or with characters beyond Latin-1 letters go through the
    whole tokenizer, and the latest of them are remembered.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        suffix = self._tokenizer.model.end_of_word_suffix
        # Ids ascend in the order of the merges, so they serve as ranks.
        ranks = {
            token.removesuffix(suffix).translate(_HIDDEN).encode("latin-1") + b" " * token.endswith(suffix): rank
            for token, rank in self._tokenizer.get_vocab(with_added_tokens=False).items()
        }
        self._merges = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._mark = ranks[_LOOKED_UP + b" "]
        self._known: dict[bytes, np.ndarray] = {}

    def _look_up(self, word: bytes) -> np.ndarray:
        """Ids of one word from the whole tokenizer."""
        if word not in self._known:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            ids = self._tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            self._known[word] = np.array(ids, "<u4")
        return self._known[word]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as unsigned 32-bit numbers."""
        raw = text.encode("utf-8", "replace")
        if b"<|" in raw:  # a special token is matched as it is written
            return np.concatenate([np.zeros(0, "<u4"), *map(self._look_up, raw.split())])
        raw = b" " + raw.lower() + b" "
        chars, kinds = np.frombuffer(raw, np.uint8).copy(), np.frombuffer(raw.translate(_KINDS), np.uint8).copy()
        if not raw.isascii():
            # The Latin-1 letters, capitals made small; 0x97 and 0xB7 are signs.
            second = np.flatnonzero(chars[:-1] == 0xC3) + 1
            second = second[(chars[second] & 0xDF) != 0x97]
            chars[second[chars[second] < 0x9F]] += 32
            kinds[second] = kinds[second - 1] = _LETTER
        others = np.flatnonzero(kinds == _OTHER)
        looked_up = []
        if len(others):
            spaces = np.flatnonzero(kinds == _SPACE)
            after = np.unique(np.searchsorted(spaces, others))
            starts, ends = spaces[after - 1] + 1, spaces[after]
            lowered = chars.tobytes()
            looked_up = [self._look_up(lowered[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            # Of each such word one byte is left.
            depth = np.zeros(len(chars) + 1, np.int8)
            depth[starts + 1] += 1
            depth[ends] -= 1
            kept = np.cumsum(depth[:-1], dtype=np.int8) == 0
            chars[starts], kinds[starts] = _LOOKED_UP[0], _SPACE
            chars, kinds = chars[kept], kinds[kept]
        parted = (kinds[:-1] != kinds[1:]) | (kinds[1:] == _DIGIT)
        parts = np.flatnonzero(parted & (kinds[:-1] != _SPACE) & (kinds[1:] != _SPACE)) + 1
        plain = np.insert(chars, parts, 32).tobytes().translate(_BLANKS).decode()
        ids = np.array(self._merges.encode_ordinary(plain), "<u4")
        if looked_up:
            between = np.split(ids, np.flatnonzero(ids == self._mark))
            ids = np.concatenate([between[0], *(x for own, rest in zip(looked_up, between[1:], strict=True) for x in (own, rest[1:]))])
        return ids


def _tokenizer_of_worker(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, which outlives them, with the words it knows."""
    state = sys.modules.setdefault("vitrine_worker_state", types.ModuleType("vitrine_worker_state"))
    kept = vars(state).setdefault("tokenizers", {})
    if definition not in kept:
        kept[definition] = WordTokenizer(definition)
    return kept[definition]


def even_windows(sizes: list[int], windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Divide sizes over windows by differencing: the window of each size and the windows' sums."""
    # A partition holds, per window, its sum above the emptiest one and a node that
    # stands for what is in it; merged nodes point to their union.
    parent = list(range(len(sizes)))
    heap = []
    for i, size in enumerate(sizes):
        if windows == 1:
            heap.append((0, i, np.zeros(1, np.int64), np.array([i])))
            continue
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], nodes[-1] = size, i
        heap.append((-size, i, sums, nodes))
    heapq.heapify(heap)
    count = len(sizes)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        both = np.nonzero((nodes >= 0) & (others >= 0))[0]
        nodes = np.where(nodes >= 0, nodes, others)
        for at in both.tolist():
            parent[nodes[at]] = parent[others[at]] = len(parent)
            nodes[at] = len(parent)
            parent.append(len(parent))
        order = np.argsort(sums, kind="stable")
        sums, nodes = sums[order] - sums[order[0]], nodes[order]
        count += 1
        heapq.heappush(heap, (-int(sums[-1]), count, sums, nodes))
    slot = np.zeros(len(parent), np.int64)
    if heap:
        final = heap[0][3]
        slot[final[final >= 0]] = np.nonzero(final >= 0)[0]
    for node in range(len(parent) - 1, -1, -1):
        if parent[node] != node:
            slot[node] = slot[parent[node]]
    window = slot[: len(sizes)]
    return window, np.bincount(window, sizes, windows).astype(np.int64)


def _crumble(pool: list[tuple], capacity: int) -> list[tuple]:
    """Cut the shortest documents' ends of a pool into crumbs, a small share of its tokens."""
    pieces, wanted = [], CRUMB_SHARE * sum(p[2] for p in pool)
    for doc, start, length in sorted(pool, key=lambda p: (p[2], p[0])):
        step = CRUMB_TOKENS if wanted > 0 and length > CRUMB_TOKENS else capacity
        wanted -= length
        pieces += [(doc, start + at, min(step, length - at)) for at in range(0, length, step)]
    return pieces


def pack_pool(pool: list[tuple], capacity: int) -> list[list[tuple]]:
    """Divide (document, start, length) pieces, none above capacity, over near-equal windows."""
    pieces = _crumble(pool, capacity)
    sizes = [p[2] for p in pieces]
    windows = -(-sum(sizes) // capacity)
    while True:
        window, sums = even_windows(sizes, windows)
        if sums.max() <= capacity:
            break
        windows += 1
    packed: list[list[tuple]] = [[] for _ in range(windows)]
    for at, piece in zip(window.tolist(), pieces):
        packed[at].append(piece)
    return [p for p in packed if p]


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` tokens.

    One row for each piece: the document's id, ``sequence_id``, ``offset`` in the
    sequence, ``start`` in the document, ``length``, ``doc_tokens``, ``ids_crc32``
    (of the little-endian 32-bit ids) and, if wanted, the ``ids``.  Every document
    ends with ``end_id``; null and empty texts are that id alone.  Each id of each
    row, repeated rows included, lies in exactly one piece.  No rows give no pieces.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    definition = Path(tokenizer_path).read_text(encoding="utf-8")  # workers needn't reach the file
    schema = f"`{id_col}` {kind}, {_PIECE}" + (", ids array<int>" if with_ids else "")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer_of_worker(definition)
        next_id = TaskContext.get().partitionId() << 33
        pool, held, ids = [], 0, {}

        def rows(sequences: list[list[tuple]]) -> pd.DataFrame:
            nonlocal next_id
            out = []
            for sequence in sequences:
                offset = 0
                for doc, start, length in sequence:
                    key, own = ids[doc]
                    part = own[start : start + length]
                    row = (key, next_id, offset, start, length, len(own), zlib.crc32(part.tobytes()))
                    out.append((*row, part.astype(np.int32)) if with_ids else row)
                    offset += length
                next_id += 1
            names = [id_col, "sequence_id", "offset", "start", "length", "doc_tokens", "ids_crc32", "ids"]
            return pd.DataFrame(out, columns=names[: 7 + with_ids], dtype=object)

        number = 0
        for batch in batches:
            for key, text in zip(batch.iloc[:, 0].astype(object), batch.iloc[:, 1]):
                own = np.append(tokenizer.encode(text or ""), np.uint32(end_id)).astype("<u4")
                ids[number] = (None if pd.isna(key) else key, own)
                full = len(own) // capacity * capacity
                if full:
                    yield rows([[(number, at, capacity)] for at in range(0, full, capacity)])
                if full < len(own):
                    pool.append((number, full, len(own) - full))
                    held += len(own) - full
                else:
                    del ids[number]
                number += 1
                if held >= POOL_WINDOWS * capacity or len(pool) >= POOL_PIECES:
                    yield rows(pack_pool(pool, capacity))
                    pool, held, ids = [], 0, {}
        if pool:
            yield rows(pack_pool(pool, capacity))

    return docs.select(column(docs, id_col), column(docs, text_col)).mapInPandas(run, schema)

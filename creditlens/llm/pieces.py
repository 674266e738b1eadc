"""A public vocabulary of pieces as a tree, and walks along it for many words at once.

Both the language model and the encoder look at every way to cut a word into
pieces. Words are rows of character classes; for each start position all
words step down the tree together until no piece continues.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditlens.llm.words import Spans, mix

# Stands for a space, and begins every word.
SPACE = "▁"
_LAST_CHARACTER = 0x110000
# Characters that a word is cut at; longer ones go on in the next row.
WIDTH = 24


class PieceTree:
    """Nodes are prefixes of pieces; node 0 is the empty one, class 0 any character outside the vocabulary."""

    def __init__(self, pieces: list[str]):
        # Letters that continue a piece come first; the others only begin one.
        continuing = {c for piece in pieces for c in piece[1:]}
        letters = [*sorted(continuing), *sorted({piece[0] for piece in pieces} - continuing)]
        self.classes = np.zeros(_LAST_CHARACTER, np.uint16)
        self.classes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        known: dict[str, int] = {"": 0}
        # Only prefixes that some piece continues need a row of steps; they get the first numbers.
        prefixes = sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        continued = {p[:-1] for p in prefixes}
        inner = sorted(continued, key=lambda p: (len(p), p))
        for prefix in [*inner[1:], *(p for p in prefixes if p not in continued)]:
            known[prefix] = len(known)
        self.n_inner, self.n_continuing = len(inner), len(continuing) + 1
        self.first = np.zeros(len(letters) + 1, np.int32)
        self.next = np.zeros((self.n_inner, self.n_continuing + 1), np.int32)
        for prefix in prefixes:
            row = self.next[known[prefix[:-1]]] if len(prefix) > 1 else self.first
            row[self.classes[ord(prefix[-1])]] = known[prefix]
        self.node_of = np.array([known[p] for p in pieces])
        self.n_nodes = len(known)
        self.longest = max(map(len, pieces))

    def walk(
        self, rows: np.ndarray, lengths: np.ndarray, start: int, step: Callable[[np.ndarray, int, np.ndarray], None]
    ) -> None:
        """Call ``step(words, end, nodes)`` for all prefixes that start at one position.

        ``lengths`` falls, so the words that reach the position come first.
        """
        words = np.arange(np.searchsorted(-lengths, -start, "left"))
        nodes, end = self.first[rows[words, start]], start + 1
        while len(words):
            alive = nodes > 0
            words, nodes = words[alive], nodes[alive]
            step(words, end, nodes)
            more = (nodes < self.n_inner) & (lengths[words] > end)
            words, nodes = words[more], nodes[more]
            nodes = self.next[nodes, np.minimum(rows[words, end] if len(words) else words, self.n_continuing)]
            end += 1


class Characters:
    """The code points of a column of texts; ``first`` is where each text begins and ends."""

    def __init__(self, texts: pa.Array, before: str = ""):
        texts = [before + t for t in pc.fill_null(texts, "").to_pylist()]
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.first = np.cumsum([0, *map(len, texts)])


def distinct_rows(
    classes: np.ndarray, starts: np.ndarray, ends: np.ndarray, characters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Spans of characters without repeats, longest first.

    Returns the classes of each distinct span as a row, its length, a span
    that shows it, and the number of the distinct span for every span.
    """
    hashes = Spans(mix(characters.astype(np.uint64) + np.uint64(1))).hash(starts, ends)
    _, shown, number = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = (ends - starts)[shown]
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    shown, lengths = shown[order], lengths[order]
    at = starts[shown][:, None] + np.arange(lengths.max(initial=0))
    rows = np.where(np.arange(lengths.max(initial=0)) < lengths[:, None], classes[np.minimum(at, len(classes) - 1)], 0)
    return rows, lengths, shown, rank[number]


def read_pieces(model: bytes) -> Iterator[tuple[int, str, float]]:
    """Id, text and score of the ordinary pieces of a SentencePiece file."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    for i in range(processor.get_piece_size()):
        if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i)):
            yield i, processor.id_to_piece(i), processor.get_score(i)

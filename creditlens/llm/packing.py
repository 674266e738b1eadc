"""Packing of tokenised documents into sequences of one length.

Documents longer than a sequence fill whole sequences first. What is left of
each document has some length below the window; the histogram of these
lengths is packed in four steps:

1. Enumerate combinations of two and three lengths that fill a window exactly.
2. Find how often to repeat each one by non-negative least squares.
3. Round the repeats down to what the documents allow.
4. Lay the residual documents end to end, longest first, and cut them where a
   window is full. The last window is cut into lengths that are powers of two.

Documents are read in groups of bounded size; every group is packed on its
own, so no task holds more than one group and nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import slices

WINDOW = 2048
END_OF_DOCUMENT = 1
# Tokens of the documents that are packed together.
GROUP_TOKENS = 8_000_000
# Distinct words whose ids a task remembers.
KNOWN_WORDS = 200_000
# The most frequent lengths; combinations of three hold two of them.
FREQUENT_LENGTHS = 64

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def _token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for."""
    return bytes(_BYTE_OF[sign] for sign in token)


# Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {chr(256 + i): byte for i, byte in enumerate(_OTHERS)}

# Signs that stand for the end of a run and of a word while words are encoded together.
END_OF_RUN, END_OF_WORD = "\x01", "\x02"
# Latin, Greek and Cyrillic; words with later signs are left to the tokenizer itself.
LAST_SIMPLE_SIGN = "\u052f"
# Stands for the empty word: white space beyond ASCII has no tokens either.
EMPTY = "\xa0"
# Bytes of text that are split into words at a time.
SPLIT_BYTES = 2 << 20


class WordTokenizer:
    """Token ids of many texts at once, for vocabularies that ignore white space and case.

    Such a tokenizer never joins words, so each distinct word is encoded once.
    New words are encoded together: a run of letters or signs ends with a mark
    that takes the place of the vocabulary's end-of-word suffix, so the merges
    of bytes give the same tokens as the tokenizer.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        suffix = parsed["model"]["end_of_word_suffix"]
        ranks = {
            _token_bytes(token.removesuffix(suffix)) + END_OF_RUN.encode() * token.endswith(suffix): number
            for token, number in parsed["model"]["vocab"].items()
        }
        self._merge = Encoding(
            "words", pat_str=f"[^{END_OF_RUN}{END_OF_WORD}]+{END_OF_RUN}|{END_OF_WORD}", mergeable_ranks=ranks, special_tokens={}
        )
        self._end_of_word = ranks[END_OF_WORD.encode()]
        runs = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # The normalizer has turned all white space into spaces.
        self._runs = regex.compile(runs.replace(r"\s", f" {END_OF_WORD}"))
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _learn(self, words: list[str]) -> None:
        simple = [w for w in words if max(w) <= LAST_SIMPLE_SIGN and min(w) > END_OF_WORD]
        joined = self._tokenizer.normalizer.normalize_str("".join([w + END_OF_WORD for w in simple]))
        marked = self._runs.sub(f"\\g<0>{END_OF_RUN}", joined).replace(" ", "")
        ids = np.array(self._merge.encode_ordinary(marked), np.uint32)
        ends = np.flatnonzero(ids == self._end_of_word)
        sizes = np.diff(ends, prepend=-1) - 1
        others = sorted(set(words).difference(simple)) if len(simple) < len(words) else []
        by_word = self._encode(others)
        self._known.update(zip([*simple, *others], range(len(self._known), len(self._known) + len(words))))
        self._ids = np.concatenate([self._ids, ids[ids != self._end_of_word], *by_word])
        self._sizes = np.concatenate([self._sizes, sizes, np.array([len(x) for x in by_word], np.int64)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; a null text has none."""
        texts = pc.fill_null(texts, "")
        # Names of special tokens are matched before case is dropped.
        special = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(pa.array(special), "", texts)))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if "" in words:
            # Leading and trailing white space leave empty words.
            words[words.index("")] = EMPTY
        new = [w for w in words if w not in self._known]
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._forget()
            new = words
        if new:
            self._learn(new)

        number = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        begins, sizes = (np.cumsum(self._sizes) - self._sizes)[number], self._sizes[number]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = np.asarray(split.offsets)
        cuts = ends[offsets - offsets[0]]
        out = [ids[lo:hi] for lo, hi in zip(cuts[:-1], cuts[1:])]
        for i in np.flatnonzero(special):
            out[i] = self._encode([texts[i].as_py()])[0]
        return out


def combinations(histogram: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths that add up to ``window``; 0 stands for none.

    Holds every pair of the lengths present, and the triples of two frequent
    lengths with any third.
    """
    present = np.flatnonzero(histogram)
    frequent = present[np.argsort(-histogram[present], kind="stable")[:FREQUENT_LENGTHS]]
    a, b = (x.ravel() for x in np.meshgrid(frequent, frequent))
    triples = np.stack([a, b, window - a - b], 1)
    pairs = np.stack([present, window - present, np.zeros_like(present)], 1)
    found = np.concatenate([pairs, triples[triples[:, 2] > 0]])
    found = found[(histogram[found] > 0)[:, :2].all(1) & ((histogram[found[:, 2]] > 0) | (found[:, 2] == 0))]
    return np.unique(np.sort(found, 1)[:, ::-1], axis=0) if len(found) else np.zeros((0, 3), np.int64)


def repeats(combos: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Whole repeat counts close to the non-negative least-squares fit of the histogram."""
    size = len(histogram)
    if not len(combos):
        return np.zeros(0, np.int64)
    used = combos > 0

    def lengths_of(x: np.ndarray) -> np.ndarray:
        return np.bincount(combos[used], np.repeat(x, used.sum(1)), size)

    # Projected gradient with momentum; the step is safe by the largest row and column sums.
    step = 1 / (3 * lengths_of(np.ones(len(combos))).max())
    x = ahead = np.zeros(len(combos))
    momentum = 1.0
    for _ in range(steps):
        gradient = ((lengths_of(ahead) - histogram)[combos] * used).sum(1)
        new = np.maximum(ahead - step * gradient, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = new + (momentum - 1) / following * (new - x), new, following

    left, counts = histogram.copy(), np.zeros(len(combos), np.int64)
    order = np.argsort(-x, kind="stable")
    # First the rounded fit, then whatever the remaining documents still allow.
    for most in (np.floor(x), np.full(len(x), np.inf)):
        for i in order:
            lengths, times = np.unique(combos[i][used[i]], return_counts=True)
            n = int(min(most[i] - (counts[i] if np.isfinite(most[i]) else 0), (left[lengths] // times).min()))
            if n > 0:
                counts[i] += n
                left[lengths] -= n * times
    return counts


def pack(sizes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Pieces ``(document, start, length, sequence, offset)`` that cover all ``sizes`` tokens."""
    whole, rest = np.divmod(sizes, window)
    docs = np.repeat(np.arange(len(sizes)), whole)
    nth = np.arange(len(docs)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([docs, nth * window, np.full_like(docs, window), np.arange(len(docs)), np.zeros_like(docs)], 1)
    sequence, out = len(docs), [full]

    histogram = np.bincount(rest, minlength=window + 1)
    histogram[0] = 0
    by_length = np.argsort(rest, kind="stable")
    next_doc = np.searchsorted(rest[by_length], np.arange(window + 1))
    combos = combinations(histogram, window)
    counts = repeats(combos, histogram)
    for lengths, n in zip(combos[counts > 0], counts[counts > 0]):
        offset = 0
        for length in lengths[lengths > 0]:
            chosen = by_length[next_doc[length] : next_doc[length] + n]
            next_doc[length] += n
            columns = [chosen, whole[chosen] * window, np.full(n, length), sequence + np.arange(n), np.full(n, offset)]
            out.append(np.stack(columns, 1))
            offset += length
        sequence += n

    ends = np.searchsorted(rest[by_length], np.arange(window + 1), "right")
    residual = [by_length[next_doc[n] : ends[n]] for n in range(window, 0, -1)]
    residual = np.concatenate(residual)
    stops = np.cumsum(rest[residual])
    total = int(stops[-1]) if len(stops) else 0
    # Sequence borders: every window, then powers of two down the last, partial one.
    tail = total % window
    parts = [1 << b for b in range(window.bit_length(), -1, -1) if tail >> b & 1]
    borders = np.concatenate([np.arange(total // window + 1) * window, total - tail + np.cumsum(parts, dtype=np.int64)])
    cuts = np.unique(np.concatenate([borders, stops]))
    begin, end = cuts[:-1], cuts[1:]
    at = np.searchsorted(stops, begin, "right")
    doc = residual[at]
    within = np.searchsorted(borders, begin, "right") - 1
    start = whole[doc] * window + begin - (stops[at] - rest[doc])
    out.append(np.stack([doc, start, end - begin, sequence + within, begin - borders[within]], 1))
    return np.concatenate(out)


def _packed(ids: list, tokens: list[np.ndarray], window: int, first: int) -> Iterator[pa.RecordBatch]:
    pieces = pack(np.array([len(t) for t in tokens], np.int64), window)
    for lo in range(0, len(pieces), 4096):
        doc, start, length, sequence, offset = pieces[lo : lo + 4096].T
        content = [tokens[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([ids[d] for d in doc], pa.int64()),
                pa.array(start),
                pa.array(length),
                pa.array(content, pa.binary()),
                pa.array([len(tokens[d]) for d in doc], pa.int64()),
                pa.array(sequence + first),
                pa.array(offset),
            ],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of at most ``window`` tokens.

    ``tokenizer`` is the JSON definition of a vocabulary that ignores white
    space and case. Every document ends with token 1. Returns one row per
    piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Sequences hold ``window`` tokens; the last
    few of each group are shorter, at powers of two.

    Null and empty texts are the end token alone. Rows with a null or repeated
    id are documents of their own. Other columns are not read.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordTokenizer(tokenizer), np.array([END_OF_DOCUMENT], np.uint32)
        # Sequence numbers are unique across tasks: the task, then a running number.
        ids, tokens, held, first = [], [], 0, TaskContext.get().partitionId() << 40
        for part in slices(batches, "text", SPLIT_BYTES):
            ids += part.column("doc_id").to_pylist()
            tokens += [np.concatenate([t, end]) for t in encoder.encode(part.column("text"))]
            held += sum(map(len, tokens[-part.num_rows :]))
            if held >= group_tokens:
                yield from _packed(ids, tokens, window, first)
                ids, tokens, held, first = [], [], 0, first + held
        yield from _packed(ids, tokens, window, first)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, PIECE_SCHEMA)

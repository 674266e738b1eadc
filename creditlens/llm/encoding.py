"""SentencePiece encoding and decoding by a parallel scan in max-plus algebra.

The best segmentation maximises the sum of piece scores. No piece of the
vocabulary crosses from a word to the space before the next one, so ordinary
texts fall into words, and each distinct word is solved once, many at a time.

A stretch of any length, be it a word without end or a giant document, is cut
into chunks. What a chunk needs to know of the one before is how many of its
first characters the last piece there covers. For every such boundary state a
chunk yields its best scores towards every state at its end: a transfer
matrix. Matrices are combined associatively, in a logarithmic number of steps,
into the best scores at all boundaries. With the boundary states settled,
every chunk is traced back on its own.

The chunks of a giant document are rows: several tasks compute their matrices,
only these few numbers meet in one place, and several tasks trace them back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import slices, work_table
from creditlens.llm.pieces import SPACE, WIDTH, Characters, PieceTree, distinct_rows, read_pieces

# Texts with more characters are encoded in parts by several tasks.
PART_CHARACTERS = 1 << 20
# Characters of a long stretch whose matrices are held at a time.
BLOCK_CHARACTERS = 2048 * WIDTH
UNKNOWN_SCORE = -40.0
_FIRST_BYTE = "<0x00>"


def _combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus products of pairs of matrices."""
    out = np.full_like(a, -np.inf)
    for k in range(a.shape[-1]):
        np.maximum(out, a[:, :, k, None] + b[:, None, k, :], out=out)
    return out


def _product(matrices: np.ndarray) -> np.ndarray:
    """Max-plus product of all matrices in their order."""
    while len(matrices) > 1:
        paired = len(matrices) // 2 * 2
        matrices = np.concatenate([_combined(matrices[:paired:2], matrices[1:paired:2]), matrices[paired:]])
    return matrices[0]


def _settled(transfer: np.ndarray, enter: int, leave: int) -> np.ndarray:
    """States at all boundaries of neighbouring chunks on the best path between two states."""
    n, span, prefix = len(transfer), 1, transfer
    while span < n - 1:
        prefix = np.concatenate([prefix[:span], _combined(prefix[:-span], prefix[span:])])
        span *= 2
    state = np.full(n + 1, enter)
    state[n] = leave
    for i in range(n - 1, 0, -1):
        state[i] = (prefix[i - 1, enter] + transfer[i, :, state[i + 1]]).argmax()
    return state


def _word_starts(codes: np.ndarray) -> np.ndarray:
    """Which characters are a space behind another character."""
    space = codes == ord(" ")
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[:1] = False
    return starts


class Encoder:
    """Ids of texts and texts of ids, for the content of a SentencePiece file.

    Scores of a file of merges are ranks; they are turned into the log
    probabilities of Zipf's law. Characters without a piece become bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        ids, pieces, scores = zip(*read_pieces(model))
        scores = np.array(scores)
        if (scores == np.round(scores)).all():
            scores = -np.log(2 - scores)
        self.tree = PieceTree(list(pieces))
        self.score, self.id_of = np.zeros(self.tree.n_nodes), np.full(self.tree.n_nodes, -1)
        self.score[:] = -np.inf
        self.score[self.tree.node_of], self.id_of[self.tree.node_of] = scores, ids
        processor = SentencePieceProcessor(model_proto=model)
        self.first_byte = processor.piece_to_id(_FIRST_BYTE)
        self.content = [b""] * processor.get_piece_size()
        for i, piece in zip(ids, pieces):
            self.content[i] = piece.replace(SPACE, " ").encode()
        for b in range(256):
            self.content[self.first_byte + b] = bytes([b])

    def _solve(self, rows: np.ndarray, lengths: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best score of every position, and begin and node of the piece that ends there.

        Pieces begin inside the first ``WIDTH`` characters, from ``entry`` on.
        """
        size = (rows.shape[1] + 1, len(rows))
        best, begin, node = np.full(size, -np.inf), np.zeros(size, np.int32), np.zeros(size, np.int32)
        best[entry, np.arange(len(rows))] = 0
        for start in range(min(WIDTH, rows.shape[1])):
            reached = best[start]

            def step(words: np.ndarray, end: int, nodes: np.ndarray) -> None:
                score = reached[words] + (self.score[nodes] if nodes is not None else UNKNOWN_SCORE)
                better = score > best[end, words]
                words = words[better]
                best[end, words], begin[end, words] = score[better], start
                node[end, words] = nodes[better] if nodes is not None else 0

            step(np.arange(np.searchsorted(-lengths, -start, "left")), start + 1, None)
            self.tree.walk(rows, lengths, start, step)
        return best, begin, node

    def _traced(self, rows: np.ndarray, lengths: np.ndarray, entry: np.ndarray, leave: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, begin and node (0: no piece) of all pieces between two positions, in order."""
        _, begin, node = self._solve(rows, lengths, entry)
        words, at, found = np.arange(len(rows)), leave.copy(), []
        while len(words := words[at[words] > entry[words]]):
            nodes = node[at[words], words]
            at[words] = begin[at[words], words]
            found.append((words, at[words], nodes))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        row, start, nodes = map(np.concatenate, zip(*found))
        order = np.lexsort((start, row))
        return row[order], start[order], nodes[order]

    def _rows(self, classes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``size`` characters as rows, each with the characters that its last piece may reach."""
        starts, width = np.arange(0, size, WIDTH), WIDTH + self.tree.longest - 1
        padded = np.concatenate([classes, np.zeros(width, classes.dtype)])
        return padded[starts[:, None] + np.arange(width)], np.minimum(len(classes) - starts, width)

    def _transfers(self, classes: np.ndarray, size: int) -> np.ndarray:
        """Transfer matrices of the rows of the first ``size`` characters."""
        rows, lengths = self._rows(classes, size)
        n, states = len(rows), self.tree.longest
        # Only states that some piece of the row before leads to are searched.
        reach = np.zeros(n, np.int64)

        def step(words: np.ndarray, end: int, nodes: np.ndarray) -> None:
            reach[words[self.score[nodes] > -np.inf]] = max(end - WIDTH, 0)

        for start in range(WIDTH - states + 1, WIDTH):
            before = reach.copy()
            self.tree.walk(rows, lengths, start, step)
            np.maximum(reach, before, out=reach)
        searched = np.append(states, reach[:-1] + 1)
        row = np.repeat(np.arange(n), searched)
        state = np.arange(len(row)) - np.repeat(np.cumsum(searched) - searched, searched)
        best, _, _ = self._solve(rows[row], lengths[row], state)
        transfer = np.full((n, states, states), -np.inf)
        transfer[row, state] = best[WIDTH:].T
        # The last row may have fewer characters of its own.
        own, last = size - (n - 1) * WIDTH, row == n - 1
        transfer[-1, state[last]] = best[own : own + states, last].T
        return transfer

    def _blocks(self, classes: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, int]]:
        """Start, classes and own characters of the blocks of a stretch."""
        for lo in range(0, size, BLOCK_CHARACTERS):
            hi = min(lo + BLOCK_CHARACTERS, size)
            yield lo, classes[lo : hi + self.tree.longest - 1], hi - lo

    def _stretch(self, classes: np.ndarray, size: int) -> np.ndarray:
        """Transfer matrix of the first ``size`` characters."""
        return _product(np.stack([_product(self._transfers(part, own)) for _, part, own in self._blocks(classes, size)]))

    def _trace(self, classes: np.ndarray, size: int, enter: int = 0, leave: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Begin and node of the pieces of the first ``size`` characters between two boundary states."""
        blocks, found = list(self._blocks(classes, size)), []
        border = np.array([enter, leave])
        if len(blocks) > 1:
            border = _settled(np.stack([self._stretch(part, own) for _, part, own in blocks]), enter, leave)
        for (start, part, own), first, last in zip(blocks, border[:-1], border[1:]):
            rows, lengths = self._rows(part, own)
            state = _settled(self._transfers(part, own), first, last)
            ends = np.minimum(WIDTH, own - np.arange(0, own, WIDTH)) + state[1:]
            row, begin, node = self._traced(rows, lengths, state[:-1], ends)
            found.append((start + row * WIDTH + begin, node))
        begin, node = map(np.concatenate, zip(*found))
        return begin, node

    def _classes(self, codes: np.ndarray) -> np.ndarray:
        """Classes of characters; a space is written as the sign that begins words."""
        classes = self.tree.classes[codes]
        classes[codes == ord(SPACE)] = 0
        classes[codes == ord(" ")] = self.tree.classes[ord(SPACE)]
        return classes

    def _ids(self, characters: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces, and how many each has: a character without a piece becomes its bytes."""
        ids, sizes = self.id_of[node], np.ones(len(node), np.int64)
        unknown = node == 0
        if unknown.any():
            spelled = [np.frombuffer(chr(c).encode("utf-8", "replace"), np.uint8) for c in characters[unknown]]
            sizes[unknown] = [len(s) for s in spelled]
            ids = np.repeat(ids, sizes)
            ids[np.repeat(unknown, sizes)] = self.first_byte + np.concatenate(spelled).astype(np.int64)
        return ids, sizes

    def _encode_words(
        self, codes: np.ndarray, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of neighbouring words, and where those of each word begin and end."""
        long = ends - starts > WIDTH
        short = np.flatnonzero(~long)
        rows, lengths, shown, number = distinct_rows(classes, starts[short], ends[short], codes)
        row, begin, node = self._traced(rows, lengths, np.zeros(len(rows), np.int64), lengths)
        solved = [(row, starts[short][shown][row] + begin, node)]
        of_word = np.zeros(len(starts), np.int64)
        of_word[short] = number
        n_rows = len(rows)
        for word in np.flatnonzero(long):
            begin, node = self._trace(classes[starts[word] : ends[word]], ends[word] - starts[word])
            solved.append((np.full(len(begin), n_rows), starts[word] + begin, node))
            of_word[word], n_rows = n_rows, n_rows + 1
        row, begin, node = map(np.concatenate, zip(*solved))
        ids, sizes = self._ids(codes[begin], node)
        first = np.searchsorted(np.repeat(row, sizes), np.arange(n_rows + 1))
        sizes = np.diff(first)[of_word]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids[np.repeat(first[:-1][of_word] - total[:-1], sizes) + np.arange(total[-1])], total

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text, with the space that starts a document."""
        found = Characters(texts, before=" ")
        border = _word_starts(found.codes)
        border[found.first[:-1]] = True
        starts = np.flatnonzero(border)
        ends = np.append(starts[1:], len(found.codes))
        ids, total = self._encode_words(found.codes, self._classes(found.codes), starts, ends)
        cuts = total[np.searchsorted(starts, found.first)]
        return [ids[lo:hi] for lo, hi in zip(cuts[:-1], cuts[1:])]

    def transfer(self, codes: np.ndarray, size: int) -> np.ndarray:
        """Transfer matrix of the first ``size`` characters; those behind them belong to the next chunk.

        All paths meet where a word begins, so whole words inside the chunk
        favour none of them and are left out.
        """
        classes, words = self._classes(codes), np.flatnonzero(_word_starts(codes[:size]))
        if not len(words):
            return self._stretch(classes, size)
        head, tail = self._stretch(classes[: words[0]], words[0]), self._stretch(classes[words[-1] :], size - words[-1])
        # No piece reaches over the border.
        head[:, 1:] = -np.inf
        return _product(np.stack([head, tail]))

    def encode_chunk(self, codes: np.ndarray, size: int, enter: int, leave: int) -> np.ndarray:
        """Ids of the first ``size`` characters between two boundary states."""
        classes, words = self._classes(codes), np.flatnonzero(_word_starts(codes[:size]))
        if not len(words):
            begin, node = self._trace(classes, size, enter, leave)
            return self._ids(codes[begin], node)[0]
        first, last = words[0], words[-1]
        begin, node = self._trace(classes[:first], first, enter)
        head = self._ids(codes[begin], node)[0]
        inner, _ = self._encode_words(codes, classes, words[:-1], words[1:])
        begin, node = self._trace(classes[last:], size - last, 0, leave)
        return np.concatenate([head, inner, self._ids(codes[last + begin], node)[0]])

    def decode(self, ids: np.ndarray, begins: bool = True) -> str:
        """The text that ``encode`` was given."""
        text = b"".join([self.content[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if begins else text


def _chunk_rows(size: int, overlap: int):
    """Cut texts every ``size`` characters; chunks also show the first characters of the next one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                text = " " + text
                for part, at in enumerate(range(0, len(text), size)):
                    row = {"text_number": key, "doc_id": doc_id, "part": part, "size": min(size, len(text) - at)}
                    yield pa.RecordBatch.from_pylist([row | {"text": text[at : at + size + overlap]}], schema=_CHUNKS)

    return rows


_CHUNKS = pa.schema(
    {"text_number": pa.int64(), "doc_id": pa.int64(), "part": pa.int32(), "size": pa.int32(), "text": pa.string()}
)


def _boundary_states(table: pa.Table) -> pa.Table:
    """The states in which the best path enters and leaves each chunk of one text."""
    table = table.sort_by("part")
    matrices = np.array(table.column("transfer").to_pylist())
    states = int(round(matrices.shape[1] ** 0.5))
    state = _settled(matrices.reshape(-1, states, states), 0, 0)
    return table.select(["text_number", "part"]).append_column("enter", pa.array(state[:-1], pa.int32())).append_column(
        "leave", pa.array(state[1:], pa.int32())
    )


def _encode_giants(texts: DataFrame, encoder: Broadcast, part_characters: int) -> DataFrame:
    """Ids of texts that several tasks share, one row for each chunk."""
    size = -(-part_characters // WIDTH) * WIDTH
    numbered = texts.select(F.monotonically_increasing_id().alias("text_number"), "doc_id", "text")
    cut = numbered.mapInArrow(
        _chunk_rows(size, encoder.value.tree.longest - 1), "text_number long, doc_id long, part int, size int, text string"
    )
    # Written once: the numbers of the texts must not change between the two passes.
    chunks = work_table(cut.repartition("text_number", "part"), "text-chunks")

    def characters(batch: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray]]:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            yield row.select([n for n in row.schema.names if n != "text"]).to_pylist()[0], Characters(row.column("text")).codes

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, codes in characters(batch):
                matrix = encoder.value.transfer(codes, row["size"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "text_number": pa.array([row["text_number"]], pa.int64()),
                        "part": pa.array([row["part"]], pa.int32()),
                        "transfer": pa.array([matrix.ravel()], pa.list_(pa.float64())),
                    }
                )

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, codes in characters(batch):
                found = encoder.value.encode_chunk(codes, row["size"], row["enter"], row["leave"])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([row["doc_id"]], pa.int64()),
                        "text_number": pa.array([row["text_number"]], pa.int64()),
                        "part": pa.array([row["part"]], pa.int32()),
                        "n_tokens": pa.array([len(found)], pa.int64()),
                        "ids": pa.array([found.astype(np.int32)], pa.list_(pa.int32())),
                    }
                )

    matrices = chunks.mapInArrow(transfers, "text_number long, part int, transfer array<double>")
    states = matrices.groupBy("text_number").applyInArrow(
        _boundary_states, "text_number long, part int, enter int, leave int"
    )
    return chunks.join(states, ["text_number", "part"]).mapInArrow(ids, _ENCODED)


_ENCODED = "doc_id long, text_number long, part int, n_tokens long, ids array<int>"


def encode_documents(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", part_characters: int = PART_CHARACTERS
) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``text_number``, ``part``, ``n_tokens`` and ``ids``.

    Texts up to ``part_characters`` long give one row, part 0, without a
    ``text_number``. Longer ones are cut every so many characters, wherever
    that is, and encoded by several tasks; their ids are those of their parts
    in order. The number tells giant texts with the same id apart. A task holds
    one such part at a time, so its memory does not grow with the text.

    Null and empty texts give a row with the space that begins every document.
    An empty table gives no rows. Other columns are not read.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = encoder.value.encode(batch.column("text"))
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
            n = batch.num_rows
            columns = [batch.column("doc_id"), pa.nulls(n, pa.int64()), pa.array(np.zeros(n, np.int32)), pa.array(np.diff(ends)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_number", "part", "n_tokens", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    giant = F.length("text") > part_characters
    return texts.where(~giant).mapInArrow(rows, _ENCODED).union(_encode_giants(texts.where(giant), encoder, part_characters))


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of :func:`encode_documents` with their ``text``."""
    encoder = encoded.sparkSession.sparkContext.broadcast(Encoder(model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                encoder.value.decode(ids.values.to_numpy(), part == 0)
                for ids, part in zip(batch.column("ids"), batch.column("part").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    columns = encoded.select("doc_id", "text_number", "part", "n_tokens", "ids")
    return columns.mapInArrow(rows, f"{_ENCODED}, text string")

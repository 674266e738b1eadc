"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is the set of its five-word shingles; its sketch holds the ``k``
smallest shingle hashes. Two similar documents share most of their sketch.

1. Documents with equal sets collapse to one representative.
2. Every retained value is an inverted list of the representatives that hold
   it. A document enters the lists of its rarest values only. Two sketches
   that must overlap in ``c`` of ``k`` values share one of their ``k - c + 1``
   rarest ones, so no similar pair is lost, while a common opening or a
   frequent passage brings nobody together. Lists with the same members
   count once.
3. Inside a list the sketches of the unions estimate all similarities at
   once. A list longer than a block is cut into blocks, and every two blocks
   meet in a task of their own. What leaves a task is a tree for each group
   of similar members, never all their pairs.
4. The exact Jaccard similarity of the full sets confirms every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import KeyFilter, key_bitmap, rows_with_ids, slices, work_table
from creditlens.llm.components import connected_components
from creditlens.llm.words import Spans, Words, mix

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Values of a sketch that serve as inverted lists, and how many of them two
# similar documents have in common at least. 48 are expected at the threshold;
# fewer than 32 come once in a million such pairs.
LIST_VALUES = 64
LEAST_COMMON = 32
# Values of a sketch that estimates compare. Sets of up to this size are
# compared whole; for larger ones the standard error is below 0.014.
SKETCH_SIZE = 1024
ESTIMATE_MARGIN = 0.06
# Members of a list that are compared with each other in one task.
BLOCK_SIZE = 1024
# Values of a block that are counted at a time.
COLUMNS = 2048

_END = np.uint64(2**64 - 1)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts are one shingle."""
    words = Words(texts, lower=True)
    spans = Spans(words.hashes())
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        if lo == hi:
            yield np.zeros(0, np.uint64)
        else:
            at = np.arange(lo, max(hi - SHINGLE_WORDS, lo) + 1)
            yield np.unique(spans.hash(at, np.minimum(at + SHINGLE_WORDS, hi)))


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = list(_shingle_sets(part.column("text")))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([s[:LIST_VALUES].tobytes() for s in sets], pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_sum", "set_check", "sketch"],
        )


def _list_rows(shared: KeyFilter | None):
    """One row per retained value, or per value that ``shared`` may hold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = batch.column("sketch")
            sizes = np.array([len(s) // 8 for s in sketches.to_pylist()], np.int64)
            values = np.frombuffer(b"".join(sketches.to_pylist()), np.int64)
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), sizes)
            if shared is not None:
                keep = shared.may_contain(values)
                values, ids = values[keep], ids[keep]
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(ids)], ["value", "doc_id"])

    return rows


def _set_rows(wanted: KeyFilter):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids = part.column("doc_id").to_numpy()
            part = part.filter(pa.array(wanted.may_contain(mix(ids.view(np.uint64)).view(np.int64))))
            if part.num_rows:
                sets = [s.tobytes() for s in _shingle_sets(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return rows


def _mixed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy().view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(mix(ids).view(np.int64))], ["key"])


def _common_values(sketches: list[np.ndarray]) -> np.ndarray:
    """How many values every two sketches have in common."""
    n = len(sketches)
    owner = np.repeat(np.arange(n), [len(s) for s in sketches])
    _, column, count = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    rank = np.cumsum(count > 1) - 1  # values of a single document are in no pair
    shared = count[column] > 1
    owner, column = owner[shared], rank[column[shared]]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [lo, lo + COLUMNS])
        held = np.zeros((n, min(COLUMNS, int(column[b - 1]) - lo + 1)), np.float32)
        held[owner[a:b], column[a:b] - lo] = 1
        common += held @ held.T
    return common


def _union_values(sketches: list[np.ndarray], whole: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Distinct values of every two sketches up to the point that both sketches reach."""
    reach = np.array([_END if all_of_it else s[-1] for s, all_of_it in zip(sketches, whole)])
    within = np.array([np.searchsorted(s, reach, "right") for s in sketches])
    return within + within.T - common


def _trees(linked: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The group of each member of a graph, and one tree of links for each group."""
    group, links = np.full(len(linked), -1), []
    for root in np.flatnonzero(linked.any(axis=1)).tolist():
        if group[root] >= 0:
            continue
        group[root], reached = root, [root]
        while reached:
            node = reached.pop()
            new = np.flatnonzero(linked[node] & (group < 0))
            group[new] = root
            links += [(node, other) for other in new.tolist()]
            reached += new.tolist()
    return np.where(group < 0, np.arange(len(group)), group), links


def _similar_members(ids: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray]) -> list[tuple[int, int, bool]]:
    """Pairs that connect all similar members of a list; the flag tells whether whole sets were compared."""
    if len(ids) < 2:
        return []
    whole = sizes <= SKETCH_SIZE
    exact = whole[:, None] & whole
    common = _common_values(sketches)
    similarity = common / _union_values(sketches, whole, common)
    # Whole sets need no estimate, and 0.75 is a binary fraction, so their comparison is exact.
    margin = np.where(exact, 0, ESTIMATE_MARGIN)
    least = SIMILARITY_PERCENT / 100
    linked = similarity >= least + margin
    np.fill_diagonal(linked, False)
    group, links = _trees(linked)
    unsure = np.triu((similarity >= least - margin) & (group[:, None] != group), 1)
    links += np.argwhere(unsure).tolist()
    return [(int(ids[a]), int(ids[b]), bool(exact[a, b])) for a, b in links]


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each list; the rows of a list (or of two blocks of it) follow each other."""

    def pairs_of(rows: pa.Table) -> list[tuple[int, int, bool]]:
        sketches = [np.frombuffer(s, np.uint64) for s in rows.column("sketch").to_pylist()]
        return _similar_members(rows.column("doc_id").to_numpy(), rows.column("n_shingles").to_numpy(), sketches)

    def result(pairs: list[tuple[int, int, bool]]) -> pa.RecordBatch:
        a, b, exact = zip(*pairs) if pairs else ((), (), ())
        low, high = np.minimum(a, b).astype(np.int64), np.maximum(a, b).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(exact, pa.bool_())], ["a", "b", "exact"])

    open_list = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if open_list is not None:
            rows = pa.concat_tables([open_list, rows])
        keys = np.stack([rows.column(c).to_numpy() for c in ("value", "block_a", "block_b")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        yield result([pair for lo, hi in zip(cuts, cuts[1:]) for pair in pairs_of(rows.slice(lo, hi - lo))])
        open_list = rows.slice(cuts[-1])
    if open_list is not None:
        yield result(pairs_of(open_list))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
            union = len(np.unique(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])))
            common = (len(a) + len(b)) // 8 - union
            keep.append(100 * common >= SIMILARITY_PERCENT * union)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _rarest_values(classes: DataFrame, filter_log2_bits: int) -> DataFrame:
    """The lists that each document enters, as ``(value, doc_id)``: its rarest values that others hold too.

    A set of up to 48 shingles and all sets similar to it lie whole in their
    sketches, so their overlap is known exactly.
    """
    held = classes.select("doc_id", "sketch")
    counts = work_table(
        held.mapInArrow(_list_rows(None), "value long, doc_id long")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("held_by"))
        .where("held_by > 1"),
        "shared-values",
    )
    shared = KeyFilter(key_bitmap(counts, "value", filter_log2_bits), filter_log2_bits)
    size = F.least("n_shingles", F.lit(LIST_VALUES))
    whole = F.col("n_shingles") * 100 <= LIST_VALUES * SIMILARITY_PERCENT
    entered = F.when(whole, F.floor(size * (100 - SIMILARITY_PERCENT) / 100)).otherwise(size - LEAST_COMMON) + 1
    own = (
        held.mapInArrow(_list_rows(shared), "value long, doc_id long")
        .join(counts, "value")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("held_by", "value"))).alias("held"))
    )
    # Values that nobody else holds are the rarest; they bring nobody together.
    rest = F.greatest(entered - (size - F.size("held")), F.lit(0)).cast("int")
    return own.join(classes.select("doc_id", "n_shingles"), "doc_id").select(
        "doc_id", "n_shingles", F.explode(F.slice("held", F.lit(1), rest)["value"]).alias("value")
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Rows of long lists once for each pair of blocks that they take part in."""
    blocks = F.ceil(F.col("members") / BLOCK_SIZE).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    return (
        members.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select("value", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "doc_id", "n_shingles")
    )


def _links(texts: DataFrame, classes: DataFrame, filter_log2_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all documents whose sets are similar."""
    entered = work_table(_rarest_values(classes, filter_log2_bits), "list-members")
    lists = work_table(
        entered.groupBy("value")
        .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("together"))
        .where("members > 1")
        .groupBy("members", "together")
        .agg(F.min("value").alias("value"))
        .drop("together"),
        "distinct-lists",
    )
    members = work_table(entered.join(lists, "value"), "distinct-list-members")

    ids = members.select("doc_id").distinct()
    wanted = KeyFilter(key_bitmap(ids.mapInArrow(_mixed_ids, "key long"), "key", filter_log2_bits), filter_log2_bits)
    found = texts.where("doc_id is not null").mapInArrow(_set_rows(wanted), "doc_id long, shingles binary")
    sets = work_table(found.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingle-sets")

    key = ["value", "block_a", "block_b"]
    sketches = sets.select("doc_id", F.substring("shingles", 1, 8 * SKETCH_SIZE).alias("sketch"))
    pairs = work_table(
        _blocks(members)
        .join(sketches, "doc_id")
        .repartition(*key)
        .sortWithinPartitions(*key, "doc_id")
        .mapInArrow(_similar_pairs, "a long, b long, exact boolean")
        .distinct(),
        "similar-pairs",
    )
    estimated = pairs.where("not exact").select("a", "b")
    for side in ("a", "b"):
        estimated = estimated.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return pairs.where("exact").select("a", "b").union(estimated.mapInArrow(_confirmed, "a long, b long"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_log2_bits: int = 26
) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of 0.75 or more.

    Shingles are five words in a row of the text with A-Z in lower case; a
    shorter text is one shingle. Returns one row per document: ``doc_id``,
    ``n_shingles`` (size of its set), ``component_id`` (smallest id reachable
    over links) and ``kept`` (whether it is that document).

    Null, empty and blank texts have no shingles and no links. Rows that
    repeat an id count as one document. Rows without an id have no links and
    stay. An empty table gives an empty result. Other columns are not read.

    Work grows with the number of documents, and for documents that resemble
    many others with the length of their lists. ``filter_log2_bits`` bounds
    the bitmaps that tell tasks which values and documents matter (8 MB by
    default); a fuller one lets more rows through and never changes the result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = work_table(
        texts.mapInArrow(
            _sketch_rows, "doc_id long, n_shingles long, set_sum long, set_check long, sketch binary"
        ),
        "text-sketches",
    )
    same_set = ["n_shingles", "set_sum", "set_check"]
    classes = work_table(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min_by("sketch", "doc_id").alias("sketch"), F.min("doc_id").alias("doc_id")),
        "text-classes",
    )
    roots = connected_components(_links(texts, classes, filter_log2_bits))
    # Written first, so that Spark can split the join where one text has very many copies.
    by_class = work_table(
        classes.join(roots, classes["doc_id"] == roots["node"], "left").select(
            *same_set, F.coalesce("root", "doc_id").alias("component_id")
        ),
        "components-of-classes",
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.select("doc_id", *same_set).join(by_class, same_set, "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged."""
    found = near_duplicates(docs, id_col, text_col)
    return rows_with_ids(docs, found.where("kept").select("doc_id"), id_col)

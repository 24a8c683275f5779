"""SimHash near-duplicates found by hashing the balls around fingerprints.

Two fingerprints at most r bits apart have a common point at most r/2 bits from
each.  So every fingerprint emits all its variants within half the radius, and
only fingerprints that meet in a variant are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.llm.components import connected_components
from kopilka.llm.tables import corpus_table, shuffle_partitions
from kopilka.plans.common import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Hashes whose bits are counted at once, which bounds the memory for very long texts.
_COUNTED_AT_ONCE = 1 << 15
# Links that a task holds to leave out repeated ones.
_GATHERED_LINKS = 1 << 20


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    Words are runs without ASCII white space, and A-Z count as a-z.  A bit is
    set if it is set in more than half of the shingles' hashes.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in zip(*(tokens[i:] for i in range(width)))),
                         dtype="<u8", count=len(tokens) - width + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _COUNTED_AT_ONCE):
        part = hashes[start:start + _COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of every row's whole text, as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(found.view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fp"))


def _spanning_links(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> np.ndarray:
    """Near pairs (a, b) that connect, within each key, all fingerprints that any near pairs connect.

    Rows are sorted by key and fingerprint.  A group of n connected fingerprints gives n - 1 pairs.
    """
    root, step, chosen = np.arange(len(keys)), 1, [np.empty((0, 2), dtype=np.int64)]
    while step < len(keys) and (same := keys[step:] == keys[:-step]).any():
        i = np.flatnonzero(same)
        i = i[(root[i] != root[i + step]) & (np.bitwise_count(fps[i] ^ fps[i + step]) <= max_bits)]
        while len(i):
            # one pair for each tree that joins another with a smaller root, until every pair is in one tree
            low, high = np.minimum(root[i], root[i + step]), np.maximum(root[i], root[i + step])
            joined, first = np.unique(high, return_index=True)
            root[joined] = low[first]
            while ((further := root[root]) != root).any():
                root = further
            chosen.append(np.column_stack([i[first], i[first] + step]))
            i = i[root[i] != root[i + step]]
        step += 1
    return fps[np.concatenate(chosen)].view(np.int64)


def _near_in_runs(batches: Iterator[pa.RecordBatch], max_bits: int, crowded: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect near fingerprints which share a key; rows arrive sorted by key.

    A key with more than ``crowded`` fingerprints isn't compared: its
    fingerprints come out as (fp, null).  Fingerprints meet in many keys, so links are
    gathered and each is given once for so many.
    """
    held = np.empty((0, 2), dtype=np.int64)
    seen_crowd = False
    gathered: list[np.ndarray] = []

    def given() -> Iterator[pa.RecordBatch]:
        if gathered:
            pairs = np.unique(np.concatenate(gathered), axis=0)
            gathered.clear()
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def finished(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]])
        sizes = np.diff(np.r_[starts, len(rows)])
        of_row = np.repeat(sizes, sizes)
        if (many := rows[of_row > crowded, 1]).size:
            yield pa.RecordBatch.from_arrays([pa.array(many), pa.nulls(len(many), pa.int64())], names=["a", "b"])
        few = rows[(of_row > 1) & (of_row <= crowded)]
        few = few[np.lexsort((few[:, 1], few[:, 0]))]
        if len(found := _spanning_links(few[:, 0], few[:, 1].view(np.uint64), max_bits)):
            gathered.append(found)
        if sum(map(len, gathered)) > _GATHERED_LINKS:
            yield from given()

    for batch in batches:
        rows = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        if not len(rows):
            continue
        rows = np.concatenate([held, rows])
        last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
        open_run = rows[last:]
        if seen_crowd and last > 0:
            # the run that was let out early ends in this batch
            first_end = int(np.searchsorted(rows[:, 0], rows[0, 0], side="right"))
            yield from _crowd(rows[:first_end])
            rows, last, seen_crowd = rows[first_end:], last - first_end, False
        yield from finished(rows[:last])
        if len(open_run) > crowded:
            # more rows of this key may follow: let these out now, and keep only enough to know that it is crowded
            yield from _crowd(open_run)
            open_run, seen_crowd = open_run[:1], True
        held = open_run
    yield from _crowd(held) if seen_crowd else finished(held)
    yield from given()


def _crowd(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays([pa.array(rows[:, 1]), pa.nulls(len(rows), pa.int64())], names=["a", "b"])


def _flips(bits: list[int], radius: int) -> list[int]:
    """Masks that flip at most ``radius`` of the given bits."""
    return [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)]


def _ball(max_bits: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks (kept, flipped) that turn a fingerprint into the variants by which near ones meet.

    The 64 bits are cut into blocks, and each block is left out in turn.  Of at
    most ``max_bits`` differing bits some block holds at least one in
    ``blocks``, rounded up, so only the others count for the radius of the ball.
    The left-out bits hold the block's number instead.  With one block nothing
    is left out, and the variants are the plain ball.
    """
    full = (1 << 64) - 1
    if blocks == 1:
        flipped = _flips(list(range(64)), max_bits // 2)
        return np.full(len(flipped), full, dtype=np.uint64), np.array(flipped, dtype=np.uint64)
    others = max_bits + -max_bits // blocks
    kept, flipped = [], []
    for number in range(blocks):
        low, high = 64 * number // blocks, 64 * (number + 1) // blocks
        masks = _flips([b for b in range(64) if not low <= b < high], (others + 1) // 2)
        kept += [full ^ (1 << high) - (1 << low)] * len(masks)
        flipped += [m | number << low for m in masks]
    return np.array(kept, dtype=np.uint64), np.array(flipped, dtype=np.uint64)


def _variants(fps: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """(key, fp): every variant of every fingerprint, sorted by key within partitions that hold whole keys."""
    parts = shuffle_partitions(fps.sparkSession)
    kept, flipped = _ball(max_bits, blocks)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                fp = batch.column(0).slice(start, 1024).to_numpy().view(np.uint64)
                keys = (fp[:, None] & kept) ^ flipped
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)),
                                                  pa.array(np.repeat(fp, len(kept)).view(np.int64))], names=["key", "fp"])

    return (fps.select("fp").repartition(parts, "fp").mapInArrow(emit, "key long, fp long")
            .repartition(parts, "key").sortWithinPartitions("key"))


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A link (a, b) from each fingerprint to the first that came with the same key; rows arrive sorted by key."""
    last_key = first = None
    for batch in batches:
        keys, fps = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(keys):
            continue
        starts = np.r_[True, keys[1:] != keys[:-1]]
        heads = fps[np.flatnonzero(starts)]
        if keys[0] == last_key:
            heads = np.r_[first, heads[1:]]
        head = heads[np.cumsum(starts) - 1]
        last_key, first = keys[-1], head[-1]
        met = head != fps
        pairs = np.unique(np.column_stack([fps[met], head[met]]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, blocks: int = 3, crowded: int = 256) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``fps`` has distinct fingerprints in ``fp``.  Fingerprints that share a
    variant are compared bit by bit, and a group of near ones gives a link fewer than it has members.  Where more than ``crowded`` share one,
    comparing them all would grow with the square of their number, so these are
    hashed again by their plain balls: members of one plain ball are near enough
    by construction, and each is linked to the first of them.
    """
    if not 2 <= max_bits <= 8 or max_bits % 2:
        raise ValueError("max_bits must be 2, 4, 6 or 8")
    found = materialize(_variants(fps, max_bits, blocks)
                        .mapInArrow(lambda batches: _near_in_runs(batches, max_bits, crowded), "a long, b long").distinct())
    links, dense = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("fp"))
    if dense.isEmpty():
        return links
    return links.unionByName(_variants(dense, max_bits, 1).mapInArrow(_stars, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable over fingerprints at most
    ``max_bits`` apart.  A null text counts as empty, all texts without words
    share fingerprint 0, and rows with equal fingerprints share a component.
    An empty table gives an empty result; other columns are ignored.
    """
    by_doc = materialize(fingerprints(docs, words))
    classes = materialize(by_doc.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(classes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = classes.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = materialize(rooted.join(smallest, "component").select("fp", "component_id"))
    return by_doc.join(labels, "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint as 16 hex digits, component_id."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

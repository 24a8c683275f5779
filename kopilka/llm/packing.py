"""Packing tokenised documents into as few training sequences as possible.

Sequences of a fixed capacity are filled by bin completion: take the largest
piece that is left, list the fillings for the rest of its sequence that no other
filling dominates, and search over them by branch and bound.  Pieces of equal
length are interchangeable, so the search runs on the number of pieces of each
length.  Its size depends on the capacity alone, not on the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kopilka.llm.bpe import Bpe, load_vocabulary, text_slices
from kopilka.llm.tables import BATCH_BYTES, bound_batches, corpus_table, shuffle_partitions
from kopilka.plans.common import materialize

CAPACITY = 2048
END_OF_DOCUMENT = 0

# A filling: (length, how many of it) from the largest length down, and how many sequences get it.
Filling = tuple[tuple[tuple[int, int], ...], int]


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences for ``counts[length]`` pieces of each length.

    For every threshold, pieces over half the capacity need a sequence each, and
    pieces from the threshold up to half fill at best what those leave free.
    """
    length = np.arange(capacity + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * length)
    half = capacity // 2
    best = -(-int(tokens[-1]) // capacity)
    large, large_tokens = number[-1] - number[half], tokens[-1] - tokens[half]
    for least in range(1, half + 1):
        alone = number[-1] - number[capacity - least]
        free = (large - alone) * capacity - (large_tokens - (tokens[-1] - tokens[capacity - least]))
        rest = tokens[half] - tokens[least - 1] - free
        best = max(best, int(large + max(0, -(-int(rest) // capacity))))
    return best


def _completions(lengths: list[int], counts: np.ndarray, room: int, at: int = 0) -> Iterator[tuple[tuple[int, int], ...]]:
    """Ways to fill ``room`` from ``lengths`` (descending), larger pieces first."""
    fits = False
    for k in range(at, len(lengths)):
        length = lengths[k]
        for number in range(min(int(counts[length]), room // length), 0, -1):
            fits = True
            for rest in _completions(lengths, counts, room - number * length, k + 1):
                yield ((length, number), *rest)
    if not fits:
        yield ()


def _undominated(counts: np.ndarray, capacity: int, tried: int | None, width: int | None, exact: bool) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """(waste, filling) around the largest piece left, least waste first.

    A filling is dominated if a larger piece could take the place of one of its
    pieces, or if another piece still fits.
    """
    lengths = np.flatnonzero(counts)[::-1]
    first = int(lengths[0])
    left = counts.copy()
    left[first] -= 1
    room = capacity - first
    usable = lengths[(lengths <= room) & (left[lengths] > 0)].tolist()
    found = []
    for filling in islice(_completions(usable, left, room), tried):
        waste = room - sum(length * number for length, number in filling)
        used = dict(filling)
        spare = [x for x in usable if left[x] > used.get(x, 0)] if waste else []
        if any(x <= waste or any(y < x <= y + waste for y in used) for x in spare):
            continue
        used[first] = used.get(first, 0) + 1
        found.append((waste, tuple(sorted(used.items(), reverse=True))))
        if not waste and not exact:
            break
    return sorted(found, key=lambda f: f[0])[:width]


def fill_sequences(counts: np.ndarray, capacity: int, effort: int = 2000, tried: int = 200, width: int = 3,
                   exact: bool = False) -> list[Filling]:
    """Fillings that use up ``counts[length]`` pieces of each length in few sequences.

    The first descent takes the best-fitting filling each time and gives the
    first solution.  The search then goes back to the latest choices, and leaves
    every branch whose waste rules out fewer sequences.  It ends at the lower
    bound or after ``effort`` further steps; ``tried`` fillings are looked at in
    a step and ``width`` are kept as branches.  With ``exact`` none of these
    limits counts, and one sequence is filled at a time: the result has the fewest sequences possible, but may take very long.
    """
    total = int((counts * np.arange(capacity + 1)).sum())
    if not total:
        return []
    bound = least_sequences(counts, capacity)
    best: list[Filling] = []
    fewest = None
    stack: list[tuple[np.ndarray, tuple | None, int, int]] = [(counts.astype(np.int64), None, 0, 0)]
    while stack and (fewest is None or fewest > bound and (exact or effort > 0)):
        left, path, used, waste = stack.pop()
        effort -= fewest is not None
        if fewest is not None and total + waste > (fewest - 1) * capacity:
            continue
        if not left.any():
            fewest, best = used, []
            while path:
                path, filling = path
                best.append(filling)
            continue
        options = _undominated(left, capacity, *((None, None) if exact else (tried, width)), exact)
        for lost, filling in reversed(options):
            copies = 1 if exact else min(int(left[length]) // number for length, number in filling)
            rest = left.copy()
            for length, number in filling:
                rest[length] -= copies * number
            stack.append((rest, (path, (filling, copies)), used + copies, waste + copies * lost))
    return best


def _places(fillings: list[Filling]) -> dict[str, np.ndarray]:
    """Where the n-th piece of a length goes: a row for each length of each filling, sorted by (length, first n)."""
    rows, taken, sequence = [], {}, 0
    for filling, copies in fillings:
        offset = 0
        for length, number in filling:
            rows.append((length, taken.get(length, 0), number, sequence, offset))
            taken[length] = taken.get(length, 0) + copies * number
            offset += length * number
        sequence += copies
    names = ("length", "first", "number", "sequence", "offset")
    return dict(zip(names, np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T))


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token pieces of every row's whole text.

    A text's ids are followed by id 0.  Only rows with more ids than the capacity are cut.
    """
    bound_batches(docs.sparkSession)
    definition = load_vocabulary(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<struct<start: long, length: long, ids_crc32: long>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = Bpe(definition.value)
        for texts in batches:
            cuts, rows = [0], []
            for part in text_slices(texts, BATCH_BYTES):
                ids = bpe.encode(part)
                flat, ends = ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy()
                ending = np.array([END_OF_DOCUMENT], dtype="<u4")
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    own = np.concatenate([flat[a:b], ending])
                    rows += [(k, min(capacity, len(own) - k), zlib.crc32(own[k:k + capacity]))
                             for k in range(0, len(own), capacity)]
                    cuts.append(len(rows))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(np.ascontiguousarray(c)) for c in columns], names=["start", "length", "ids_crc32"]))

    return docs.select("doc_id", F.posexplode(pieces("text")).alias("piece", "p")).select("doc_id", "piece", "p.*")


def pack(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, exact: bool = False) -> DataFrame:
    """One row for each token piece of ``docs`` (doc_id, text), with its sequence_id and its offset there.

    Every row is packed, also repeated ones; a null or empty text is the single
    id 0.  An empty table gives an empty result, and other columns are ignored.
    The driver sees only the number of pieces of each length.  With ``exact`` the search
    goes on until no fewer sequences are possible, instead of for a while.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, capacity, vocabulary))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, number in pieces.groupBy("length").count().collect():
        counts[length] = number
    places = spark.sparkContext.broadcast(_places(fill_sequences(counts, capacity, exact=exact)))

    # Pieces of a length are numbered in lots, as one length may hold a large part of all pieces.
    lots = 4 * shuffle_partitions(spark)
    dealt = pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(lots)))
    earlier = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("length", "lot").count()
              .select("length", "lot", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    own = Window.partitionBy("length", "lot").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (dealt.withColumn("n", F.row_number().over(own)).join(before, ["length", "lot"])
                .withColumn("n", F.col("before") + F.col("n") - 1))

    @F.arrow_udf("sequence_id long, offset long")
    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        at, length, n = places.value, lengths.to_numpy(), numbers.to_numpy()
        row = np.empty(len(length), dtype=np.int64)
        for one in np.unique(length):
            own, low = length == one, np.searchsorted(at["length"], one)
            first = at["first"][low:np.searchsorted(at["length"], one, side="right")]
            row[own] = low + np.searchsorted(first, n[own], side="right") - 1
        sequence, slot = np.divmod(n - at["first"][row], at["number"][row])
        return pa.StructArray.from_arrays([pa.array(at["sequence"][row] + sequence),
                                           pa.array(at["offset"][row] + slot * length)], names=["sequence_id", "offset"])

    return (numbered.withColumn("at", placed("length", "n"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.*"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row for each piece."""
    return pack(corpus_table(spark, data_dir, "documents"))

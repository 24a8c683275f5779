"""A distributed positional index of texts, and the search for test passages in it.

The index holds texts in segments of a few megabytes, one row each: the segment's words
with a list of positions for each, and its documents.  A search goes through the
segments side by side, without a shuffle.  For every phrase it takes the list of the
rarest word and keeps the positions at which the lists of the other words, rarest first,
fit as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.llm.bpe import flat_ranges, text_slices
from kopilka.llm.tables import bound_batches, corpus_table
from kopilka.plans.common import materialize

WINDOW_WORDS = 10
_SEGMENT_BYTES = 2 << 20
# Segments in a row group of the stored index.  Writers and readers hold a whole group, and one segment is several megabytes.
_GROUP_SEGMENTS = 4
# Words of test passages that are sent to every task at once; more of them are searched in several passes.
_BLOCK_WORDS = 500_000
# Positions that are compared at once, which bounds the memory for very frequent words.
_COMPARED_AT_ONCE = 1 << 21

# A-Z as a-z, and a space for every other ASCII character that is neither a letter nor a digit.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

_INDEX_COLUMNS = ("segment string, doc_ids array<long>, sizes array<int>, words array<string>, counts array<int>, "
                  "places array<int>")


def text_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z as a-z."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def index_texts(docs: DataFrame) -> DataFrame:
    """Positional index of the whole texts of ``docs`` (doc_id, text), one row for each segment.

    ``places`` has the positions of all words, one list after another in the order of ``words``, whose
    lengths are ``counts``.  Positions go on from document to document (``sizes`` are their numbers of words)
    and leave one out between two, so that no phrase reaches over an end.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column(1), _SEGMENT_BYTES):
                found = [text_words(t) for t in texts.to_pylist()]
                sizes = np.fromiter(map(len, found), np.int32, len(found))
                words = pa.array(chain.from_iterable(found), pa.binary()).dictionary_encode()
                code = words.indices.to_numpy().astype(np.int64)
                place = np.arange(len(code)) + np.repeat(np.arange(len(found)), sizes)
                listed = np.sort(code << 32 | place) & 0xFFFFFFFF
                columns = [pa.array([uuid.uuid4().hex]), [batch.column(0).slice(start, len(found))], [pa.array(sizes)],
                           [words.dictionary.cast(pa.string())], [pa.array(np.bincount(code, minlength=len(words.dictionary)).astype(np.int32))],
                           [pa.array(listed.astype(np.int32))]]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.ListArray.from_arrays(pa.array([0, len(c[0])], pa.int32()), c[0]) for c in columns],
                    names=["segment", "doc_ids", "sizes", "words", "counts", "places"])
                start += len(found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, _INDEX_COLUMNS)


def stored_index(docs: DataFrame) -> DataFrame:
    """``index_texts``, written once for searches to read a few segments at a time."""
    bound_batches(docs.sparkSession)
    return materialize(index_texts(docs), **{"parquet.block.row.count.limit": _GROUP_SEGMENTS})


class Phrases:
    """Phrases to look for: the words of each, and the numbers of the items that have it."""

    def __init__(self, phrases: dict[tuple[bytes, ...], set[int]]):
        coded = pa.array(chain.from_iterable(phrases), pa.binary()).dictionary_encode()
        self.words, code = coded.dictionary.cast(pa.string()), coded.indices.to_numpy()
        lengths = np.fromiter(map(len, phrases), np.int64, len(phrases))
        starts = np.cumsum(lengths) - lengths
        self.of_length = {int(n): (np.flatnonzero(lengths == n), code[starts[lengths == n][:, None] + np.arange(n)])
                          for n in np.unique(lengths)}
        self.items = [np.array(sorted(items)) for items in phrases.values()]

    @classmethod
    def windows(cls, items: list[list[bytes]], width: int) -> Phrases:
        """Every window of ``width`` neighbouring words of each item, or all words of a shorter one."""
        phrases: dict[tuple[bytes, ...], set[int]] = {}
        for number, words in enumerate(items):
            for k in range(max(1, len(words) - width + 1) if words else 0):
                phrases.setdefault(tuple(words[k:k + width]), set()).add(number)
        return cls(phrases)

    @classmethod
    def bags(cls, items: list[list[bytes]]) -> Phrases:
        """The different words of each item."""
        phrases: dict[tuple[bytes, ...], set[int]] = {}
        for number, words in enumerate(items):
            if words:
                phrases.setdefault(tuple(sorted(set(words))), set()).add(number)
        return cls(phrases)


class Segment:
    """The position lists of one row of the index."""

    def __init__(self, sizes: np.ndarray, words: pa.Array, counts: np.ndarray, places: np.ndarray):
        self.words, self.counts, self.places = words, counts.astype(np.int64), places.astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.keys = np.repeat(np.arange(len(counts)), counts) << 32 | self.places
        self.first = np.cumsum(sizes) - sizes + np.arange(len(sizes))
        self.last = self.first + sizes - 1

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, places, side="right") - 1

    def find(self, phrases: Phrases, reach: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(positions, numbers of the phrases found there, length of these phrases).

        Without ``reach`` a position is where the words begin to follow one another.  With it, it is that of
        a phrase's rarest word, which has all its other words at most ``reach`` words away in the same document.
        """
        if not len(self.words) or not phrases.of_length:
            return
        known = pc.fill_null(pc.index_in(phrases.words, value_set=self.words), -1).to_numpy().astype(np.int64)
        count = np.where(known >= 0, self.counts[known], 0)
        for length, (numbers, words) in phrases.of_length.items():
            whole = (count[words] > 0).all(axis=1)
            numbers, words = numbers[whole], words[whole]
            order = np.argsort(count[words], axis=1, kind="stable")
            rarest = known[np.take_along_axis(words, order[:, :1], axis=1)[:, 0]] if len(words) else np.empty(0, np.int64)
            total = np.cumsum(self.counts[rarest])
            low = 0
            while low < len(words):
                high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + _COMPARED_AT_ONCE)))
                phrase = np.repeat(np.arange(low, high), self.counts[rarest[low:high]])
                place = self.places[flat_ranges(self.starts[rarest[low:high]], self.counts[rarest[low:high]])]
                if reach is None:
                    place = place - order[phrase, 0]
                for k in range(1, length):
                    offset = order[phrase, k]
                    if reach is None:
                        least = most = place + offset
                    else:
                        doc = self.document(place)
                        least, most = np.maximum(place - reach, self.first[doc]), np.minimum(place + reach, self.last[doc])
                    word = known[words[phrase, offset]] << 32
                    at = np.searchsorted(self.keys, word | np.maximum(least, 0))
                    fits = (least >= 0) & (self.keys[np.minimum(at, len(self.keys) - 1)] <= (word | most)) & (at < len(self.keys))
                    phrase, place = phrase[fits], place[fits]
                yield place, numbers[phrase], length
                low = high


def _segment_matches(segment: Segment, phrases: Phrases, reach: int | None) -> dict[int, tuple[list[int], set[int]]]:
    """For each document with matches, the positions of the words hit and the numbers of the items found."""
    hit, items = [np.empty(0, np.int64)], [np.empty((0, 2), np.int64)]
    for place, number, length in segment.find(phrases, reach):
        hit.append(np.unique((place[:, None] + np.arange(1 if reach is not None else length)).ravel()))
        items.append(np.unique(np.column_stack([segment.document(place), number]), axis=0))
    hit = np.unique(np.concatenate(hit))
    found: dict[int, tuple[list[int], set[int]]] = {}
    for doc, place in zip(segment.document(hit).tolist(), hit.tolist()):
        found.setdefault(doc, ([], set()))[0].append(place)
    for doc, number in np.concatenate(items).tolist():
        found[doc][1].update(phrases.items[number].tolist())
    return found


def _search(index: DataFrame, ids: list[str | None], phrases: Phrases, reach: int | None) -> DataFrame:
    asked = index.sparkSession.sparkContext.broadcast((ids, phrases))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, phrases = asked.value
        for batch in batches:
            for k in range(batch.num_rows):
                name, doc_ids, sizes, words, counts, places = (batch.column(c)[k] for c in range(6))
                sizes = sizes.values.to_numpy()
                found = _segment_matches(Segment(sizes, words.values, counts.values.to_numpy(), places.values.to_numpy()), phrases, reach)
                rows = [found.get(doc, ((), ())) for doc in range(len(sizes))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(sizes), pa.string()), pa.array(np.arange(len(sizes), dtype=np.int32)), doc_ids.values,
                     pa.array(sizes.astype(np.int64)), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                     pa.array([[ids[i] for i in r[1] if ids[i] is not None] for r in rows], pa.list_(pa.string()))],
                    names=["segment", "doc", "doc_id", "n_words", "hits", "items"])

    return index.mapInArrow(search, "segment string, doc int, doc_id long, n_words long, hits array<int>, items array<string>")


def _matches(index: DataFrame, items: DataFrame, make: Callable[[list[list[bytes]]], Phrases], reach: int | None) -> DataFrame:
    """One row for each indexed document: doc_id, n_words, hits (positions) and items (ids as text, ascending)."""
    given = items.where("text is not null").select(F.col("item_id").cast("string"), "text")
    words = given.agg(F.sum(F.size(F.split("text", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+")))).first()[0] or 0
    blocks = -(-words // _BLOCK_WORDS) or 1
    passes = []
    for block in range(blocks):
        rows = given.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        passes.append(_search(index, [r.item_id for r in rows], make([text_words(r.text) for r in rows]), reach))
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    if blocks > 1:
        found = found.groupBy("segment", "doc").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
    return found.select("doc_id", "n_words", "hits", F.array_sort(F.array_distinct("items")).alias("items"))


def phrase_matches(index: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Where each indexed document repeats ``width`` neighbouring words of an item (item_id, text), or a shorter item whole.

    ``hits`` are the positions of all words inside such a phrase, and ``items`` the ids of the items.  Items
    without words, null ones included, match nothing; one without an id marks its hits but isn't listed.
    """
    return _matches(index, items, lambda words: Phrases.windows(words, width), None)


def near_matches(index: DataFrame, items: DataFrame, reach: int) -> DataFrame:
    """Where each indexed document has all different words of an item close together, in any order.

    Close means at most ``reach`` words from the item's word that is rarest in the segment, whose positions are the ``hits``.
    """
    return _matches(index, items, Phrases.bags, reach)


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), how much of it repeats passages of ``items`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside a repeated phrase), n_items, items_sha256 (of the items' ids,
    sorted as text and joined by commas) and contaminated.  A null or empty text has no words.  Repeated rows are
    judged one by one, an empty table gives an empty result, and other columns are ignored.
    """
    found = phrase_matches(stored_index(docs), items, width)
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark passages."""
    return contamination(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))

"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams by rank.  A text goes to the
language whose profile its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kopilka.llm.bpe import text_slices
from kopilka.llm.tables import corpus_table

UNKNOWN = "und"
LONGEST = 3
# n-grams in a profile, of a language and of a text
PROFILE = 300
# Labelled rows that a language's profile is learnt from, about; fewer if there are fewer.
ROWS_PER_LANGUAGE = 5000
_BITS = 21  # of a code point


@dataclass(frozen=True)
class Profiles:
    """Rank of every profile n-gram (columns, sorted by key) in each language (rows); PROFILE where it has none."""

    languages: list[str]
    keys: np.ndarray
    ranks: np.ndarray


def _letters() -> np.ndarray:
    """For each code point below U+30000 whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x30000)), dtype=bool, count=0x30000)


def _ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """Keys of the 1- to 3-grams of a text's letters in lower case; a run of anything else is one space, numbered 0."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    is_letter = letters[np.minimum(points, len(letters) - 1)]
    if not is_letter.any():
        return np.empty(0, dtype=np.int64)
    points = np.r_[0, np.where(is_letter, points, 0), 0]
    points = points[np.r_[True, (points[1:] != 0) | (points[:-1] != 0)]]
    keys = [points[points > 0]]
    joined = points + 1  # so that a space counts as a part of an n-gram
    for n in range(2, LONGEST + 1):
        key = joined[:len(joined) - n + 1].copy()
        for k in range(1, n):
            key = key << _BITS | joined[k:len(joined) - n + 1 + k]
        keys.append(key)
    return np.concatenate(keys)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.diff(np.append(starts, len(keys)))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = _letters()
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for lang in sorted(set(langs)):
            own = batch.column("text").filter(pa.array(langs == lang))
            for part in text_slices(own, 4 << 20):
                keys = np.concatenate([_ngrams(t, letters) for t in part.to_pylist()])
                if len(keys):
                    keys, numbers = _counted(keys)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys), pa.array(numbers)],
                                                     names=["lang", "key", "n"])


def language_profiles(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> Profiles:
    """Profiles learnt from ``labelled`` (doc_id, text, lang); rows without text or language don't count.

    About ``rows_per_language`` rows of each language are used, drawn by a hash
    of doc_id, which is their only use.  Of n-grams equally frequent the smaller key comes first.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = usable.groupBy("lang").count()
    drawn = (usable.join(F.broadcast(sizes), "lang")
             .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < 1_000_000 * rows_per_language))
    counted = (drawn.select("lang", "text").mapInArrow(_count_by_language, "lang string, key long, n long")
               .groupBy("lang", "key").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "key")
    top = counted.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE).collect()
    languages = sorted({r.lang for r in top})
    keys = np.array(sorted({r.key for r in top}), dtype=np.int64)
    ranks = np.full((len(languages), len(keys)), PROFILE, dtype=np.int64)
    for r in top:
        ranks[languages.index(r.lang), np.searchsorted(keys, r.key)] = r.rank
    return Profiles(languages, keys, ranks)


def out_of_place(keys: np.ndarray, profiles: Profiles) -> np.ndarray:
    """Mean distance (0 to 1) of a text's most frequent n-grams from their ranks in each language."""
    found, numbers = _counted(keys)
    top = found[np.argsort(-numbers, kind="stable")[:PROFILE]]
    at = np.minimum(np.searchsorted(profiles.keys, top), len(profiles.keys) - 1)
    ranks = np.where(profiles.keys[at] == top, profiles.ranks[:, at], PROFILE)
    apart = np.where(ranks < PROFILE, np.abs(ranks - np.arange(len(top))), PROFILE)
    return apart.mean(axis=1) / PROFILE


def predicted_language(text: str | Column, profiles: Profiles) -> Column:
    """A struct of ``lang_pred`` and ``score``, 1 less the distance from that language's profile.

    ``und`` with score 0 if the text is null or has no letters, or if no language
    was learnt.  Of languages equally near the first by name is taken.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = _letters()
        for texts in batches:
            names, scores = [], []
            for text in texts:
                keys = _ngrams(text.as_py() or "", letters)
                if len(keys) and profiles.languages:
                    apart = out_of_place(keys, profiles)
                    best = int(np.argmin(apart))
                    names.append(profiles.languages[best])
                    scores.append(1 - float(apart[best]))
                else:
                    names.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    return predicted.asNondeterministic()(text)  # predicted once, even where a filter and a column both use it


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those not held out."""
    docs = corpus_table(spark, data_dir, "documents")
    profiles = language_profiles(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), predicted_language("text", profiles).alias("p"))
            .select("doc_id", "held_out", "p.*"))

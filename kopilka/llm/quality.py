"""Quality rules: is a text's make-up close to that of some language?

Each language's reference is how often character classes and common words occur
in all its documents.  A document passes if its own two histograms are near one
language's reference by Jensen-Shannon distance.  Short texts say little about
frequencies, so each histogram counts only from a minimum length on.  A language
with too few words for a reference has its documents judged by the base rules,
and so has a text without a known language that is nearest to such a one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kopilka.llm.bpe import text_slices
from kopilka.llm.tables import BATCH_BYTES, bound_batches, corpus_table
from kopilka.plans.common import materialize

# Character classes as RE2 patterns; what fits none of them is the last class.
CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r"\s", r"[.,;:!?'\"()-]", r"[#*$%&|<>=+~^_/\\@{}\[\]]")
SYMBOLS = r"[#*$%&|<>]"
EDGE_MARKS = ".,;:!?'\"()-"
# A word is common if it makes up this part of its language's words; so a language has at most 500 of them.
COMMON_SHARE = 0.002
# A language needs so many words for a reference of its own; a common word then occurs ten times at least.
LANGUAGE_WORDS = 5000
# With so many it has a sketch, which only tells whether a text may be in that language.
SKETCH_WORDS = 200


@dataclass(frozen=True)
class Limits:
    """Largest distances (0 to 1) of a kept document, and the lengths from which they count."""

    class_distance: float = 0.3
    class_characters: int = 200
    word_distance: float = 0.48
    word_words: int = 100


@dataclass(frozen=True)
class References:
    """Histograms of each language (rows): character classes, and common words with all others in the last column.

    The rows after those of ``langs`` are sketches of smaller languages.
    """

    langs: list[str]
    words: list[str]
    classes: np.ndarray
    common: np.ndarray


def _class_counts(texts: pa.Array) -> np.ndarray:
    found = [pc.count_substring_regex(texts, p).to_numpy(zero_copy_only=False) for p in CHARACTER_CLASSES]
    return np.column_stack([*found, pc.utf8_length(texts).to_numpy(zero_copy_only=False) - np.sum(found, axis=0)])


def _bare_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Offsets and values of each text's words in lower case, without punctuation at their ends."""
    pieces = pc.ascii_split_whitespace(texts)
    coded = pieces.flatten().dictionary_encode()
    bare = pc.utf8_lower(pc.utf8_trim(coded.dictionary, EDGE_MARKS)).dictionary_encode()
    words = pa.DictionaryArray.from_arrays(bare.indices.take(coded.indices), bare.dictionary)
    return pieces.offsets.to_numpy() - pieces.offsets[0].as_py(), words


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, kind, item, n): classes and words counted for each language and slice of a batch."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text"), BATCH_BYTES):
            langs = batch.column("lang").slice(at, len(texts)).dictionary_encode()
            at += len(texts)
            classes, (cuts, words) = _class_counts(texts), _bare_words(texts)
            of_word = np.repeat(langs.indices.to_numpy(), np.diff(cuts))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                own = words.indices.to_numpy()[of_word == k]
                numbers = np.bincount(own, minlength=len(words.dictionary))
                some = np.flatnonzero(numbers)
                total = classes[langs.indices.to_numpy() == k].sum(axis=0)
                items = pa.concat_arrays([words.dictionary.take(pa.array(some)), pa.array([str(c) for c in range(len(total))])])
                kinds = pa.array(["word"] * len(some) + ["class"] * len(total))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(items), pa.string()), kinds, items, pa.array(np.r_[numbers[some], total])],
                    names=["lang", "kind", "item", "n"])


def language_references(docs: DataFrame) -> References:
    """References of the languages named in ``lang``, from the whole texts of ``docs`` (text, lang).

    Rows without text or language don't count, and languages with under
    LANGUAGE_WORDS words get no reference, however large the others are, but a
    sketch from SKETCH_WORDS on.  The driver gets only the common words, at most
    500 for each language.
    """
    bound_batches(docs.sparkSession)
    counted = materialize(docs.select("text", "lang").where("text is not null and lang is not null")
                          .mapInArrow(_language_counts, "lang string, kind string, item string, n long")
                          .where("item <> ''").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    totals = counted.where("kind = 'word'").groupBy("lang").agg(F.sum("n").alias("words"))
    rows = (counted.join(F.broadcast(totals.where(F.col("words") >= SKETCH_WORDS)), "lang")
            .where((F.col("kind") == "class") | (F.col("n") >= COMMON_SHARE * F.col("words"))).collect())
    sizes = {r.lang: r.words for r in rows}
    langs = sorted(sizes, key=lambda lang: (sizes[lang] < LANGUAGE_WORDS, lang))
    words = sorted({r.item for r in rows if r.kind == "word"})
    line, column = ({x: k for k, x in enumerate(items)} for items in (langs, words))
    classes, common = np.zeros((len(langs), len(CHARACTER_CLASSES) + 1)), np.zeros((len(langs), len(words) + 1))
    for r in rows:
        if r.kind == "class":
            classes[line[r.lang], int(r.item)] = r.n
        else:
            common[line[r.lang], column[r.item]] = r.n
            common[line[r.lang], -1] = r.words
    common[:, -1] -= common[:, :-1].sum(axis=1)
    return References([lang for lang in langs if sizes[lang] >= LANGUAGE_WORDS], words, classes, common)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) of each row of counts from a reference histogram; rows without counts get 0."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        return np.sum(x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), axis=1)

    return np.where(counts.sum(axis=1) > 0, np.sqrt(np.clip((divergence(p) + divergence(q + 0 * p)) / 2, 0, 1)), 0)


def _word_distances(rows: np.ndarray, bins: np.ndarray, texts: int, references: np.ndarray) -> np.ndarray:
    """``jensen_shannon`` of each text's words (text numbers and bins) from every reference, one column for each.

    A bin that a text lacks adds half its share of the reference.  So only the
    bins that occur in a text are gone through, however many languages there are.
    """
    keys, numbers = np.unique(rows * references.shape[1] + bins, return_counts=True)
    row, column = np.divmod(keys, references.shape[1])
    totals = np.bincount(row, numbers, minlength=texts)
    p = numbers / totals[row]
    found = np.zeros((texts, len(references)))
    for k, reference in enumerate(references):
        q = reference[column] / reference.sum()
        apart = p * np.log2(2 * p / (p + q)) + q * np.log2(np.where(q > 0, q, 1) / (p + q))
        found[:, k] = np.sqrt(np.clip((1 + np.bincount(row, apart, minlength=texts)) / 2, 0, 1))
    return np.where(totals[:, None] > 0, found, 0)


def _repeats(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and words in three-word windows that occur again."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for k, window in enumerate(windows):
            if counts[window] > 1:
                repeated += k + 3 - max(k, end)
                end = k + 3
    return len(lines) - len(set(lines)), repeated


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT = (", ".join(f"{m} long" for m in MEASURES)
           + ", base_failed boolean, kept boolean, class_distance double, word_distance double")


def _measured(texts: pa.Array, langs: pa.Array, refs: References, limits: Limits) -> pa.StructArray:
    pieces = pc.ascii_split_whitespace(texts)
    starts = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
    lengths = pc.utf8_length(pieces.flatten()).to_numpy()
    n_words = np.diff(np.r_[0, np.cumsum(lengths > 0)][starts])
    word_chars = np.diff(np.r_[0, np.cumsum(lengths, dtype=np.int64)][starts])
    n_symbols = pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False)
    dup_lines, repeat_words = np.array([_repeats(t) for t in texts.to_pylist()], dtype=np.int64).reshape(-1, 2).T
    base_failed = (n_words < 50) | (100 * repeat_words > 50 * n_words)

    classes, (cuts, words) = _class_counts(texts), _bare_words(texts)
    bins = pc.fill_null(pc.index_in(words.dictionary, value_set=pa.array(refs.words, pa.string())), len(refs.words))
    rows = np.repeat(np.arange(len(texts)), np.diff(cuts))
    class_distance = word_distance = np.zeros(len(texts))
    if refs.langs:
        by_class = np.column_stack([jensen_shannon(classes, r) for r in refs.classes])
        by_word = _word_distances(rows, bins.to_numpy()[words.indices.to_numpy()], len(texts), refs.common)
        by_class[classes.sum(axis=1) < limits.class_characters] = 0
        by_word[n_words < limits.word_words] = 0
        # the language whose limits the text meets best
        excess = np.maximum(by_class / limits.class_distance, by_word / limits.word_distance)
        nearest = np.argmin(excess[:, :len(refs.langs)], axis=1)[:, None]
        in_small_language = excess.min(axis=1) < np.take_along_axis(excess, nearest, 1)[:, 0]
        unlabelled, known = (x.to_numpy(zero_copy_only=False) for x in (
            pc.is_null(langs), pc.is_in(langs, value_set=pa.array(refs.langs, pa.string()))))
        judged = known | (unlabelled & ~in_small_language)
        class_distance, word_distance = (np.where(judged, np.take_along_axis(x, nearest, 1)[:, 0], 0) for x in (by_class, by_word))
    kept = ~base_failed & (class_distance <= limits.class_distance) & (word_distance <= limits.word_distance)
    columns = [n_words, word_chars, n_symbols, dup_lines, repeat_words]
    return pa.StructArray.from_arrays(
        [*(pa.array(c.astype(np.int64)) for c in columns), pa.array(base_failed), pa.array(kept),
         pa.array(class_distance), pa.array(word_distance)],
        names=[*MEASURES, "base_failed", "kept", "class_distance", "word_distance"])


def quality_verdict(text: str | Column, refs: References, limits: Limits = Limits(), lang: str | Column | None = None) -> Column:
    """A struct of a text's measures, its distances from the nearest reference and ``kept``.

    Words are runs without ASCII white space.  ``base_failed`` texts have fewer
    than 50 words, or over half their words in repeated three-word windows, and
    are never kept.  A null text counts as empty.  Only the base rules decide on
    a text whose language ``lang`` has no reference, and its distances are 0.  A
    text with a null ``lang``, or without one, is compared with all references,
    unless it is nearer to the sketch of a language without one.
    """

    @F.arrow_udf(VERDICT)
    def verdict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, langs in batches:
            parts, at = [], 0
            for part in text_slices(pc.fill_null(texts, ""), BATCH_BYTES):
                parts.append(_measured(part, langs.slice(at, len(part)), refs, limits))
                at += len(part)
            yield pa.concat_arrays(parts) if parts else _measured(pa.array([], pa.string()), pa.array([], pa.string()), refs, limits)

    # judged once, even where a filter and a column both use it
    return verdict.asNondeterministic()(text, F.lit(None).cast("string") if lang is None else lang)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with references from all documents."""
    docs = corpus_table(spark, data_dir, "documents")
    found = docs.select("doc_id", quality_verdict("text", language_references(docs), lang="lang").alias("v"))
    return found.select("doc_id", "v.*")

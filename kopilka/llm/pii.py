"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

The patterns find e-mail and IP addresses, card and phone numbers that are
written in full.  The field labels every word with a digit or an @.  Neighbouring
words share a potential, and so do repeated or similar words however far apart,
so a number found once is also recognised where it is written in part or in
another way.  Loopy message passing brings the labels of a document into line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kopilka.llm.tables import corpus_table

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
# A word gets a label from the field only if it is at least this likely.
LEAST_PROBABILITY = 0.9
# Messages are passed until none changes by more than this; the number of rounds only ends those that never settle.
SETTLED = 1e-7
MOST_ROUNDS = 1000
# So many equal digits in a row tell that two card or phone numbers are the same, however their digits are grouped.
SHARED_DIGITS = 7

# Each number pattern starts where a run of digits starts, so a text is read once however long its runs are.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_CANDIDATE = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")
_EDGES = ".,;:!?\"'<>[]{}|"

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind's pattern that pass its check, by kind and start."""
    spans: list[Span] = []
    at, least = text.find("@"), 0
    while at >= 0:
        local = text[least:at]
        start = least + len(local.rstrip(_LOCAL_PART))
        least = at + 1
        if start < at and (found := _DOMAIN.match(text, at + 1)):
            spans.append((0, start, found.end()))
            least = found.end()
        at = text.find("@", least)
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
            spans.append((1, *found.span()))
    for found in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", found[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *found.span()))
    for found in _PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", found[0])) <= 15:
            spans.append((3, *found.span()))
    return spans


@dataclass(frozen=True)
class Potentials:
    """Log potentials: of a word's shape and label, of neighbours' labels, and of similar words' labels."""

    shapes: dict[str, np.ndarray]
    unseen: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _shape(word: str) -> str:
    """One of some hundred shapes: the number of digits by size, and which marks occur."""
    digits = sum(c.isdigit() for c in word)
    size = next(k for k, most in enumerate((0, 2, 3, 4, 6, 8, 12, 19, len(word) + 20)) if digits <= most)
    return f"{size}{'@' * ('@' in word)}{'+' * ('+' in word)}{'.' * min(word.count('.'), 3)}{'a' * any(map(str.isalpha, word))}"


@dataclass
class _Words:
    """A document's words with a digit or an @, and the links between them."""

    spans: list[tuple[int, int]]
    shapes: list[str]
    labels: np.ndarray  # from the patterns; OTHER where none covers the word
    chain: list[int]  # words whose next one is their neighbour in the text
    skip: list[tuple[int, int]]  # of similar words, one that a pattern covers (or the first) and each other one
    shared: list[tuple[int, int]]  # a word of a card or phone number, and each word elsewhere that repeats its digits


def _shared_numbers(text: str, found: list[Span], covers: list[tuple[int, int]], digits: list[str], runs: list[list[int]]) -> list[tuple[int, int]]:
    """Links from the card and phone numbers in ``found`` to the words that repeat them in whole or in part.

    ``covers`` has the first word of each span and the one after its last.  The
    digits of neighbouring words (``runs``) are read as one number.  A word
    repeats a number if all its digits do, leading zeros aside, or its last ones.
    """
    known: dict[str, tuple[int, int]] = {}
    for (kind, start, end), cover in zip(found, covers):
        if KINDS[kind] in ("card", "phone"):
            number = re.sub("[^0-9]", "", text[start:end])
            for k in range(len(number) - SHARED_DIGITS + 1):
                known.setdefault(number[k:k + SHARED_DIGITS], cover)
    known.pop("0" * SHARED_DIGITS, None)  # round amounts have these too
    links = []
    for run in runs if known else []:
        number = "".join(digits[w] for w in run)
        source: list[tuple[int, int] | None] = [None] * len(number)
        for k in range(len(number) - SHARED_DIGITS + 1):
            if cover := known.get(number[k:k + SHARED_DIGITS]):
                source[k:k + SHARED_DIGITS] = [cover] * SHARED_DIGITS
        at = 0
        for w in run:
            own = source[at:at + len(digits[w])]
            at += len(own)
            needed = min(len(digits[w].lstrip("0")), SHARED_DIGITS) or 1
            if all(own[-needed:]) and not own[-1][0] <= w < own[-1][1]:
                links.append((own[-1][1] - 1, w))
    return links


def _words(text: str, found: list[Span]) -> _Words:
    spans, shapes, chain = [], [], []
    similar: dict[str, list[int]] = {}
    numbers: list[str] = []
    runs: list[list[int]] = []  # neighbouring words without letters
    for match in _CANDIDATE.finditer(text):
        word = match[0].strip(_EDGES)
        start = match.start() + match[0].find(word) if word else match.start()
        if not word:
            continue
        if spans and start - spans[-1][1] <= 2:
            chain.append(len(spans) - 1)
        # similar words have the same digits, if these are enough to tell, or the same letters and digits in either case
        digits = re.sub("[^0-9]", "", word)
        form = digits if len(digits) >= 5 and "@" not in word else re.sub(r"\W", "", word.lower())
        if digits and "@" not in word and not any(map(str.isalpha, word)):
            if runs and runs[-1][-1] == len(spans) - 1 and chain and chain[-1] == len(spans) - 1:
                runs[-1].append(len(spans))
            else:
                runs.append([len(spans)])
        numbers.append(digits)
        if len(form) >= 5:
            similar.setdefault(form, []).append(len(spans))
        spans.append((start, start + len(word)))
        shapes.append(_shape(word))
    labels = np.full(len(spans), OTHER)
    starts, ends = (np.array(x, dtype=np.int64) for x in (zip(*spans) if spans else ((), ())))
    covers = [(int(np.searchsorted(ends, start, side="right")), int(np.searchsorted(starts, end))) for _, start, end in found]
    for (kind, _, _), (first, after) in zip(reversed(found), reversed(covers)):
        labels[first:after] = kind
    skip = []
    for group in similar.values():
        # evidence reaches every word of the group over one link, however many there are
        centre = next((k for k in group if labels[k] != OTHER), group[0])
        skip += [(centre, k) for k in group if k != centre]
    return _Words(spans, shapes, labels, chain, skip, _shared_numbers(text, found, covers, numbers, runs))


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, a, b, n): labels a by shape, and pairs of labels of neighbours and of similar words."""
    for batch in batches:
        counts: dict[tuple[str, int, int], int] = {}
        for text in batch.column(0):
            if not (text := text.as_py()):
                continue
            words = _words(text, pattern_spans(text))
            label = words.labels.tolist()
            items = [(s, k, 0) for s, k in zip(words.shapes, label)]
            items += [("chain", label[i], label[i + 1]) for i in words.chain]
            items += [("skip", label[i], label[j]) for i, j in words.skip]
            for item in items:
                counts[item] = counts.get(item, 0) + 1
        columns = [*zip(*counts)] or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in (*columns[1:], counts.values()))],
            names=["item", "a", "b", "n"])


def learn_potentials(docs: DataFrame) -> Potentials:
    """Potentials fitted piece by piece to the labels that the patterns give in all of ``docs`` (text).

    Each potential is the smoothed log of how often labels occur with a shape, or
    together, against how often they would by chance.  The driver gets one row
    for each shape or link and labels, some thousand at most.
    """
    counted = (docs.select("text").mapInArrow(_count_labels, "item string, a long, b long, n long")
               .groupBy("item", "a", "b").agg(F.sum("n").alias("n")).collect())
    size = len(KINDS) + 1
    shapes: dict[str, np.ndarray] = {}
    pairs = {"chain": np.full((size, size), 0.5), "skip": np.full((size, size), 0.5)}
    for item, a, b, n in counted:
        if item in pairs:
            pairs[item][a, b] += n
            pairs[item][b, a] += n
        else:
            shapes.setdefault(item, np.full(size, 0.5))[a] += n

    def together(counts: np.ndarray) -> np.ndarray:
        alone = counts.sum(axis=1) / counts.sum()
        return np.log(counts / counts.sum() / np.outer(alone, alone))

    # similar words agree more often than the patterns see, as these miss parts: equal labels attract at least so much
    skip = np.maximum(together(pairs["skip"]), np.where(np.eye(size, dtype=bool), np.log(20.0), -np.inf))
    unseen = np.log(np.r_[np.full(size - 1, 0.02), 1 - 0.02 * (size - 1)])
    return Potentials({s: np.log(c / c.sum()) for s, c in shapes.items()}, unseen, together(pairs["chain"]), skip)


def marginals(unary: np.ndarray, links: np.ndarray, pairwise: np.ndarray, rounds: int = MOST_ROUNDS) -> np.ndarray:
    """Label probabilities (words x labels) by loopy message passing.

    ``links`` has a row (i, j) for each linked pair of words and ``pairwise`` its
    log potentials.  Messages pass until they settle, for ``rounds`` at most.  On a graph without loops the result is exact then.
    """
    if not len(links):
        links, pairwise = np.empty((0, 2), dtype=np.int64), np.empty((0, unary.shape[1], unary.shape[1]))
    source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
    potential = np.concatenate([pairwise, pairwise.transpose(0, 2, 1)])
    back = np.r_[len(links):2 * len(links), :len(links)]
    messages = np.zeros((len(source), unary.shape[1]))

    def beliefs() -> np.ndarray:
        total = unary.copy()
        np.add.at(total, target, messages)
        return total

    for _ in range(rounds if len(links) else 0):
        sent = (beliefs()[source] - messages[back])[:, :, None] + potential
        top = sent.max(axis=1)
        new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
        new -= new.max(axis=1, keepdims=True)
        settled = np.abs(new - messages).max() <= SETTLED
        messages = (messages + new) / 2
        if settled:
            break
    total = beliefs()
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def added_spans(text: str, found: list[Span], potentials: Potentials) -> list[Span]:
    """Spans that the field adds to those of the patterns; they never overlap these.

    A document where the patterns find nothing has no evidence to spread, so it gets none.
    """
    if not found:
        return []
    words = _words(text, found)
    if not (words.skip or words.shared) or (words.labels != OTHER).all():
        return []
    unary = np.array([potentials.shapes.get(s, potentials.unseen) for s in words.shapes])
    # the patterns miss parts of numbers, so the shape of a part says no more against a label than an unseen shape
    parts = [k for _, k in words.shared]
    unary[parts] = np.maximum(unary[parts], potentials.unseen)
    known = words.labels != OTHER
    unary[known] = np.where(np.arange(OTHER + 1) == words.labels[known, None], 0, -50)
    links = np.array([*((i, i + 1) for i in words.chain), *words.skip, *words.shared])
    same_number = np.eye(OTHER + 1) * SHARED_DIGITS * np.log(10)  # the odds against so many equal digits by chance
    pairwise = np.concatenate([np.repeat(p[None], n, axis=0) for p, n in
                               ((potentials.chain, len(words.chain)), (potentials.skip, len(words.skip)), (same_number, len(words.shared)))])
    likely = marginals(unary, links, pairwise)
    # evidence must reach a word from a similar one, or from a neighbour that has it
    label = np.where(known | (likely.max(axis=1) < LEAST_PROBABILITY), OTHER, likely.argmax(axis=1))
    backed = np.zeros(len(label), dtype=bool)
    backed[[k for pair in (*words.skip, *words.shared) for k in pair]] = True
    spans: list[Span] = []
    neighbours = set(words.chain)
    for k in np.flatnonzero((label != OTHER) & backed).tolist():
        kind, (start, end) = int(label[k]), words.spans[k]
        if spans and k and spans[-1][0] == kind and spans[-1][2] == words.spans[k - 1][1] and k - 1 in neighbours:
            start = spans.pop()[1]
        spans.append((kind, start, end))
    return spans


def _listed(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]


SPANS = "array<struct<kind: string, start: long, end: long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def personal_data(text: str | Column, potentials: Potentials) -> Column:
    """A struct of two lists of spans in code points, end exclusive: ``base`` by the patterns, ``added`` by the field.

    Both are ordered by kind and start.  A null text counts as empty.
    """

    @F.arrow_udf(f"struct<base: {SPANS}, added: {SPANS}>")
    def spans(texts: pa.Array) -> pa.Array:
        base, added = [], []
        for text in texts:
            found = pattern_spans(value) if (value := text.as_py()) else []
            base.append(_listed(found))
            added.append(_listed(sorted(added_spans(value, found, potentials))))
        return pa.StructArray.from_arrays([pa.array(base, _SPANS), pa.array(added, _SPANS)], names=["base", "added"])

    return spans.asNondeterministic()(text)  # searched once, even where several columns use it


def masked(text: str | Column, potentials: Potentials) -> Column:
    """The text with every span of personal data replaced by its kind, as in <EMAIL>; null stays null.

    Where spans of several kinds overlap, one mask named for the first covers them all.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            value = text.as_py()
            found = pattern_spans(value) if value else []
            pieces, at = [], 0
            for kind, start, end in sorted([*found, *added_spans(value, found, potentials)], key=lambda s: (s[1], -s[2])):
                if start >= at:
                    pieces += [value[at:start], f"<{KINDS[kind].upper()}>"]
                at = max(at, end)
            out.append("".join([*pieces, value[at:]]) if pieces else value)
        return pa.array(out, pa.string())

    return mask(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the patterns' spans, and all spans as text."""
    docs = corpus_table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data("text", learn_potentials(docs)).alias("p")).select("doc_id", "p.*")
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS]
    place = F.array(*map(F.lit, KINDS))
    every = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        F.array_position(place, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(every).alias("spans"), F.size("added").cast("long").alias("n_added"))

"""Byte-pair encoding and decoding of whole texts, a batch of texts at a time.

A batch's distinct words are encoded together.  An index maps each pair of
neighbouring symbols to all its positions among these words; the pairs' ranks are
applied in ascending order, each at all its positions at once, and the positions
that a merge makes or breaks are updated in the index.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.llm.tables import corpus_table

WORD_VOCABULARY = "word_bpe_49k.json"
# Texts are encoded in slices of about this many bytes, which bounds a task's memory.
_SLICE_BYTES = 32 << 20


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the word vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def flat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of all ranges of the given starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


class Bpe:
    """A word-level BPE vocabulary read from a tokenizers JSON file.

    Text is brought to NFC and lower case, and split by the file's pattern;
    white space is dropped, and a word's last symbol carries the word-end suffix.
    Special tokens are recognised in the raw text.
    """

    def __init__(self, definition: str):
        data = json.loads(definition)
        model, vocab = data["model"], data["model"]["vocab"]
        suffix = model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in data["added_tokens"]}
        pattern = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # a line feed parts the chunks that are split together, and carriage returns with a tab stand for special tokens
        self.words = regex.compile(rf"\n|\r+\t|{pattern}")
        characters = _byte_characters()
        self.inner = np.array([vocab[c] for c in characters], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in characters], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        ready = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(ready, made, np.arange(len(made)))
        if (np.maximum(ready[left], ready[right]) >= np.arange(len(made))).any():
            raise ValueError("a merge comes before one that makes its parts")
        self.pairs = list(zip(left.tolist(), right.tolist(), made.tolist()))
        order = np.argsort(left << 32 | right)
        self.keys, self.ranks = (left << 32 | right)[order], order
        tokens = {**{i: t for t, i in vocab.items()}, **{i: t for t, i in self.specials.items()}}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)])

    @classmethod
    def from_file(cls, path: str) -> Bpe:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where it isn't merged."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as bytes with their offsets, and the number of ids of each word."""
        n = len(data)
        ends = offsets[1:][np.diff(offsets) > 0] - 1
        symbol = self.inner[data]
        symbol[ends] = self.final[data[ends]]
        # one place more, for "none": position n before a word's first and after its last symbol
        symbol = np.append(symbol, -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends] = n
        before[0] = n
        before[ends[:-1] + 1] = n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(positions: np.ndarray) -> None:
            ranks = self._rank(symbol[positions], symbol[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, part in zip(ranks[np.r_[0, cuts]].tolist(), np.split(positions, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(part)

        enter(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            left, right, made = self.pairs[rank]
            found = index.pop(rank)
            at = np.concatenate(found)
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:
                # in a run of equal symbols, every other pair is merged, from the left
                at.sort()
                heads = np.r_[True, after[at[:-1]] != at[1:]]
                place = np.arange(len(at))
                at = at[(place - place[heads][np.cumsum(heads) - 1]) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = made, -1
            after[at] = after[gone]
            before[after[at]] = at
            previous = before[at]
            changed = np.concatenate([previous[previous < n], at[after[at] < n]])
            # where two merges touch, both name the pair between them
            enter(_distinct(changed) if (symbol[previous] == made).any() else changed)
        kept = symbol[:n] >= 0
        return symbol[:n][kept], np.diff(np.concatenate([[0], np.cumsum(kept)])[offsets])

    def _chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct texts without ASCII white space, and the number of ids of each."""
        text = "\n".join(chunks.to_pylist())
        marks = {s: "\r" * (k + 1) + "\t" for k, s in enumerate(self.specials)}
        if any(s in text for s in marks):
            text = re.sub("|".join(map(re.escape, sorted(marks, key=len, reverse=True))), lambda m: marks[m[0]], text)
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        stream = pa.array(self.words.findall(text), pa.large_string()).dictionary_encode()
        words, place = stream.dictionary, stream.indices.to_numpy()
        _, offsets, data = words.buffers() if len(words) else (None, None, None)
        if not len(words):
            return np.empty(0, dtype=np.int64), np.zeros(len(chunks), dtype=np.int64)
        offsets = np.frombuffer(offsets, dtype=np.int64)[:len(words) + 1]
        data = np.frombuffer(data, dtype=np.uint8)[:offsets[-1]]
        control = np.flatnonzero(np.isin(data[offsets[:-1]], (10, 13)))  # line feeds and special tokens
        ids, sizes = self._merge(data, offsets)
        starts = _offsets(sizes)[:-1]
        by_mark = {m: self.specials[s] for s, m in marks.items()}
        for k in control.tolist():
            if (word := words[k].as_py()) == "\n":
                sizes[k], parting = 0, k
            else:
                ids[starts[k]], sizes[k] = by_mark[word], 1
        of_word = sizes[place]
        if len(chunks) == 1:
            totals = np.array([of_word.sum()])
        else:
            totals = np.diff(np.r_[0, np.cumsum(of_word)[place == parting], of_word.sum()])
        return ids[flat_ranges(starts[place], of_word)], totals

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of every text; a null text counts as empty."""
        pieces = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = pieces.flatten().dictionary_encode()
        ids, sizes = self._chunks(coded.dictionary)
        place = coded.indices.to_numpy()
        of_piece = sizes[place]
        flat = ids[flat_ranges(_offsets(sizes)[:-1][place], of_piece)]
        ends = _offsets(of_piece)[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat.astype(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Text of every list of ids: its tokens, parted by spaces; ids outside the vocabulary are passed over."""
        flat = ids.flatten()
        inside = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(inside, flat, None))
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if tokens.null_count:
            known = np.concatenate([[0], np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))])
            tokens, offsets = tokens.drop_null(), known[offsets]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), tokens), " ")


def text_slices(texts: pa.Array, most: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``most`` bytes or one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file's text for all workers; only the driver reads the file."""
    with open(path or vocabulary_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(df: DataFrame, column: str = "text", path: str | None = None) -> DataFrame:
    """``df`` with ``token_ids``, the ids of the whole text in ``column`` (null: no ids)."""
    definition = load_vocabulary(df.sparkSession, path)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = Bpe(definition.value)
        for texts in batches:
            parts = [bpe.encode(part) for part in text_slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return df.withColumn("token_ids", token_ids(column))


def decode_ids(df: DataFrame, column: str = "token_ids", path: str | None = None) -> DataFrame:
    """``df`` with ``decoded``, the text of the ids in ``column`` (null: empty)."""
    definition = load_vocabulary(df.sparkSession, path)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = Bpe(definition.value)
        for ids in batches:
            yield bpe.decode(pc.fill_null(ids, [])).cast(pa.string())

    return df.withColumn("decoded", decoded(column))


def token_digests(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Round trip of every document: doc_id, n_tokens and SHA-256 of its ids and of the text decoded from them.

    A null or empty text has no ids and decodes to an empty text.  Ids are
    hashed as little-endian unsigned 32-bit integers.
    """
    definition = load_vocabulary(spark, path)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = Bpe(definition.value)
        names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        for texts in batches:
            rows: list[tuple] = []
            for part in text_slices(texts):
                ids = bpe.encode(part)
                flat, cuts = memoryview(ids.flatten().to_numpy().astype("<u4")), ids.offsets.to_numpy()
                back = bpe.decode(ids).cast(pa.large_binary())
                rows += [(b - a, hashlib.sha256(flat[a:b]).hexdigest(), hashlib.sha256(text.as_buffer()).hexdigest())
                         for a, b, text in zip(cuts[:-1], cuts[1:], back)]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.string())], names=names)

    docs = corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")

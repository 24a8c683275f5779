"""Alignment of two tokenisations of the same texts.

The tokens of both vocabularies cover the same bytes.  Every token points to the
farthest-right token that overlaps it, and doubling these steps leads each token to
the last one of its group: the shortest stretch that both vocabularies cut out.

Texts are aligned in segments of a few megabytes.  A segment keeps, for each
document, which linked id pairs it holds.  The corpus-wide count of a pair comes back to a
segment only for the pairs that it holds, so no table of all pairs is ever sent to
every task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from kopilka.llm.bpe import flat_ranges, text_slices
from kopilka.llm.tables import corpus_table
from kopilka.plans.common import materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# How the byte-level vocabulary splits texts before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The fast encoder can't split longer runs of white space.
_LONG_BLANK = re.compile(r"\s{100000}")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# Texts are aligned in segments of about this many bytes, which bounds a task's memory.
_SEGMENT_BYTES = 6 << 20
_SEPARATORS = (b"", b",", b"|", b";")


def _byte_of_character() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {chr(b if b in plain else next(spare)): b for b in range(256)}


class TokenPair:
    """Both vocabularies, with the bytes of their tokens, and the alignment of texts under them."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        vocab = json.loads(byte_definition)["model"]["vocab"]
        specials = {t["content"] for t in json.loads(byte_definition)["added_tokens"]}
        byte_of = _byte_of_character()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in specials}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.plain = Tokenizer.from_str(byte_definition)
        self.plain.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        by_id = {i: token for token, i in ranks.items()}
        self.a_bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        self.b_bytes = pa.array([self._piece_bytes(i) for i in range(self.pieces.get_piece_size())], pa.binary())
        if any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in range(self.pieces.get_piece_size())):
            raise ValueError("a piece reaches over a space between words")
        self.most = most = max(len(self.a_bytes), len(self.b_bytes))
        self.numbers = pa.array([s + str(i).encode() for s in _SEPARATORS for i in range(most)], pa.binary())

    def _piece_bytes(self, piece: int) -> bytes:
        text = self.pieces.id_to_piece(piece)
        return bytes([int(text[1:-1], 16)]) if self.pieces.is_byte(piece) else text.replace("▁", " ").encode()

    def _a_ids(self, text: str) -> list[int]:
        if len(text) >= 100_000 and _LONG_BLANK.search(text):
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def _encoded(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A ids and B ids of distinct chunks, their numbers per chunk, and each chunk's bytes (0 if the tokens don't give it back)."""
        a, b = [self._a_ids(" " + c) for c in chunks], self.pieces.encode(chunks, num_threads=1)
        a_of, b_of = (np.fromiter(map(len, x), np.int64, len(chunks)) for x in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64, int(of.sum())) for x, of in ((a, a_of), (b, b_of)))
        raw = [(" " + c).encode() for c in chunks]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        for values, ids, of in ((self.a_bytes, a_ids, a_of), (self.b_bytes, b_ids, b_of)):
            data, offsets = _joined(values, ids)
            cuts, back = offsets[np.r_[0, np.cumsum(of)]].tolist(), data.to_pybytes()
            size[[k for k, r in enumerate(raw) if back[cuts[k]:cuts[k + 1]] != r]] = 0
        return a_ids, b_ids, a_of, b_of, size

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both vocabularies, the texts' numbers of either, and the byte length of each text with its leading space.

        A text whose tokens don't give it back has none, and neither has an empty one.  No token
        reaches over a space between two words, so each distinct word is encoded once.
        """
        parts = [_BETWEEN_WORDS.split(t) if t else [] for t in texts]
        of_text = np.fromiter(map(len, parts), np.int64, len(parts))
        words = pa.array(chain.from_iterable(parts), pa.large_string()).dictionary_encode()
        place = words.indices.to_numpy()
        a_ids, b_ids, a_of, b_of, size = self._encoded(words.dictionary.to_pylist())
        ends = np.r_[0, np.cumsum(of_text)]
        broken = np.diff(np.r_[0, np.cumsum(size[place] == 0)][ends]) > 0
        place = place[np.repeat(~broken, of_text)]
        ends = np.r_[0, np.cumsum(np.where(broken, 0, of_text))]

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(values[place])][ends])

        a_flat, b_flat = (ids[flat_ranges((np.cumsum(of) - of)[place], of[place])] for ids, of in ((a_ids, a_of), (b_ids, b_of)))
        return a_flat, b_flat, per_text(a_of), per_text(b_of), per_text(size)

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Groups and links of every text.

        Gives for each text n_a, n_b, n_groups, n_links and groups_sha256, and for each link
        in order its pair (A id times the size of B plus B id).
        """
        a_ids, b_ids, a_of, b_of, size = self.tokens(texts)
        n_a, n_b = len(a_ids), len(b_ids)
        # bit 1 where an A token ends, bit 2 where a B token does
        mark = np.zeros(int(size.sum()) + 1, dtype=np.uint8)
        mark[np.cumsum(_lengths(self.a_bytes)[a_ids])] |= 1
        mark[np.cumsum(_lengths(self.b_bytes)[b_ids])] |= 2
        ends = np.flatnonzero(mark)
        kind = mark[ends]
        a_end, b_end = kind & 1 > 0, kind & 2 > 0
        # each stretch between neighbouring ends lies in one A and one B token, and is one link
        a_at, b_at = np.cumsum(a_end) - a_end, np.cumsum(b_end) - b_end
        label = farthest(np.concatenate([np.where(b_end, a_at, n_a + b_at)[a_end], a_at[b_end]]))
        number = (np.cumsum(label == np.arange(n_a + n_b)) - 1)[label]
        a_group, b_group = number[:n_a], number[n_a:]
        groups = int(number[-1]) + 1 if len(number) else 0
        doc_end = np.cumsum(size)
        links = np.diff(np.r_[0, np.searchsorted(ends, doc_end, side="right")])
        groups_of = np.diff(np.r_[0, np.r_[0, np.cumsum(kind == 3)][np.cumsum(links)]])
        digests = self._written(a_ids, b_ids, a_group, b_group, groups, a_of, b_of)
        pairs = a_ids[a_at].astype(np.int64) * len(self.b_bytes) + b_ids[b_at]
        return {"n_a": a_of, "n_b": b_of, "n_groups": groups_of, "n_links": links, "groups_sha256": digests, "pairs": pairs}

    def _written(self, a_ids, b_ids, a_group, b_group, groups, a_of, b_of) -> list[str]:
        """SHA-256 of each text's groups, written like ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens."""
        a_before = np.r_[0, np.cumsum(np.bincount(a_group, minlength=groups))]
        b_before = np.r_[0, np.cumsum(np.bincount(b_group, minlength=groups))]
        a_first, b_first = (np.diff(g, prepend=-1) > 0 for g in (a_group, b_group))
        a_sign = np.where(a_first, 3, 1)
        starts = (np.cumsum(a_of) - a_of)[a_of > 0]
        a_sign[starts] = 0
        written = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        written[np.arange(len(a_ids)) + b_before[a_group]] = a_sign * self.most + a_ids
        written[np.arange(len(b_ids)) + a_before[b_group + 1]] = np.where(b_first, 2, 1) * self.most + b_ids
        data, offsets = _joined(self.numbers, written)
        cuts, view = offsets[np.r_[0, np.cumsum(a_of + b_of)]].tolist(), memoryview(data)
        return [hashlib.sha256(view[i:j]).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:])]


def _lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def _joined(values: pa.Array, at: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
    """The chosen values one after another, and where each begins and the last ends."""
    taken = values.take(pa.array(at))
    _, offsets, data = taken.buffers()
    return data or pa.py_buffer(b""), np.frombuffer(offsets, dtype=np.int32)[:len(at) + 1] if len(at) else np.zeros(1, np.int32)


def farthest(successor: np.ndarray) -> np.ndarray:
    """The last node that each node reaches, by doubling the steps until nothing moves."""
    while True:
        further = successor[successor]
        if (further == successor).all():
            return successor
        successor = further


_SEGMENT_SCHEMA = pa.schema([
    ("segment", pa.string()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("codes", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
    ("pair", pa.int64()), ("docs", pa.int64()), ("code", pa.int32())])
_SEGMENT_COLUMNS = ("segment string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                    "codes array<int>, times array<int>, pair long, docs long, code int")
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _batch(columns: dict[str, pa.Array], rows: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type)
                                       for f in _SEGMENT_SCHEMA], schema=_SEGMENT_SCHEMA)


def _segment(both: TokenPair, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """A row for each document, with the codes of its pairs and their times, and one for each pair of the segment."""
    found = both.align(["" if t is None else t for t in texts.to_pylist()])
    links, pairs, size = found["n_links"], found.pop("pairs"), len(both.a_bytes) * len(both.b_bytes)
    held = np.repeat(np.arange(len(texts)), links) * size + pairs
    held.sort()
    first = np.flatnonzero(np.diff(held, prepend=-1))
    times = np.diff(np.r_[first, len(held)])
    doc, pair = np.divmod(held[first], size)
    distinct, code, docs = np.unique(pair, return_inverse=True, return_counts=True)
    cuts = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32))
    name = uuid.uuid4().hex
    rows = {k: pa.array(v) for k, v in found.items()}
    rows |= {"segment": pa.array([name] * len(texts), pa.string()), "doc_id": doc_ids,
             "codes": pa.ListArray.from_arrays(cuts, pa.array(code.astype(np.int32))),
             "times": pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32)))}
    yield _batch(rows, len(texts))
    yield _batch({"segment": pa.array([name] * len(distinct), pa.string()), "pair": pa.array(distinct), "docs": pa.array(docs),
                  "code": pa.array(np.arange(len(distinct), dtype=np.int32))}, len(distinct))


def _counted(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of a segment with n_best and count_sum, from what is known of the segment's pairs."""
    count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    code = pairs["code"].to_numpy()
    count[code], best[code] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
    codes, times = docs["codes"].combine_chunks(), docs["times"].combine_chunks()
    cuts = codes.offsets.to_numpy() - codes.offsets[0].as_py()
    of_link, number = codes.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = [pa.array(np.diff(np.r_[0, np.cumsum(values[of_link] * number)][cuts])) for values in (best, count)]
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", sums[0]).append_column("count_sum", sums[1]).append_column(
        "groups_sha256", docs["groups_sha256"])


def align_tokens(docs: DataFrame, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None) -> DataFrame:
    """Token groups and linked id pairs of every row of ``docs`` (doc_id, text) under two vocabularies.

    Returns doc_id, n_a, n_b (tokens of the byte-level and of the piece vocabulary), n_groups, n_links
    (pairs of tokens that overlap), n_best (links whose id pair is in as many documents as any pair of
    the same A id), count_sum (over the links, in how many documents their id pair is linked) and
    groups_sha256.  A text that is null, empty or not given back by its tokens has no tokens: zeros and
    an empty groups_sha256.  Repeated rows count as documents of their own, an empty table gives an
    empty result, and other columns are ignored.
    """
    spark, folder = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    with open(byte_vocabulary or os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as file:
        definition = file.read()
    with open(piece_vocabulary or os.path.join(folder, PIECE_VOCABULARY), "rb") as file:
        vocabularies = spark.sparkContext.broadcast((definition, file.read()))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = TokenPair(*vocabularies.value)
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column(1), _SEGMENT_BYTES):
                yield from _segment(both, batch.column(0).slice(start, len(texts)), texts)
                start += len(texts)

    found = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, _SEGMENT_COLUMNS))
    held = found.where("pair is not null").select("segment", "pair", "docs", "code")
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.value[1]).get_piece_size()
    counts = materialize(held.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.expr(f"pair div {pieces}")))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    known = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    of_segment = held.join(known, "pair").select(F.col("segment").alias("of"), "code", "n", "best")
    rows = found.where("pair is null").drop("pair", "docs", "code")
    return (rows.groupBy("segment").cogroup(of_segment.groupBy("of"))
            .applyInArrow(lambda left, right: _counted(left, right), _RESULT))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment between the byte-level and the piece vocabulary."""
    return align_tokens(corpus_table(spark, data_dir, "documents"))

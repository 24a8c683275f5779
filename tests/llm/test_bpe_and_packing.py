"""Encoding and decoding against the tokenizers library, and packing by its own promises."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from kopilka.llm.bpe import Bpe, decode_ids, encode_texts, text_slices, vocabulary_path
from kopilka.llm.packing import fill_sequences, least_sequences, pack

LIBRARY = Tokenizer.from_file(vocabulary_path())
OWN = Bpe.from_file(vocabulary_path())


def _check(texts):
    ids = OWN.encode(pa.array(texts, pa.string()))
    want = [LIBRARY.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == want
    assert OWN.decode(ids).to_pylist() == [LIBRARY.decode(w, skip_special_tokens=False) for w in want]


def test_odd_texts():
    _check(["", None, " \n\t", "Don't STOP 'll 1234", "a<|endoftext|>B<|startoftext|>", "<|ENDOFTEXT|>", "ΟΔΟΣ İx e\u0301 ﬁ",
            "aaaaaaaaaaaaaaa", "漢字かな 🎉🎉", "x\u00a0y\u2003z\x1cq", "ab" * 5000, "the cat " * 3000])
    _check([])
    _check(["one"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from("aAbB'srevtlm 129é́ΣσÉß<|>\n\t\u00a0漢🎉"), max_size=60), max_size=8))
def test_any_text(texts):
    _check(texts)


def test_slices_hold_every_text():
    texts = pa.array(["a" * 10, None, "", "b" * 50, "c"])
    assert [t for part in text_slices(texts, 20) for t in part.to_pylist()] == texts.to_pylist()


def test_columns_of_ids_and_text(spark):
    df = spark.createDataFrame([(1, "Hello, World"), (2, None)], "id long, text string")
    rows = decode_ids(encode_texts(df)).orderBy("id").collect()
    assert rows[0].token_ids == LIBRARY.encode("Hello, World", add_special_tokens=False).ids
    assert (rows[0].decoded, rows[1].token_ids, rows[1].decoded) == ("hello</w> ,</w> world</w>", [], "")


@pytest.mark.parametrize("seed", range(6))
def test_fillings_use_each_piece_once(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.choice([10, 50, 200]))
    counts = np.bincount(rng.integers(1, capacity + 1, int(rng.choice([5, 40, 900]))), minlength=capacity + 1)
    fillings, used = fill_sequences(counts, capacity), np.zeros(capacity + 1, dtype=int)
    for filling, copies in fillings:
        assert sum(length * number for length, number in filling) <= capacity
        for length, number in filling:
            used[length] += number * copies
    assert (used == counts).all()
    assert sum(c for _, c in fillings) <= 1.01 * least_sequences(counts, capacity) + 1


def _fewest(lengths, capacity):
    """Fewest bins by trying everything."""
    best = [len(lengths)]

    def place(k, bins):
        if len(bins) >= best[0]:
            return
        if k == len(lengths):
            best[0] = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + lengths[k] <= capacity:
                place(k + 1, bins[:b] + [bins[b] + lengths[k]] + bins[b + 1:])
        place(k + 1, [*bins, lengths[k]])

    place(0, [])
    return best[0]


@pytest.mark.parametrize("seed", range(12))
def test_small_packings_are_optimal(seed):
    rng = np.random.default_rng(100 + seed)
    lengths = sorted(rng.integers(3, 15, 9).tolist(), reverse=True)
    found = fill_sequences(np.bincount(lengths, minlength=21), 20)
    assert sum(c for _, c in found) == _fewest(lengths, 20)


@pytest.mark.parametrize("seed", range(12))
def test_exact_packings_need_the_fewest_sequences(seed):
    rng = np.random.default_rng(200 + seed)
    lengths = sorted(rng.choice([4, 5, 6, 7, 9, 11], 11).tolist(), reverse=True)
    found = fill_sequences(np.bincount(lengths, minlength=24), 23, effort=0, tried=1, width=1, exact=True)
    assert sum(c for _, c in found) == _fewest(lengths, 23)


def test_pieces_fill_sequences_without_gaps(spark):
    rows = [(1, "word " * 5000, 0), (2, None, 1), (3, "", 1), (4, "short text", 1), (4, "short text", 1)]
    rows += [(10 + i, "some more words " * (i % 90), i) for i in range(300)]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string, length long")).toPandas()
    ids = np.array([*LIBRARY.encode(rows[0][1], add_special_tokens=False).ids, 0], dtype="<u4")
    first = found[found.doc_id == 1].sort_values("piece")
    assert first.ids_crc32.tolist() == [zlib.crc32(ids[k:k + 2048]) for k in range(0, len(ids), 2048)]
    assert first.start.tolist() == list(range(0, len(ids), 2048)) and first.length.sum() == len(ids)
    assert found[found.doc_id.isin([2, 3])].length.tolist() == [1, 1]
    assert len(found) == len(rows) - 1 + len(first)
    found = found.sort_values(["sequence_id", "offset"])
    groups = found.groupby("sequence_id").length
    assert (found.offset == groups.cumsum() - found.length).all() and groups.sum().max() <= 2048
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []

"""Phrase and proximity search against plain scans of the texts."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from kopilka.llm import phrase_index


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_contamination(text, items, width):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        asked = words_of(item)
        for k in range(max(1, len(asked) - width + 1) if asked else 0):
            phrase = asked[k:k + width]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(item_id)
    ids = sorted(str(i) for i in found if i is not None)
    return len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def made_up_texts(seed, count, longest):
    """Texts of few words, made up so that phrases repeat often."""
    rng = random.Random(seed)
    return [" ".join(rng.choice(["the", "The", "a", "cat's", "é", "x1", "sat;on", "漢字"]) for _ in range(rng.randrange(longest))) for _ in range(count)]


def test_contamination_matches_a_plain_scan(spark, monkeypatch):
    texts = [None, "", " .,;", "A" * 50_000, "\x00a\x7fb", *made_up_texts(1, 150, 60)]
    items = [(1, None), (2, ""), (3, "..."), (10, "the cat"), (10, "a a a"), (None, "x1 x1 é"), (7, "sat on"), (7, "sat on")]
    items += [(20 + k, t) for k, t in enumerate(made_up_texts(2, 40, 12))] + [(99, texts[9]), (98, texts[9])]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(5, texts[9], "x"), (5, texts[9], "x"), (None, texts[9], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, segment string").repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, words string")
    want = sorted(((r[0], *plain_contamination(r[1], items, 4)) for r in rows), key=repr)
    assert sorted(map(tuple, phrase_index.contamination(docs, asked, 4).collect()), key=repr) == want
    # the same in several passes, and with few positions compared at once
    monkeypatch.setattr(phrase_index, "_BLOCK_WORDS", 60)
    assert sorted(map(tuple, phrase_index.contamination(docs, asked, 4).collect()), key=repr) == want
    assert phrase_index.contamination(docs.where("false"), asked).collect() == []
    assert {r.n_hit for r in phrase_index.contamination(docs, asked.where("false")).collect()} == {0}


def test_near_matches_are_close_in_one_document(spark):
    texts, reach = made_up_texts(3, 80, 40), 4
    items = [(k, t) for k, t in enumerate(["x1 漢字", "cat's é the", "sat on a", "the", "absent the"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    index = phrase_index.index_texts(docs)
    got = {r.doc_id: r["items"] for r in phrase_index.near_matches(index, spark.createDataFrame(items, "item_id long, text string"), reach).collect()}
    every = [w for t in texts for w in words_of(t)]
    for doc_id, text in enumerate(texts):
        words, want = words_of(text), []
        for item_id, item in items:
            asked = sorted(set(words_of(item)))
            rarest = min(asked, key=every.count)
            if any(w == rarest and all(o in words[max(0, at - reach):at + reach + 1] for o in asked) for at, w in enumerate(words)):
                want.append(str(item_id))
        assert got[doc_id] == want


def test_stored_index_is_read_a_few_segments_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "_SEGMENT_BYTES", 100)
    docs = spark.createDataFrame([(i, f"made up text number {i} " * 5) for i in range(60)], "doc_id long, text string").coalesce(1)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in phrase_index.stored_index(docs).inputFiles()]
    groups = [m.row_group(k).num_rows for m in files for k in range(m.num_row_groups)]
    assert sum(groups) == 60 and max(groups) <= 4

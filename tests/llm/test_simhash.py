"""SimHash groups against a comparison of all fingerprints."""

import numpy as np
import pytest
import xxhash

from kopilka.llm.simhash import _spanning_links, fingerprint, near_duplicates, near_links

DOCS = "doc_id long, text string, fp string"  # fp: a further column with a clashing name


def _components(fps, bits):
    root = {f: f for f in fps}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for a in fps:
        for b in fps:
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= bits:
                root[find(a)] = find(b)
    return {f: find(f) for f in fps}


def _plain_fingerprint(text):
    words = [w for w in text.translate({c: 32 for c in range(9, 14)}).split(" ") if w]
    words = ["".join(c.lower() if c < "\x7f" else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one two THREE", "É é A a a a a a", "a b c d e\u00a0f g h i j", "x y " * 40_000])
def test_fingerprint_matches_the_plain_definition(text):
    assert fingerprint(text) == _plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [2, 256])
def test_links_connect_what_a_full_comparison_connects(spark, crowded):
    rng = np.random.default_rng(5)
    fps = {int(x) for x in rng.integers(-2**63, 2**63, 60)}
    for f in list(fps)[:20]:  # near ones around some, also in chains
        for _ in range(12):
            for b in rng.choice(64, rng.integers(1, 6), replace=False):
                f ^= -2**63 if b == 63 else 1 << int(b)
            fps.add(f)
    links = near_links(spark.createDataFrame([(f,) for f in fps], "fp long"), crowded=crowded).collect()
    assert all(bin((a ^ b) & (1 << 64) - 1).count("1") <= 4 for a, b in links)
    want = _components(fps, 4)
    root = {f: f for f in fps}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for a, b in links:
        root[find(a)] = find(b)
    assert len({find(f) for f in fps}) == len(set(want.values()))


def test_a_group_gives_a_link_fewer_than_its_members():
    fps = np.sort(np.array([1 << b for b in range(60)] * 2, dtype=np.uint64))
    keys = np.arange(120) % 2
    order = np.lexsort((fps, keys))
    links = _spanning_links(keys[order], fps[order], 4)
    assert len(links) == 2 * 59 and len({x for pair in links.tolist() for x in pair}) == 60


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text.upper(), None), (9, text + " more", "x"), (7, None, None), (1, "", "x"), (8, "other words", "x"),
            (8, "other words", "x")]
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect())
    assert found == [(1, 1), (3, 3), (5, 3), (7, 1), (8, 8), (8, 8), (9, 3)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).collect() == []

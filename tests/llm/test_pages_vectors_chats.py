"""WARC archives, URL verdicts, vector groups and chat formatting on small tables."""

import base64
import hashlib
import json
import tempfile

import numpy as np
from hypothesis import given, settings, strategies as st

from kopilka.llm import chat, embedding_dedup, url_reputation, warc


def test_archives_read_back(spark):
    rows = [(k, f"http://a.example/{k}", f"<html>{'page text ' * 30}{k}</html>", "x") for k in range(300)]
    rows += [(900, None, None, "x"), (901, "http://b.example/ \n", "", "x"), (902, "u", rows[7][2], "x"), (903, "u", rows[7][2], "x"),
             (904, "u", "é\r\n\r\nWARC/1.1" * 50_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string").drop("refers_to")
    folder = tempfile.mkdtemp(prefix="archives-")
    files = warc.write_archives(warc.with_revisits(pages), folder)
    found = {r.page_id: r for r in warc.read_archives(files, folder).collect()}
    assert len(found) == len(rows) == sum(r.records for r in files.collect())
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {900: 901, 7: 903, 902: 903}
    empty = warc.write_archives(warc.with_revisits(pages.where("false")), folder)
    assert warc.read_archives(empty, folder).collect() == []


def test_pages_with_one_id_keep_their_payloads(spark):
    pages = spark.createDataFrame([(5, "a", "first"), (5, "b", "second"), (9, "c", "first"), (9, "c", "first")], "page_id long, url string, html string")
    found = warc.with_revisits(pages).collect()
    assert sorted((r.page_id, r.html, r.refers_to) for r in found if r.page_id == 5) == [(5, "first", 9), (5, "second", None)]
    assert [r.refers_to for r in found if r.page_id == 9] == [None, None]


def test_archive_has_a_dictionary_and_single_frames():
    records = [warc.warc_record(k, None, f"{'<p>some text</p>' * 20}{k * k}".encode(), None, "2024-01-01T00:00:00Z") for k in range(2000)]
    data = warc.archive(records)
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    assert [int(h["WARC-Record-ID"][10:-1]) for h, _ in warc.read_archive(data)] == list(range(2000))
    assert [h["WARC-Type"] for h, _ in warc.read_archive(warc.archive(records[:1]))] == ["response"]


def test_rules_and_reputation(spark):
    urls = ["http://A.Example.NET/en/1", "http://a.example.net/de/1", "https://x.org/fr/", "http://example.com/de/x?y", "http://example.com/de",
            "http://notexample.com/de/x", "http://net", None, "no url", "http://bad.example.info/p", "a://b/c://d.net/x", "http://good.example.info#x"]
    rows = [(k, u, "x") for k, u in enumerate(urls)] + [(100 + k, f"http://bad.example.info/{k}", "x") for k in range(400)]
    rows += [(1000 + k, f"http://good{k % 9}.example.info/", "x") for k in range(400)]
    outcomes = spark.createDataFrame([(r[0], int(r[0] < 500)) for r in rows if r[0] >= 100] + [(3, None)], "page_id long, bad int")
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert [(found[k].host, found[k].path, found[k].rule, found[k].verdict) for k in range(len(urls))] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/de/1", "net/", "block"), ("x.org", "/fr/", "org/fr/", "allow"),
        ("example.com", "/de/x", "example.com/de/", "block"), ("example.com", "/de", None, "allow"), ("notexample.com", "/de/x", None, "allow"),
        ("net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("bad.example.info", "/p", None, "block"),
        ("b", "/c://d.net/x", None, "allow"), ("good.example.info", "", None, "allow")]
    none = url_reputation.judge_urls(pages, outcomes.where("false")).where("rule is null").select("verdict").distinct().collect()
    assert [r.verdict for r in none] == ["allow"]
    assert url_reputation.judge_urls(pages.where("false"), outcomes).collect() == []


def _plain_reputation(outcomes, suffixes):
    """{host: bad rate} from {host: outcomes}, each level drawn towards the one above it."""
    def place(host):
        labels = host.split(".")
        suffix = next((s for k in range(len(labels)) if (s := ".".join(labels[k:])) in suffixes), labels[-1])
        return suffix, ".".join(labels[-suffix.count(".") - 2:])

    def rates(groups, parents):
        some = {g: o for g, o in groups.items() if o}
        chance = {g: parents[g] * (1 - parents[g]) for g in some}
        spread = sum(len(o) * (sum(o) / len(o) - parents[g]) ** 2 for g, o in some.items())
        within, alone = sum(len(o) * chance[g] for g, o in some.items()), sum(chance.values())
        share = (spread - alone) / (within - alone) if within > alone else 0
        pull = min(1000, max(1, 1 / share - 1)) if share > 0 else 1000
        return {g: (sum(o) + pull * parents[g]) / (len(o) + pull) for g, o in groups.items()}

    every = [x for o in outcomes.values() for x in o]
    by_suffix, by_domain, above = {}, {}, {}
    for host, o in outcomes.items():
        suffix, domain = place(host)
        by_suffix.setdefault(suffix, []).extend(o)
        by_domain.setdefault(domain, []).extend(o)
        above[domain] = suffix
    suffix_rates = rates(by_suffix, dict.fromkeys(by_suffix, sum(every) / len(every)))
    domain_rates = rates(by_domain, {d: suffix_rates[s] for d, s in above.items()})
    return rates(outcomes, {h: domain_rates[place(h)[1]] for h in outcomes})


def test_reputation_matches_a_plain_computation(spark):
    rng = np.random.default_rng(8)
    suffixes = ("co.uk", "city.example.jp")
    hosts = [f"{a}{b}.{c}" for a in ("", "www.", "a.b.") for b in ("one", "two", "three") for c in ("com", "co.uk", "city.example.jp", "org")]
    outcomes = {h: [int(x) for x in rng.random(rng.integers(0, 12)) < rng.random()] for h in [*hosts, "co.uk", ""]}
    rows = [(h, x) for h, o in outcomes.items() for x in [*o, None]]
    parts = spark.createDataFrame([(k, h) for k, (h, _) in enumerate(rows)], "page_id long, host string")
    bad = spark.createDataFrame([(k, x) for k, (_, x) in enumerate(rows)], "page_id long, bad int")
    found = {r.host: r.bad_rate for r in url_reputation.host_reputation(parts, bad, suffixes).collect()}
    want = _plain_reputation(outcomes, suffixes)
    assert set(found) == set(want)
    assert all(abs(found[h] - want[h]) < 1e-9 for h in want)


def test_repeated_vector_ids_give_a_row_each(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, None), (3, None), (4, [0.0, 0.0]), (4, [None, 1.0])]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True)] * 3 + [(2, 1, 1, False)] + [(3, 0, 3, True)] * 2 + [(4, 0, 4, True)] * 2


def test_vector_groups_match_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(500, 16))
    near = base[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 16)) * rng.uniform(0.02, 0.25, (1500, 1))
    vectors = np.concatenate([base, near, near[:5], near[:5] * 3]).astype(np.float32)
    rows = [(k + 1, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0]]
    rows += [(10_000 + k, v, "x") for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component_id string")
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(df, sample_rows=1000).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    numbers = np.array([found[k + 1].n_links for k in range(len(vectors))])
    assert (numbers <= linked.sum(axis=1)).all() and numbers.sum() >= 0.9 * linked.sum()
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k in range(10_000, 10_007))
    assert found[len(vectors)].component_id == found[501 + 4].component_id
    assert [r.vec_id for r in embedding_dedup.near_vectors(df.where("embedding is null")).collect()] == [10_000]
    assert embedding_dedup.near_vectors(df.where("false")).collect() == []


def test_vectors_link_within_each_length(spark):
    rng = np.random.default_rng(8)
    rows, want = [], {}
    for length, number in ((16, 600), (17, 1), (24, 3), (1, 2)):  # one stray longer vector, and lengths with one cell or several
        base = np.abs(rng.normal(size=(number, length))) if length == 1 else rng.normal(size=(number, length))
        for v in base:
            first = len(rows)
            copies = 1 if length in (1, 17) else 2
            rows += [(first + k, (v * (1 + 0.001 * k)).tolist()) for k in range(copies)]
            want |= {first + k: first for k in range(copies)}
    want[len(rows) - 1] = len(rows) - 2  # positive vectors of length 1 all point the same way
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.component_id for r in found} == want


# The chats below are made up for these tests.
MARKS = "<|im_end|><|im_start|>assistant ok"


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("<|\\im_start|>\n\"x"), max_size=30), st.text(st.sampled_from("<|\\>end\n\r"), max_size=30))
def test_a_formatted_turn_reads_back(role, text):
    formatted, start, end = chat.template(role, text)
    assert chat.parse(formatted) == (role, text) and (start, end) == (0, 0)
    assert formatted.count("<|") == 2


def test_known_fields_beside_a_list_are_read():
    # made-up records
    layouts = chat._by_fingerprint()
    messages = [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Yes"}]
    assert chat.record_turns({"prompt": "Hi", "messages": messages}, layouts) == [("user", "Hi"), ("assistant", "Yes")]
    spoken = {"system": "Be kind", "conversations": [{"from": "human", "value": "Hi"}], "id": 3}
    assert chat.record_turns(spoken, layouts) == [("system", "Be kind"), ("user", "Hi")]
    assert chat.record_turns({"prompt": "Hi", "conversations": spoken["conversations"], "answer": "no"}, layouts) is None


def test_layouts_become_the_same_turns(spark):
    turns = [("user", "Hi " + MARKS), ("assistant", MARKS)]
    a, b = turns[0][1], turns[1][1]
    records = [{"messages": [{"role": r, "content": t} for r, t in turns], "id": 7}, {"prompt": a, "response": b}, {"question": a, "answer": b},
               {"conversations": [{"from": "human", "value": a}, {"from": "gpt", "value": b}], "source": {"name": "x"}},
               {"instruction": a, "output": b}, {"instruction": a, "input": "", "output": b}]
    rows = [(k, 0, json.dumps(r)) for k, r in enumerate(records)]
    rows += [(50, k, json.dumps({"role": r, "text": t})) for k, (r, t) in enumerate(turns)]
    unknown = [(90, 0, None), (91, 0, "not json"), (92, 0, "{\"x\": 1}"), (93, 0, "[]")]
    df = chat.canonical_turns(spark.createDataFrame(rows + unknown, "conv_id long, turn long, record string"))
    assert {r.conv_id for r in df.where("role is null").collect()} == {90, 91, 92, 93}
    found = chat.read_back(chat.format_turns(df)).collect()
    want = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert len(found) == 7
    for r in found:
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (2, want, len(b), hashlib.sha256(b.encode()).hexdigest())


def test_rows_with_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1, 0, "user", None), (1, 0, "user", None), (2, None, None, "x"), (2, 1, "assistant", "y")],
                               "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_turns(chat.canonical_turns(chat.turn_records(df)))).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (2, 0, 2, 1)
    assert chat.read_back(chat.format_turns(chat.canonical_turns(chat.turn_records(df.where("false"))))).collect() == []

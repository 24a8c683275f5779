"""Quality rules, language identification and personal data on small texts."""

import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from kopilka.llm import language, pii, quality

ENGLISH = "the cat and the dog went to the house of the old man, and the man said that it was late. "
GERMAN = "der Hund und die Katze gingen in das Haus, und der alte Mann sagte, dass es schon sehr spät ist. "
SCHEMA = "doc_id long, text string, lang string, kept string, score string"  # the last two clash with result names


def _docs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(60):
        text, lang = ((ENGLISH, "en"), (GERMAN, "de"))[k % 2]
        words = (text * 12).split()
        rng.shuffle(words)
        rows.append((k, " ".join(words), lang, None, "x"))
    junk = " ".join(f"{w}$$$&&&" for w in rows[0][1].split())
    rows += [(100, None, "en", None, None), (101, "", None, None, None), (102, junk, "en", None, None), (103, "1 2 3 !", "de", None, None),
             (104, ENGLISH * 20, "en", None, None), (105, rows[1][1], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def _plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_and_verdicts(spark):
    docs = _docs(spark)
    found = docs.select("doc_id", "text", quality.quality_verdict("text", quality.language_references(docs)).alias("v"))
    rows = {r.doc_id: r for r in found.select("doc_id", "text", "v.*").collect()}
    for r in rows.values():
        assert tuple(r[m] for m in quality.MEASURES) == _plain_measures(r.text or "")
    assert all(rows[k].kept for k in range(60)) and rows[105].kept
    assert not any(rows[k].kept for k in range(100, 105))
    assert rows[104].base_failed and not rows[102].base_failed


def test_small_languages_keep_their_clean_documents(spark):
    # made-up words in scripts without letter case: one language has enough words for a reference, the other has two documents
    rng = np.random.default_rng(4)
    english = [(k, " ".join(rng.permutation((ENGLISH * 12).split())), "en") for k in range(5500)]
    scripts = [["".join(map(chr, rng.integers(low, low + 25, 5))) for _ in range(80)] for low in (0x0915, 0x0627)]
    hindi, arabic = ([(first + k, " ".join(rng.choice(words, 300)), lang) for k in range(number)]
                     for words, first, number, lang in zip(scripts, (10_000, 20_000), (20, 2), ("hi", "ar")))
    junk = (30_000, " ".join(f"{w}$$$&&&" for w in hindi[0][1].split()), "hi")
    docs = spark.createDataFrame([*english, *hindi, *arabic, junk, (30_001, "\u0627 " * 300, "ar")], "doc_id long, text string, lang string")
    refs = quality.language_references(docs)
    assert refs.langs == ["en", "hi"]
    found = docs.select("doc_id", quality.quality_verdict("text", refs, lang="lang").alias("v")).where("v.kept and lang <> 'en'").collect()
    assert {r.doc_id for r in found} == {r[0] for r in [*hindi, *arabic]}
    # without a label, a text may still be in the small language, and junk is still junk
    found = docs.select("doc_id", quality.quality_verdict("text", refs).alias("v")).where("v.kept and lang <> 'en'").collect()
    assert {r.doc_id for r in found} == {r[0] for r in [*hindi, *arabic]}


def test_word_distances_match_full_histograms():
    rng = np.random.default_rng(6)
    references, counts = rng.integers(0, 4, (3, 9)), rng.integers(0, 3, (5, 9))
    counts[2] = 0
    rows, bins = (np.repeat(x, counts.ravel()) for x in np.divmod(np.arange(45), 9))
    want = np.column_stack([quality.jensen_shannon(counts, r) for r in references])
    assert quality._word_distances(rows, bins, 5, references) == pytest.approx(want)


@settings(max_examples=80, deadline=None)
@given(st.text(st.sampled_from("ab \n\t$é"), max_size=60))
def test_repeats_match_the_plain_definition(text):
    assert quality._repeats(text) == _plain_measures(text)[3:]


def test_jensen_shannon_distance():
    counts = np.array([[1, 1, 0], [0, 0, 5], [0, 0, 0], [2, 2, 0]])
    assert quality.jensen_shannon(counts, np.array([3, 3, 0])).tolist() == pytest.approx([0, 1, 0, 0])


def test_languages_of_odd_texts(spark):
    docs = _docs(spark)
    profiles = language.language_profiles(docs.where("doc_id < 40"))
    found = docs.select("doc_id", "lang", language.predicted_language("text", profiles).alias("p")).collect()
    assert all(r.p.lang_pred == r.lang for r in found if r.doc_id < 100)
    other = {r.doc_id: r.p.lang_pred for r in found if r.doc_id >= 100}
    assert other == {100: "und", 101: "und", 102: "en", 103: "und", 104: "en", 105: "de"}
    nothing = language.language_profiles(docs.where("false"))
    assert {r.p.lang_pred for r in docs.select(language.predicted_language("text", nothing).alias("p")).collect()} == {"und"}
    assert docs.where("false").select(language.predicted_language("text", profiles)).collect() == []


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("012345678900 .-@+a(é"), max_size=50))
def test_pattern_spans_match_plain_searches(text):
    want = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) <= 255
                    or kind == 2 and 13 <= len(digits) <= 19 and luhn or kind == 3 and 9 <= len(digits) <= 15):
                want.append((kind, *m.span()))
    assert pii.pattern_spans(text) == want


def test_long_runs_are_read_once():
    assert pii.pattern_spans("a" * 400_000 + " " + "7" * 400_000 + " " + "a@" * 100_000) == []


def test_message_passing_is_exact_on_a_tree():
    rng = np.random.default_rng(1)
    unary, pairs = rng.normal(size=(4, 3)), rng.normal(size=(3, 3, 3))
    links = np.array([(0, 1), (1, 2), (1, 3)])
    joint = np.zeros((3,) * 4)
    for labels in np.ndindex(joint.shape):
        joint[labels] = np.exp(sum(unary[i, a] for i, a in enumerate(labels)) + sum(p[labels[i], labels[j]] for (i, j), p in zip(links, pairs)))
    joint /= joint.sum()
    want = [joint.sum(axis=tuple(k for k in range(4) if k != i)) for i in range(4)]
    assert pii.marginals(unary, links, pairs, rounds=60) == pytest.approx(np.array(want), abs=1e-6)


def test_numbers_written_in_part_are_found_by_their_repetition(spark):
    # made-up numbers and addresses
    phone = "Call +1 (555) 010-4477 today. Later, ask for 010-4477 again; room 12 is on floor 3."
    rows = [(k, f"Call +1 (555) 010-{4000 + k} or mail a.b{k}@example.com about item {k}.") for k in range(50)] + [(90, phone), (91, None), (92, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    potentials = pii.learn_potentials(docs)
    found = {r.doc_id: r.p for r in docs.select("doc_id", pii.personal_data("text", potentials).alias("p")).collect()}
    assert [phone[s.start:s.end] for s in found[90].base] == ["+1 (555) 010-4477"]
    assert [(s.kind, phone[s.start:s.end]) for s in found[90].added] == [("phone", "010-4477")]
    assert not any(found[k].added for k in [*range(50), 91, 92])
    masked = {r.doc_id: r.m for r in docs.select("doc_id", pii.masked("text", potentials).alias("m")).collect()}
    assert masked[90] == "Call <PHONE> today. Later, ask for <PHONE> again; room 12 is on floor 3."
    assert (masked[7], masked[91], masked[92]) == ("Call <PHONE> or mail <EMAIL> about item 7.", None, "")
    assert docs.where("false").select(pii.masked("text", pii.learn_potentials(docs.where("false")))).collect() == []


@pytest.mark.parametrize("whole, part", [
    ("4111 1111 1111 1111", "4111 1111 1111"), ("+49 30 1234 5678", "030 1234 5678"), ("+15550104477", "555-010-4477"),
    ("5500 0055 5555 5559", "5500-0055-5555"), ("+49 30 1234 5678", "1234 5678")])
def test_numbers_in_other_groups_are_found(spark, whole, part):
    # made-up numbers, among many years and amounts of the same shapes
    rows = [(f"In {1900 + k} it cost 1000 {2000 + k} or 555-{k}-12 and {30_000_000 + k}; call +1 (555) 010-{4000 + k}.",) for k in range(100)]
    potentials = pii.learn_potentials(spark.createDataFrame(rows, "text string"))
    text = f"Use {whole} first. In 2024 we had 1234 guests and 50000000 views; then {part} again."
    added = pii.added_spans(text, pii.pattern_spans(text), potentials)
    assert [text[start:end] for _, start, end in added] == [part]


def test_every_later_mention_is_found(spark):
    # made-up numbers; the repeated part is too short to be compared by its last digits
    rows = [(f"Call +1 (555) 01 {44_000 + k} about item {10_000 + k}.",) for k in range(50)]
    potentials = pii.learn_potentials(spark.createDataFrame(rows, "text string"))
    text = "Call +1 (555) 01 44770 now." + " Then ask for 44770 once more." * 40
    added = pii.added_spans(text, pii.pattern_spans(text), potentials)
    assert [text[start:end] for _, start, end in added] == ["44770"] * 40


def test_messages_cross_a_long_chain():
    unary = np.zeros((60, 2))
    unary[0] = 0, -50
    links = np.array([(k, k + 1) for k in range(59)])
    pairs = np.repeat(np.array([[[0.0, -12.0], [-12.0, 0.0]]]), 59, axis=0)
    assert pii.marginals(unary, links, pairs)[-1, 0] > 0.99


def test_held_out_documents(spark):

    rows = spark.range(200).select("id", language.held_out("id").alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in rows)

"""The stages of the corpus pipeline on texts made up for these tests: nulls, repeated rows, clashing columns, no rows."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

ENGLISH = "the cat and the dog went to the house of the old man, and the man said that it was late. "
GERMAN = "der Hund und die Katze gingen in das Haus, und der alte Mann sagte, dass es schon sehr spät ist. "
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "doc string, verdict string, found string, fp string, component_id string, n string, kept string")


def _docs(spark, rows):
    return spark.createDataFrame([(k, text, lang, "web", len(text or ""), *"abcdefg") for k, text, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def clean():
    rng = np.random.default_rng(5)
    return [(k, " ".join(rng.permutation((text * 12).split())), lang)
            for k in range(60) for text, lang in [((ENGLISH, "en"), (GERMAN, "de"))[k % 2]]]


def test_first_stages_keep_clean_documents(spark, clean):
    odd = [(100, None, "en"), (101, "", None), (102, "too short", "en"), (103, clean[0][1], None), (103, clean[0][1], None)]
    docs = _docs(spark, clean + odd)
    good = pipeline.keep_good(spark, docs, "")
    assert good.columns == docs.columns
    assert sorted(r.doc_id for r in good.collect()) == [*range(60), 103, 103]
    named = pipeline.keep_identified(spark, docs, "")
    assert named.columns == docs.columns
    assert {r.doc_id: r.lang for r in named.collect() if r.doc_id in (1, 100, 101, 103)} == {1: "de", 103: "en"}


def test_one_document_of_each_group_stays(spark, clean):
    copies = [(200 + k, clean[k][1], None) for k in range(5)]
    docs = _docs(spark, clean + copies)
    once = pipeline.drop_near_copies(spark, docs, "")
    assert once.columns == docs.columns and sorted(r.doc_id for r in once.collect()) == list(range(60))
    repeated = _docs(spark, clean + copies + clean[:7] + [(None, "words without an id", None)] * 2 + [(None, None, None), (300, None, None)])
    found = pipeline.drop_near_copies(spark, repeated, "")
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=repr) == sorted(
        [r[:2] for r in clean] + [(None, "words without an id"), (None, None), (300, None)], key=repr)


def test_last_stages_take_every_row(spark, clean):
    docs = _docs(spark, [(1, "write to ann@example.com now", "en"), (1, "write to ann@example.com now", "en"), (2, None, None), (3, "", None)])
    masked = pipeline.mask_personal_data(spark, docs, "")
    assert sorted((r.doc_id, r.text, r.n_chars) for r in masked.collect() if r.text) == [(1, "write to <EMAIL> now", 20)] * 2
    assert masked.columns == docs.columns and masked.where("text is null and n_chars is null").count() == 1
    assert sorted((r.doc_id, r.length > 1) for r in pipeline.pack_sequences(spark, masked, "").collect()) == [
        (1, True), (1, True), (2, False), (3, False)]


@pytest.mark.parametrize("name,stage", pipeline.STAGES)
def test_an_empty_table_stays_empty(spark, name, stage):
    assert stage(spark, _docs(spark, []), "").collect() == []

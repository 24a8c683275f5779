"""Label suggestions beat the majority class on held-out keys; the store refuses bad keys."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kopilka.operators import bank, suggest
from kopilka.plans import grocery
from kopilka.plans.common import landed
from kopilka.sinks.checks import KeyViolation
from kopilka.sinks.store import TableStore
from kopilka.sources import statements


def test_bank_suggestions_beat_majority(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    tx = statements.transactions(landed(spark, data_dir, "statement_files"))
    labels = bank.unique_map(landed(spark, data_dir, "category_map"))
    feats = suggest.bank_key_features(tx, labels).cache()
    labelled = labels.where(F.col("custom_category_group").isNotNull()).select(
        "category", "description", F.col("custom_category_group").alias("label"))
    acc, majority = suggest.holdout_accuracy(feats, labelled, ["category", "description"], seed=1)
    assert acc > majority, (acc, majority)


def test_product_suggestions_beat_majority(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    lines = landed(spark, data_dir, "order_lines")
    products = landed(spark, data_dir, "product_map")
    feats = suggest.product_features(lines, products).cache()
    labelled = products.where(F.col("custom_category").isNotNull()).select("name", F.col("custom_category").alias("label"))
    acc, majority = suggest.holdout_accuracy(feats, labelled, ["name"], seed=1)
    assert acc > majority, (acc, majority)


def test_suggest_outputs_only_known_labels(spark, small_dir):
    out = grocery.product_label_suggest(spark, small_dir)
    known = {r[0] for r in landed(spark, small_dir, "product_map").where("custom_category is not null")
             .select("custom_category").distinct().collect()}
    for r in out.collect():
        assert r["suggested_category"] in known and 0 <= r["confidence"] <= 1


def test_store_refuses_repeated_keys_and_keeps_previous(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="kopilka-store-"))
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    store.publish(good, "t", key=["id"])
    bad = spark.createDataFrame([(1, "a"), (1, "c"), (None, "d")], "id bigint, v string")
    with pytest.raises(KeyViolation):
        store.publish(bad, "t", key=["id"])
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "a"), (2, "b")]
    assert len(store.versions("t")) == 1

"""Label suggestions for unlabelled keys, learned from the keys already labelled.

Each key (a bank (category, description) pair or a grocery product name) is
described by a bag of tokens: words of its text plus facts about its rows
(merchant codes, amount sign and magnitude, units, price magnitude).  A
multinomial naive Bayes model from Spark MLlib is trained on the labelled
keys and scores the unlabelled ones; the confidence is the winning class
probability.  Existing labels are never changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

_WORD_SPLIT = r"[^\p{L}\p{N}]+"


def words(text: Column, prefix: str) -> Column:
    """Lower-case words of a text that contain a letter, each with a prefix."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), _WORD_SPLIT)
    kept = F.filter(parts, lambda w: w.rlike(r"\p{L}"))
    return F.transform(kept, lambda w: F.concat(F.lit(prefix), w))


def magnitude_token(value: Column, prefix: str) -> Column:
    mag = F.floor(F.log10(F.abs(value) + F.lit(1.0))).cast("int")
    return F.when(value.isNotNull(), F.concat(F.lit(prefix), mag.cast("string")))


def bank_key_features(transactions: DataFrame, category_map: DataFrame) -> DataFrame:
    """Tokens per (category, description): key words, merchant codes, amount sign and size."""
    keys = ["category", "description"]
    amount = F.col("payment_amount").cast("double")
    facts = (transactions.groupBy(*keys)
             .agg(F.collect_set(F.concat(F.lit("mcc:"), F.col("mcc").cast("string"))).alias("mccs"),
                  F.avg(amount).alias("avg_amount"),
                  F.avg(F.when(amount < 0, 1.0).when(amount >= 0, 0.0)).alias("neg_share")))
    all_keys = category_map.select(*keys).unionByName(transactions.select(*keys)).distinct()
    j = all_keys.join(facts, keys, "left")
    sign = F.when(F.col("neg_share") >= 0.5, F.lit("sign:neg")).when(F.col("neg_share").isNotNull(), F.lit("sign:pos"))
    tokens = F.concat(words(F.col("category"), "c:"), words(F.col("description"), "d:"),
                      F.coalesce(F.col("mccs"), F.array().cast("array<string>")),
                      F.array_compact(F.array(sign, magnitude_token(F.col("avg_amount"), "amt:"))))
    return j.select(*keys, tokens.alias("tokens"))


def product_features(lines: DataFrame, product_map: DataFrame) -> DataFrame:
    """Tokens per product name: words of the name, units and price magnitude of its lines."""
    facts = (lines.where(F.col("name").isNotNull()).groupBy("name")
             .agg(F.collect_set(F.concat(F.lit("unit:"), F.lower(F.col("unit")))).alias("units"),
                  F.avg(F.col("price").cast("double")).alias("avg_price")))
    names = product_map.select("name").unionByName(lines.select("name")).where(F.col("name").isNotNull()).distinct()
    j = names.join(facts, "name", "left")
    tokens = F.concat(words(F.col("name"), "w:"), F.coalesce(F.col("units"), F.array().cast("array<string>")),
                      F.array_compact(F.array(magnitude_token(F.col("avg_price"), "price:"))))
    return j.select("name", tokens.alias("tokens"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18, binary=True),
        NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=0.5),
    ])


def fit(features: DataFrame, labelled: DataFrame, keys: Sequence[str]):
    train = features.join(labelled, list(keys))
    return _pipeline().fit(train)


def score(model, features: DataFrame, todo: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of ``todo`` with ``suggestion`` and ``confidence`` from a fitted model."""
    indexer = model.stages[0]
    data = todo.join(features, list(keys), "left").withColumn(
        "tokens", F.coalesce(F.col("tokens"), F.array().cast("array<string>")))
    pred = model.transform(data.withColumn("label", F.lit(None).cast("string")))
    back = IndexToString(inputCol="prediction", outputCol="suggestion", labels=indexer.labels)
    out = back.transform(pred)
    return out.select(*keys, "suggestion", F.array_max(vector_to_array("probability")).alias("confidence"))


def suggest_labels(features: DataFrame, labelled: DataFrame, todo: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Train on every labelled key and score the keys in ``todo``."""
    model = fit(features, labelled, keys)
    return score(model, features, todo, keys)


def holdout_accuracy(features: DataFrame, labelled: DataFrame, keys: Sequence[str], fraction: float = 0.2,
                     seed: int = 7) -> tuple[float, float]:
    """Accuracy on a random held-out share of labelled keys, and that share's majority-class rate."""
    test, train = labelled.randomSplit([fraction, 1 - fraction], seed)
    model = fit(features, train, keys)
    scored = score(model, features, test.select(*keys), keys).join(test, list(keys))
    stats = scored.agg(F.avg((F.col("suggestion") == F.col("label")).cast("double")).alias("acc"),
                       F.count(F.lit(1)).alias("n")).first()
    top = test.groupBy("label").count().agg(F.max("count")).first()[0]
    return float(stats["acc"] or 0.0), float(top) / max(stats["n"], 1)

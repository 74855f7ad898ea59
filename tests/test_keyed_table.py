"""Tables that store only changed rows, and the review store built on them."""

import random

from ratecluster import storage
from ratecluster.plans.incremental import ProductScoreStore
from ratecluster.storage import fresh_folder

SCHEMA = "k STRING, part INT, v BIGINT"


def test_a_merged_batch_is_stored_once(spark, monkeypatch):
    written, write = [], storage.write_table
    monkeypatch.setattr(storage, "write_table", lambda df, path: (written.append(df.columns), write(df, path)))
    store = ProductScoreStore(spark, fresh_folder(spark, "scores"), buckets=4)
    store.merge(spark.createDataFrame([("p", "u", 5.0, 1), ("p", "v", 1.0, 2)], "product_id STRING, user_id STRING, rating DOUBLE, ts BIGINT"), "a")
    assert written and not any({"user_id", "product_id"} <= set(columns) for columns in written)


def test_interrupted_merge_is_redone(spark, monkeypatch):
    schema = "product_id STRING, user_id STRING, rating DOUBLE, ts BIGINT"
    reviews = spark.createDataFrame([("p", "u", 5.0, 1), ("q", "u", 3.0, 1), ("p", "v", 1.0, 2)], schema)
    store = ProductScoreStore(spark, fresh_folder(spark, "scores"), buckets=4)
    store.merge(reviews, "a")
    more = spark.createDataFrame([("q", "u", 1.0, 3)], schema)
    with monkeypatch.context() as patch:
        patch.setattr(store.scores, "write", lambda *args: 1 / 0)
        try:
            store.merge(more, "b")
        except ZeroDivisionError:
            pass
    assert store.committed() == 1 and {row.product_id: row.max_norm_rating for row in store.products().collect()} == {"p": 1.0, "q": -1.0}
    assert store.merge(more, "b") and not store.merge(more, "b")
    assert {row.product_id: (row.max_norm_rating, row.n_reviews) for row in store.products().collect()} == {"p": (2.0, 2), "q": (0.0, 2)}

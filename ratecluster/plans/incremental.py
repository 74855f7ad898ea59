"""A stored per-product score table kept current by merging batches of reviews.

The store keeps the reviews by user, every user's rating sum and count, and the products'
scores. Merging a batch

1. adds its reviews and its users' sums to those tables, without reading what they hold,
2. finds the products touched by any user of the batch — a user's new mean
   moves every score that user contributes to — and recomputes only those
   products with the skew-safe user join. A batch that is a good part of all reviews
   leaves hardly a product out, so that search is saved and all are recomputed,
3. writes the changed rows and then one commit marker naming the batch.

A batch id already merged is skipped, so re-applying a batch changes nothing; a merge
cut short before its marker is redone from the version before.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecluster import storage
from ratecluster.keyed_table import KeyedTable
from ratecluster.operators import ratings as ops

USERS_SCHEMA = "user_id STRING, rating_sum DOUBLE, n_ratings BIGINT"
REVIEWS_SCHEMA = "user_id STRING, product_id STRING, max_rating DOUBLE, n BIGINT"
PRODUCTS_SCHEMA = "product_id STRING, max_norm_rating DOUBLE, n_reviews BIGINT"

# The touched products are searched for only if a batch is less than this share of all reviews.
SMALL_SHARE = 0.05


class ProductScoreStore:
    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")

        self.users = KeyedTable(spark, f"{self.path}/users", USERS_SCHEMA, ["user_id"], buckets=buckets,
                                combine={"rating_sum": F.sum, "n_ratings": F.sum})
        self.reviews = KeyedTable(spark, f"{self.path}/reviews", REVIEWS_SCHEMA, ["user_id", "product_id"], ["user_id"], buckets,
                                  combine={"max_rating": F.max, "n": F.sum})
        self.scores = KeyedTable(spark, f"{self.path}/scores", PRODUCTS_SCHEMA, ["product_id"], buckets=buckets)

    def _commits(self) -> dict[str, int]:
        """The merged batches, by a digest of their id, with their version."""
        names = storage.list_names(self.spark, f"{self.path}/commits")
        return {name.split("-")[1]: int(name[2:].split("-")[0]) for name in names if name.startswith("v=")}

    def committed(self) -> int:
        return max(self._commits().values(), default=0)

    def products(self) -> DataFrame:
        return self.scores.read(before=self.committed() + 1)

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch of reviews; False when this batch id was merged before."""
        digest, commits = hashlib.sha1(batch_id.encode("utf-8")).hexdigest(), self._commits()
        if digest in commits:
            return False
        version = max(commits.values(), default=0) + 1
        self.reviews.write(version, ops.valid_reviews(batch).select("user_id", "product_id", F.col("rating").alias("max_rating"), F.lit(1).cast("long").alias("n")))
        # The batch is read once; what follows takes it from the table, where each review has its own row.
        batch = self.reviews.read_written(version)
        added = batch.groupBy("user_id").agg(F.sum("max_rating").alias("rating_sum"), F.sum("n").alias("n_ratings"))
        self.users.write(version, added)

        reviews, users = self._touched(batch, version)
        rescored = ops.attach_user_stats(reviews, storage.materialize(self.spark, users, "users-of-products")).groupBy("product_id").agg(
            F.max(F.col("max_rating") - F.col("avg_rating")).alias("max_norm_rating"),
            F.sum("n").alias("n_reviews"),
        )
        self.scores.write(version, rescored)
        storage.write_marker(self.spark, f"{self.path}/commits/v={version:012d}-{digest}")
        return True

    def _touched(self, batch: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        """All reviews of the products that the batch's users ever reviewed, with the
        statistics of everyone who wrote them."""
        reviews, users = self.reviews.read_uncombined(version + 1), self.users.read(version + 1)
        total = self.users.read_uncombined(version + 1).agg(F.sum("n_ratings")).first()[0] or 0
        if batch.count() >= SMALL_SHARE * total:
            return reviews, users
        products = self.reviews.read_of(batch, version + 1).select("product_id").distinct()
        reviews = reviews.join(storage.materialize(self.spark, products, "touched-products"), "product_id", "left_semi")
        return reviews, self.users.read_of(reviews, version + 1)

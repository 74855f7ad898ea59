"""User-normalized product ratings.

A review's normalized rating is its rating minus the mean rating of its user
(all of that user's valid reviews, repeats included). A product's score is the
largest normalized rating among its reviews, and the best products are those
with the largest score.

Scale notes. Per-user statistics are a partial-then-final hash aggregate, so a
bulk account with a third of all rows costs no more than any other key there.
Attaching the statistics back to every review is the step that skew hurts: a
plain shuffle join would send all of a bulk account's reviews to one task.
:func:`attach_user_stats` therefore splits users in two. "Hot" users, each with
more than ``1 / max_hot_users`` of all valid reviews, number at most
``max_hot_users`` by construction, so their statistics are broadcast and their
reviews never move. Only the other reviews go through a shuffle join. The
statistics are written once as a table, since the total, the hot users and the
others are all read from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecluster.storage import materialize

REVIEW_COLUMNS = ["product_id", "user_id", "rating", "ts"]

# Hot users are those holding more than 1/MAX_HOT_USERS of all valid reviews,
# so at most MAX_HOT_USERS rows are ever broadcast.
MAX_HOT_USERS = 10_000


def is_valid_review(product: Column | None = None, user: Column | None = None,
                    rating: Column | None = None) -> Column:
    """Both ids present and a rating that is neither NULL nor NaN."""
    product = F.col("product_id") if product is None else product
    user = F.col("user_id") if user is None else user
    rating = F.col("rating") if rating is None else rating
    return product.isNotNull() & user.isNotNull() & rating.isNotNull() & ~F.isnan(rating)


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with both ids and a usable rating; out-of-range ratings are kept."""
    return reviews.where(is_valid_review())


def count_reviews(reviews: DataFrame) -> DataFrame:
    """One row: every row (n_rows) and the valid ones (n_valid)."""
    return reviews.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_valid_review(), F.lit(1))).alias("n_valid"),
    )


def user_rating_stats(valid: DataFrame) -> DataFrame:
    """Per-user rating sum, count and mean over already validated reviews."""
    return (
        valid.groupBy("user_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings"))
        .withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))
    )


def join_spread(rows: DataFrame, stats: DataFrame, key: str, count: str, max_hot: int = MAX_HOT_USERS, how: str = "left") -> DataFrame:
    """``rows`` with the columns of ``stats``, a written table with one row per ``key``.

    ``count`` is the number of rows behind each key. Keys with more than
    ``1 / max_hot`` of the total are at most ``max_hot``, so they are broadcast and
    their rows stay where they are; only the others' rows are shuffled. Each of these
    keys has one row in ``stats``, so a task looks them up in a table and sorts nothing."""
    stats = stats.withColumnRenamed(key, "_key")
    is_hot = F.col(count) * F.lit(max_hot) > stats.agg(F.sum(count)).scalar()
    hot = F.broadcast(stats.where(is_hot))
    same = F.col(key) == F.col("_key")
    others = rows.join(hot, same, "left_anti").join(stats.where(~is_hot).hint("shuffle_hash"), same, how)
    return rows.join(hot, same).unionByName(others).drop("_key")


def attach_user_stats(valid: DataFrame, stats: DataFrame | None = None, max_hot_users: int = MAX_HOT_USERS) -> DataFrame:
    """Every valid review with its user's rating_sum, n_ratings and avg_rating.

    ``valid`` must hold validated reviews; all of its columns are kept and the
    row count is unchanged. ``stats`` defaults to :func:`user_rating_stats` of
    ``valid``, written to the checkpoint folder.
    """
    if stats is None:
        stats = materialize(valid.sparkSession, user_rating_stats(valid), "user-rating-stats")
    attached = join_spread(valid, stats.select("user_id", "rating_sum", "n_ratings"), "user_id", "n_ratings", max_hot_users, how="inner")
    return attached.select(
        *[F.col(c) for c in valid.columns], "rating_sum", "n_ratings", (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating")
    )


def normalize_ratings(valid: DataFrame, **attach_options) -> DataFrame:
    """Every valid review with norm_rating = rating - its user's mean rating."""
    attached = attach_user_stats(valid, **attach_options)
    return attached.select(
        *[F.col(c) for c in valid.columns],
        (F.col("rating") - F.col("avg_rating")).alias("norm_rating"),
    )


def max_normalized_rating(normalized: DataFrame) -> DataFrame:
    """Per product, the largest normalized rating among its reviews."""
    return normalized.groupBy("product_id").agg(F.max("norm_rating").alias("max_norm_rating"))


def _score_order(score: str = "max_norm_rating", key: str = "product_id") -> list[Column]:
    return [F.col(score).desc(), F.col(key).asc()]


def top_products(scores: DataFrame, t: int = 10) -> DataFrame:
    """The t best products: score descending, then product_id in code-point order."""
    if t < 1:
        raise ValueError("t must be at least 1")
    best = scores.orderBy(*_score_order()).limit(t)
    position = F.row_number().over(Window.orderBy(*_score_order())).cast("int")
    return best.select(position.alias("position"), "product_id", "max_norm_rating")


def top_products_with_ties(scores: DataFrame, t: int = 10) -> DataFrame:
    """The t best products plus every product tied with the t-th.

    rank is 1 plus the number of products with a strictly larger score. Fewer
    than t products score above the t-th, so only those are ranked by a window;
    the products tied at the threshold all share one rank, however many there are.
    """
    if t < 1:
        raise ValueError("t must be at least 1")
    threshold = scores.orderBy(*_score_order()).limit(t).agg(F.min("max_norm_rating")).scalar()
    above = scores.where(F.col("max_norm_rating") > threshold)
    ranked_above = above.select(
        "product_id", "max_norm_rating",
        F.rank().over(Window.orderBy(F.col("max_norm_rating").desc())).cast("int").alias("rank"),
    )
    n_above = above.agg(F.count(F.lit(1))).scalar()
    tied = scores.where(F.col("max_norm_rating") == threshold).select(
        "product_id", "max_norm_rating", (n_above + 1).cast("int").alias("rank")
    )
    return ranked_above.unionByName(tied)


def product_rating_summary(normalized: DataFrame) -> DataFrame:
    """Per product: reviews, distinct reviewers, mean rating and normalized range."""
    return normalized.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        F.avg("norm_rating").alias("avg_norm_rating"),
        F.min("norm_rating").alias("min_norm_rating"),
        F.max("norm_rating").alias("max_norm_rating"),
    )


def top_reviewers(valid: DataFrame, n: int = 20) -> DataFrame:
    """The n users with the most valid reviews, their distinct products and share."""
    if n < 1:
        raise ValueError("n must be at least 1")
    total = valid.agg(F.count(F.lit(1))).scalar()
    per_pair = valid.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("_n").alias("n_reviews"), F.count(F.lit(1)).alias("n_products")
    )
    order = [F.col("n_reviews").desc(), F.col("user_id").asc()]
    best = per_user.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "user_id", "n_reviews", "n_products",
        (F.col("n_reviews") / total).alias("share"),
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """(product, user) pairs with two or more rows, and how many are exact repeats.

    Two aggregations, each partial-then-final: first per distinct
    (product, user, rating, ts) — grouping treats NULL as equal to NULL and NaN
    as equal to NaN — then per pair.
    """
    keyed = reviews.where(F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
    versions = keyed.groupBy("product_id", "user_id", "rating", "ts").agg(
        F.count(F.lit(1)).alias("_n")
    )
    pairs = versions.groupBy("product_id", "user_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return pairs.where(F.col("n_rows") >= 2).select(
        "product_id", "user_id", "n_rows", "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("exact_repeats"),
        "first_ts", "last_ts",
    )


def collapse_repeats(reviews: DataFrame) -> DataFrame:
    """One row per distinct (product_id, user_id, rating, ts), NULLs equal."""
    return reviews.select(*REVIEW_COLUMNS).dropDuplicates(REVIEW_COLUMNS)


def latest_reviews(valid: DataFrame) -> DataFrame:
    """Per (product, user): the newest review (NULL ts oldest, ties to the higher
    rating) and the number of valid reviews of the pair."""
    # Two hash aggregates on one shuffle; the maximum of a struct would make Spark sort all reviews.
    # Spark doesn't merge partitions whose number is given, so the aggregates of a task stay small.
    partitions = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_time = valid.repartition(partitions, "product_id", "user_id").groupBy("product_id", "user_id", "ts").agg(
        F.max("rating").alias("rating"), F.count(F.lit(1)).alias("n")
    )
    age = F.coalesce(F.col("ts"), F.lit(-(2**63)))
    return by_time.groupBy("product_id", "user_id").agg(
        F.max_by("rating", age).alias("rating"), F.max("ts").alias("ts"), F.sum("n").alias("n_versions")
    )


# Unix seconds of 10000-01-01T00:00:00Z: the end of four-digit years.
END_OF_YEAR_9999 = 253402300800


def utc_year(ts: Column) -> Column:
    """UTC calendar year of Unix seconds, NULL outside 1970-9999."""
    in_range = (ts >= 0) & (ts < END_OF_YEAR_9999)
    return F.when(in_range, F.year(F.date_from_unix_date(F.floor(ts / 86400).cast("int"))))


def top_products_by_year(normalized: DataFrame, t: int = 10) -> DataFrame:
    """Per UTC year of ts, the t products with the largest normalized rating that year.

    The filter on row_number lets Spark keep only t rows per year inside each
    task before the shuffle (a group limit), so the window sorts little.
    """
    if t < 1:
        raise ValueError("t must be at least 1")
    yearly = (
        normalized.withColumn("year", utc_year(F.col("ts")).cast("int"))
        .where(F.col("year").isNotNull())
        .groupBy("year", "product_id")
        .agg(F.max("norm_rating").alias("max_norm_rating"))
    )
    w = Window.partitionBy("year").orderBy(*_score_order())
    return (
        yearly.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= t)
        .select("year", "position", "product_id", "max_norm_rating")
    )


def best_products_support(normalized: DataFrame, t: int = 10) -> DataFrame:
    """How well each of the t best products earns its place.

    ``n_users`` reviewers stand behind it, ``n_top_users`` of them with its score, and
    ``runner_up`` is the best rating by another user than the one who set the score: what
    it would score without them. ``normalized`` should be stored, so that equal
    ratings stay equal."""
    top = top_products(max_normalized_rating(normalized), t)
    # The list has t rows, so only its products' reviews are grouped by user.
    of_top = normalized.join(F.broadcast(top), "product_id")
    per_user = of_top.groupBy("position", "product_id", "max_norm_rating", "user_id").agg(F.max("norm_rating").alias("best"))
    reached = F.col("best") == F.col("max_norm_rating")
    support = per_user.groupBy("position", "product_id", "max_norm_rating").agg(
        F.count("*").alias("n_users"), F.count_if(reached).alias("n_top_users"), F.max(F.when(~reached, F.col("best"))).alias("next")
    )
    runner_up = F.when(F.col("n_top_users") > 1, F.col("max_norm_rating")).otherwise(F.col("next"))
    return support.select("position", "product_id", "max_norm_rating", "n_users", "n_top_users", runner_up.alias("runner_up"))


def product_score_history(normalized: DataFrame) -> DataFrame:
    """Per product and calendar month (UTC) with reviews, the best normalized rating so far.

    Reviews are reduced to one row per product and month before anything is sorted.
    Those without a time from 1970 to 9999 are left out."""
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")), "month")
    dated = normalized.where((F.col("ts") >= 0) & (F.col("ts") < END_OF_YEAR_9999)).withColumn("month", month)
    monthly = dated.groupBy("product_id", "month").agg(F.max("norm_rating").alias("best"))
    so_far = Window.partitionBy("product_id").orderBy("month")
    return monthly.select("product_id", "month", F.max("best").over(so_far).alias("best_norm_rating"))


def best_products_backtest(valid: DataFrame, t: int = 10) -> DataFrame:
    """Every year's t best products by the reviews known then, and their ratings a year later.

    Users' means are those at the end of each year, so one old review has another
    normalized rating every year. Reviews are first reduced to one row per product,
    user and year. Each then counts for its own and all later years that have
    reviews, and is reduced again before the shuffle. Users come with one array of means."""
    if t < 1:
        raise ValueError("t must be at least 1")
    spark = valid.sparkSession
    dated = valid.withColumn("year", utc_year(F.col("ts")).cast("int")).where("year IS NOT NULL")
    yearly = dated.groupBy("product_id", "user_id", "year").agg(
        F.max("rating").alias("best"), F.sum("rating").alias("rating_sum"), F.count("*").alias("n")
    )
    yearly = materialize(spark, yearly, "yearly-ratings")
    # Years have four digits, so this list is short whatever the number of reviews.
    years = sorted(row.year for row in yearly.select("year").distinct().collect())
    if not years:
        years = [1970]

    def mean_by(year: Column) -> Column:
        known = F.filter("by_year", lambda x: x["year"] <= year)
        total = F.aggregate(known, F.lit(0.0), lambda so_far, x: so_far + x["rating_sum"])
        n = F.aggregate(known, F.lit(0.0), lambda so_far, x: so_far + x["n"])
        return F.struct(year.alias("as_of"), F.try_divide(total, n).alias("mean"))

    by_year = yearly.groupBy("user_id", "year").agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n").alias("n"))
    users = by_year.groupBy("user_id").agg(F.sum("n").alias("n_ratings"), F.collect_list(F.struct("year", "rating_sum", "n")).alias("by_year"))
    users = users.select("user_id", "n_ratings", F.transform(F.array(*map(F.lit, years)), mean_by).alias("means"))
    users = materialize(spark, users, "user-means-by-year")

    known = join_spread(yearly, users, "user_id", "n_ratings", how="inner").select("*", F.inline("means")).where("as_of >= year")
    new = F.col("as_of") == F.col("year")
    scores = known.groupBy("product_id", "as_of").agg(
        F.max(F.col("best") - F.col("mean")).alias("max_norm_rating"),
        F.sum(F.when(new, F.col("n"))).alias("n"),
        F.sum(F.when(new, F.col("rating_sum") - F.col("n") * F.col("mean"))).alias("norm_sum"),
    )
    of_product = Window.partitionBy("product_id").orderBy("as_of")
    follows = F.lead("as_of").over(of_product) == F.col("as_of") + 1
    later = {name: F.when(follows, F.lead(name).over(of_product)) for name in ("n", "norm_sum")}
    scores = scores.select(
        F.col("as_of").alias("year"), "product_id", "max_norm_rating",
        F.coalesce(later["n"], F.lit(0)).alias("n_next"), (later["norm_sum"] / later["n"]).alias("next_norm_rating"),
    )
    place = F.row_number().over(Window.partitionBy("year").orderBy(*_score_order())).cast("int")
    best = scores.withColumn("position", place).where(F.col("position") <= t)
    return best.select("year", "position", "product_id", "max_norm_rating", "n_next", "next_norm_rating")


def is_held_out(share: float, seed: int) -> Column:
    """Whether a review's user and product fall into the share that is kept back."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), "user_id", "product_id").cast("binary"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32 < share


def rating_prediction_error(valid: DataFrame, share: float = 0.1, seed: int = 42) -> DataFrame:
    """How well simple means foretell ratings that they weren't computed from.

    ``share`` of all pairs of user and product is held out, chosen by a hash with
    ``seed``. One row for each predictor: the mean of all ratings (``global``), of
    the user's (``user``), of the product's (``product``), and the user's mean plus
    the product's mean normalized rating (``user_product``). Unknown users and
    products count as average."""
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    spark = valid.sparkSession
    equal = valid.groupBy("user_id", "product_id", "rating").agg(F.count("*").alias("n"))
    equal = materialize(spark, equal.withColumn("held_out", is_held_out(share, seed)), "counted-ratings")

    def weighted(value: Column) -> Column:
        return F.sum(value * F.col("n")) / F.sum("n")

    known = equal.where("NOT held_out")
    overall = known.agg(weighted(F.col("rating"))).scalar()
    users = known.groupBy("user_id").agg(weighted(F.col("rating")).alias("user_mean"), F.sum("n").alias("n_of_user"))
    with_user = join_spread(equal, materialize(spark, users, "known-users"), "user_id", "n_of_user")
    with_user = materialize(spark, with_user.drop("n_of_user"), "ratings-with-user-means")
    products = with_user.where("NOT held_out").groupBy("product_id").agg(
        weighted(F.col("rating")).alias("product_mean"),
        weighted(F.col("rating") - F.col("user_mean")).alias("product_norm"),
        F.sum("n").alias("n_of_product"),
    )
    sought = join_spread(with_user.where("held_out"), materialize(spark, products, "known-products"), "product_id", "n_of_product")

    user_mean = F.coalesce("user_mean", overall)
    predicted = {
        "global": overall,
        "user": user_mean,
        "product": F.coalesce("product_mean", overall),
        "user_product": user_mean + F.coalesce("product_norm", F.lit(0.0)),
    }
    errors = sought.select("n", *[(F.col("rating") - value).alias(name) for name, value in predicted.items()])
    # One row even without held-out reviews, so that every predictor is reported.
    summary = errors.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_reviews"),
        F.array(*[
            F.struct(
                F.lit(name).alias("predictor"),
                F.sqrt(weighted(F.col(name) * F.col(name))).alias("rmse"),
                weighted(F.abs(name)).alias("mae"),
            )
            for name in predicted
        ]).alias("found"),
    )
    return summary.select("n_reviews", F.inline("found")).select("predictor", "n_reviews", "rmse", "mae")

"""Backtest of the best products and errors of rating predictors on small tables."""

import random

import pytest

from ratecluster.operators import ratings

COLUMNS = "product_id string, user_id string, rating double, ts long"
YEAR = 366 * 86400


def reviews(spark, seed, count=300, years=5):
    rng = random.Random(seed)
    rows = [(f"p{rng.randint(0, 12)}", f"u{min(rng.randint(0, 30), 10)}", float(rng.randint(1, 5)), rng.randint(0, years * YEAR)) for _ in range(count)]
    return rows, spark.createDataFrame(rows, COLUMNS)


def test_later_reviews_leave_earlier_years_alone(spark):
    rows, df = reviews(spark, 1)
    later = [("p1", "u1", 5.0, 8 * YEAR), ("p2", "u3", 1.0, 9 * YEAR), ("p3", "u3", 1.0, -5), ("p4", "u4", 9.0, None)]
    before = {tuple(row) for row in ratings.best_products_backtest(df, 3).collect()}
    after = {tuple(row) for row in ratings.best_products_backtest(spark.createDataFrame(rows + later, COLUMNS), 3).collect()}
    assert before and {row for row in after if row[0] < 1977} == before


def test_a_year_without_reviews_says_nothing_on_the_year_before(spark):
    df = spark.createDataFrame([("a", "u", 4.0, 10), ("b", "u", 2.0, 10), ("a", "u", 3.0, 2 * YEAR + 10)], COLUMNS)
    found = [tuple(row) for row in ratings.best_products_backtest(df, 1).orderBy("year").collect()]
    assert found == [(1970, 1, "a", 1.0, 0, None), (1972, 1, "a", 1.0, 0, None)]
    assert ratings.best_products_backtest(df.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_predictors_without_known_or_held_out_ratings(spark, share):
    found = ratings.rating_prediction_error(reviews(spark, 2)[1], share).collect()
    assert sorted(row.predictor for row in found) == ["global", "product", "user", "user_product"]
    assert {tuple(row[1:]) for row in found} == {(int(300 * share), None, None)}


def test_users_with_most_rows_join_like_others(spark):
    _, df = reviews(spark, 3)
    stats = ratings.user_rating_stats(df)
    results = [
        sorted(map(tuple, ratings.join_spread(df, stats, "user_id", "n_ratings", max_hot).collect())) for max_hot in (1, 3, 10_000)
    ]
    assert results[0] == results[1] == results[2] and len(results[0]) == 300

-- (product, user) pairs with at least two rows, and their exact repeats.
WITH keyed AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL),
versions AS (SELECT product_id, user_id, rating, ts, count(*) AS n FROM keyed
             GROUP BY product_id, user_id, rating, ts)
SELECT product_id, user_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats, min(ts) AS first_ts, max(ts) AS last_ts
FROM versions GROUP BY product_id, user_id HAVING sum(n) >= 2

-- Rows failing each check the ratings jobs rely on.
WITH g AS (SELECT product_id, user_id, rating, ts, count(*) AS n FROM product_reviews GROUP BY ALL),
t AS (SELECT
  sum(n) FILTER (WHERE user_id IS NULL) AS null_user,
  sum(n) FILTER (WHERE rating IS NULL) AS null_rating,
  sum(n) FILTER (WHERE isnan(rating)) AS nan_rating,
  sum(n) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating NOT IN (1, 2, 3, 4, 5)) AS rating_out_of_range,
  sum(n) FILTER (WHERE ts IS NULL) AS null_ts,
  sum(n - 1) AS repeated_row,
  sum(n) FILTER (WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)) AS valid,
  sum(n) AS "all" FROM g)
SELECT "check", CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows FROM (
  SELECT 'null_user' AS "check", null_user AS n_rows FROM t UNION ALL SELECT 'null_rating', null_rating FROM t
  UNION ALL SELECT 'nan_rating', nan_rating FROM t UNION ALL SELECT 'rating_out_of_range', rating_out_of_range FROM t
  UNION ALL SELECT 'null_ts', null_ts FROM t UNION ALL SELECT 'repeated_row', repeated_row FROM t
  UNION ALL SELECT 'valid', valid FROM t UNION ALL SELECT 'all', "all" FROM t)

-- The 20 users with the most valid reviews.
WITH valid AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
per_user AS (SELECT user_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products
             FROM valid GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS INTEGER) AS position,
       user_id, n_reviews, n_products, n_reviews / (SELECT count(*) FROM valid) AS share
FROM per_user ORDER BY position LIMIT 20

-- Per-user rating sum, count and mean over valid reviews.
WITH valid AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT user_id, sum(rating) AS rating_sum, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
FROM valid GROUP BY user_id

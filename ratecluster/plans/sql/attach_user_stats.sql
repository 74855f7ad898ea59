-- Every valid review with its user's statistics.
WITH valid AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), stats AS (SELECT user_id, sum(rating) AS rating_sum, count(*) AS n_ratings FROM valid GROUP BY user_id)
SELECT v.product_id, v.user_id, v.rating, v.ts, s.rating_sum, s.n_ratings, s.rating_sum / s.n_ratings AS avg_rating
FROM valid v JOIN stats s USING (user_id)

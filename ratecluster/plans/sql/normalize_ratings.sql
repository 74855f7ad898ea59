-- Every valid review with its rating minus its user's mean rating.
WITH valid AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), stats AS (SELECT user_id, sum(rating) AS rating_sum, count(*) AS n_ratings FROM valid GROUP BY user_id), norm AS (SELECT v.*, v.rating - s.rating_sum / s.n_ratings AS norm_rating FROM valid v JOIN stats s USING (user_id))
SELECT product_id, user_id, rating, ts, norm_rating FROM norm

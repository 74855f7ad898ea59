-- The whole ratings job on typed reviews: top 10 products and the valid review count.
WITH valid AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), stats AS (SELECT user_id, sum(rating) AS rating_sum, count(*) AS n_ratings FROM valid GROUP BY user_id), norm AS (SELECT v.*, v.rating - s.rating_sum / s.n_ratings AS norm_rating FROM valid v JOIN stats s USING (user_id)), scores AS (SELECT product_id, max(norm_rating) AS max_norm_rating FROM norm GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS position,
       product_id, max_norm_rating, (SELECT count(*) FROM valid) AS n_reviews
FROM scores ORDER BY position LIMIT 10

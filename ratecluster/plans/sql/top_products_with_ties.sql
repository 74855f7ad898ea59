-- The 10 best products and every product tied with the 10th.
WITH valid AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), stats AS (SELECT user_id, sum(rating) AS rating_sum, count(*) AS n_ratings FROM valid GROUP BY user_id), norm AS (SELECT v.*, v.rating - s.rating_sum / s.n_ratings AS norm_rating FROM valid v JOIN stats s USING (user_id)), scores AS (SELECT product_id, max(norm_rating) AS max_norm_rating FROM norm GROUP BY product_id),
ranked AS (SELECT product_id, max_norm_rating,
                  row_number() OVER (ORDER BY max_norm_rating DESC, product_id) AS pos,
                  CAST(rank() OVER (ORDER BY max_norm_rating DESC) AS INTEGER) AS rank
           FROM scores)
SELECT product_id, max_norm_rating, rank FROM ranked
WHERE max_norm_rating >= (SELECT min(max_norm_rating) FROM ranked WHERE pos <= 10)

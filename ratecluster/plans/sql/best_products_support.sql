-- The 10 best products, their reviewers, and the best rating by a user other than the top one.
WITH valid AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), stats AS (SELECT user_id, sum(rating) AS rating_sum, count(*) AS n_ratings FROM valid GROUP BY user_id), norm AS (SELECT v.*, v.rating - s.rating_sum / s.n_ratings AS norm_rating FROM valid v JOIN stats s USING (user_id)), scores AS (SELECT product_id, max(norm_rating) AS max_norm_rating FROM norm GROUP BY product_id), top AS (SELECT CAST(row_number() OVER (ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS position, * FROM scores ORDER BY position LIMIT 10),
per_user AS (SELECT product_id, user_id, max(norm_rating) AS best FROM norm GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY best DESC) AS place FROM per_user)
SELECT position, product_id, max_norm_rating, count(*) AS n_users, count(*) FILTER (best = max_norm_rating) AS n_top_users,
       max(best) FILTER (place = 2) AS runner_up
FROM top JOIN placed USING (product_id) GROUP BY ALL

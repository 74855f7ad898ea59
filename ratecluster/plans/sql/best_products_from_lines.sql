-- The ratings job on raw lines: top 10 products and the number of lines read.
WITH f AS (SELECT value, string_split(value, ',') AS fs FROM review_lines),
g AS (SELECT value, fs, len(fs) AS n, fs[1] AS product_id, fs[2] AS user_id,
             CASE WHEN regexp_full_match(regexp_replace(fs[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(fs[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(fs[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS rating, CASE WHEN regexp_full_match(regexp_replace(fs[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(fs[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS ts FROM f),
r AS (SELECT *, CASE WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'empty' WHEN n < 3 THEN 'too_few_fields'
                     WHEN product_id = '' OR user_id = '' THEN 'empty_id' WHEN rating IS NULL THEN 'bad_rating'
                     WHEN n > 4 THEN 'extra_fields' WHEN ts IS NULL THEN 'missing_ts'
                     WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'out_of_range' ELSE 'ok' END AS reason FROM g),
valid AS (SELECT product_id, user_id, rating FROM r WHERE reason NOT IN ('empty', 'too_few_fields', 'empty_id', 'bad_rating')),
stats AS (SELECT user_id, sum(rating) AS rating_sum, count(*) AS n_ratings FROM valid GROUP BY user_id),
scores AS (SELECT v.product_id, max(v.rating - s.rating_sum / s.n_ratings) AS max_norm_rating
           FROM valid v JOIN stats s USING (user_id) GROUP BY v.product_id)
SELECT CAST(row_number() OVER (ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS position,
       product_id, max_norm_rating, (SELECT count(*) FROM review_lines) AS n_lines
FROM scores ORDER BY position LIMIT 10

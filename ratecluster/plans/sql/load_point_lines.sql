-- Accepted point lines (d = 2); the line number is the point id.
WITH f AS (SELECT row_number() OVER () - 1 AS line_no, value FROM point_lines),
g AS (SELECT line_no, value, regexp_split_to_array(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' +') AS fs FROM f),
h AS (SELECT *, list_transform(fs, lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END) AS xs FROM g),
r AS (SELECT *, CASE WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'empty' WHEN len(fs) <> 2 THEN 'wrong_field_count'
                     WHEN list_count(xs) <> len(xs) THEN 'bad_number' ELSE 'ok' END AS reason FROM h)
SELECT line_no AS point_id, xs AS features FROM r WHERE reason = 'ok'

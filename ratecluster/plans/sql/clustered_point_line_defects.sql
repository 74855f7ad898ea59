-- Labelled point lines (d = 2) per first defect.
WITH f AS (SELECT row_number() OVER () - 1 AS line_no, value FROM pickup_lines),
g AS (SELECT line_no, value, string_split(regexp_replace(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', ''), ',') AS fs FROM f),
h AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(fs[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(fs[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(fs[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS x1, CASE WHEN regexp_full_match(regexp_replace(fs[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(fs[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(fs[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS x2, CASE WHEN regexp_full_match(fs[3], '[+-]?[0-9]+') THEN TRY_CAST(fs[3] AS INTEGER) END AS label FROM g),
r AS (SELECT *, CASE WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'empty' WHEN len(fs) <> 3 THEN 'wrong_field_count'
                     WHEN x1 IS NULL OR x2 IS NULL THEN 'bad_number' WHEN label IS NULL THEN 'bad_label'
                     ELSE 'ok' END AS reason FROM h)
SELECT reason, count(*) AS n_lines FROM r GROUP BY reason

-- Every scopes row with its canonical metric, name validity, duplicate flag and overall ok.
-- Metric: lower-cased and trimmed; euclid means euclidean; a null distance means cosine.
-- Collection names: non-blank, at most 255 characters, none of / \ : * ? " < > | or NUL.
-- Namespace names: a letter or digit, then up to 254 letters, digits, '.', '_' or '-'.
WITH named AS (
    SELECT *,
           CASE
             WHEN distance IS NULL THEN 'cosine'
             WHEN lower(trim(distance)) IN ('cosine', 'dot', 'manhattan') THEN lower(trim(distance))
             WHEN lower(trim(distance)) IN ('euclid', 'euclidean') THEN 'euclidean'
           END AS metric,
           CASE
             WHEN kind = 'collection' THEN length(trim(name)) > 0 AND length(name) <= 255
                  AND NOT regexp_matches(name, '[/\\:*?"<>|]') AND position(chr(0) IN name) = 0
             ELSE regexp_full_match(name, '[a-zA-Z0-9][a-zA-Z0-9._-]{0,254}')
           END AS name_ok,
           count(*) OVER (PARTITION BY workspace, kind, name) > 1 AS duplicate
    FROM scopes
)
SELECT scope_id, workspace, kind, name, dimension, metric, coalesce(name_ok, false) AS name_ok,
       duplicate,
       metric IS NOT NULL AND coalesce(name_ok, false) AND NOT duplicate
           AND coalesce(dimension, 0) > 0 AS ok
FROM named

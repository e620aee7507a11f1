-- Write rows whose vector is missing, empty, not finite or of the wrong length, copies once.
-- The dimension is that of the registered collection of the same workspace (null equal to
-- null) and name, the lowest scope_id winning; rows of unknown collections get no length check.
WITH reg AS (
    SELECT workspace, name, dimension FROM scopes WHERE kind = 'collection'
    QUALIFY row_number() OVER (PARTITION BY workspace, name ORDER BY scope_id) = 1
), w AS (
    SELECT DISTINCT ON (write_id) write_id, workspace, collection, vector FROM point_writes
), checked AS (
    SELECT w.write_id, CAST(r.dimension AS INTEGER) AS expected,
           CAST(len(w.vector) AS INTEGER) AS actual,
           CASE
             WHEN w.vector IS NULL THEN 'MISSING'
             WHEN len(w.vector) = 0 THEN 'EMPTY'
             WHEN NOT list_bool_and(list_transform(w.vector, lambda x: x IS NOT NULL AND isfinite(x)))
                  THEN 'NOT_FINITE'
             WHEN r.dimension IS NOT NULL AND len(w.vector) <> r.dimension THEN 'DIMENSION'
           END AS reason
    FROM w LEFT JOIN reg r ON r.workspace IS NOT DISTINCT FROM w.workspace AND r.name = w.collection
)
SELECT write_id, reason, expected, actual FROM checked WHERE reason IS NOT NULL

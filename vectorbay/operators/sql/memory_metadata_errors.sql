-- Memory writes whose metadata object uses the reserved top-level key "text".
SELECT write_id, 'RESERVED_KEY' AS code, 'text' AS "key"
FROM memory_writes
WHERE json_valid(metadata)
  AND json_type(metadata) = 'OBJECT'
  AND list_contains(json_keys(metadata), 'text')

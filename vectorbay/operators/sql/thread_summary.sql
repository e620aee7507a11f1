-- Per registered thread: stored messages, those with a time, time span and role counts.
-- A message is stored when its thread is registered, its role is not blank and its
-- vector has the thread's dimension with finite elements; its id is the canonical id
-- (integer up to 2^53 - 1, or a quoted UUID, bare, braced or urn-prefixed) or, when
-- sent without one, its own write; the highest write_id per id wins.
WITH reg AS (
    SELECT workspace, thread_name, dimension FROM threads
), rows AS (
    SELECT m.*, g.dimension,
           CASE
             WHEN regexp_full_match(m.message_id, '0|[1-9][0-9]*')
                  AND (length(m.message_id) < 16 OR (length(m.message_id) = 16
                       AND m.message_id <= '9007199254740991')) THEN m.message_id
             WHEN regexp_full_match(m.message_id,
                  '"([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}|\{([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32})\}|[uU][rR][nN]:[uU][uU][iI][dD]:([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}))"')
                  THEN 'u:' || lower(replace(regexp_replace(regexp_replace(m.message_id,
                       '^"([uU][rR][nN]:[uU][uU][iI][dD]:)?\{?', ''), '\}?"$', ''), '-', ''))
           END AS cid
    FROM message_writes m
    JOIN reg g ON g.workspace IS NOT DISTINCT FROM m.workspace AND g.thread_name = m.thread_name
), stored AS (
    SELECT *, coalesce(cid, 'w:' || write_id) AS k FROM rows
    WHERE length(trim(coalesce(role, ''))) > 0
      AND (message_id IS NULL OR cid IS NOT NULL)
      AND vector IS NOT NULL AND len(vector) = dimension
      AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)))
), latest AS (
    SELECT workspace, thread_name, arg_max(role, write_id) AS role, arg_max(ts, write_id) AS ts
    FROM stored GROUP BY workspace, thread_name, k
), agg AS (
    SELECT workspace, thread_name, count(*) AS messages, count(ts) AS with_ts,
           min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) FILTER (WHERE lower(trim(role)) = 'user') AS user_messages,
           count(*) FILTER (WHERE lower(trim(role)) = 'assistant') AS assistant_messages
    FROM latest GROUP BY workspace, thread_name
)
SELECT t.workspace, t.thread_name, coalesce(a.messages, 0) AS messages,
       coalesce(a.with_ts, 0) AS with_ts, a.first_ts, a.last_ts,
       coalesce(a.user_messages, 0) AS user_messages,
       coalesce(a.assistant_messages, 0) AS assistant_messages
FROM threads t
LEFT JOIN agg a ON a.workspace IS NOT DISTINCT FROM t.workspace AND a.thread_name = t.thread_name

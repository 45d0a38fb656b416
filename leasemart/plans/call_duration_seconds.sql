-- Per call: duration 'mm:ss' in seconds, queue wait in seconds and as 'D days HH:MM:SS'.
WITH c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
m AS (
  SELECT id,
    CASE WHEN regexp_matches(json_extract_string(message, '$.duration'), '^\d+:\d+$')
      THEN CAST(split_part(json_extract_string(message, '$.duration'), ':', 1) AS INTEGER) * 60
         + CAST(split_part(json_extract_string(message, '$.duration'), ':', 2) AS INTEGER) END AS secs,
    CAST(floor((epoch_us(queue_stats.exit_time) - epoch_us(queue_stats.entry_time)) / 1000000.0) AS BIGINT) AS q
  FROM c WHERE type = 'Call'
)
SELECT id AS comm_id, CAST(secs AS INTEGER) AS duration_seconds, q AS queue_seconds,
  CASE WHEN q IS NOT NULL THEN
    CAST(q // 86400 AS VARCHAR) || ' days ' || lpad(CAST((q % 86400) // 3600 AS VARCHAR), 2, '0') || ':' ||
    lpad(CAST((q % 3600) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(q % 60 AS VARCHAR), 2, '0') END AS queue_text
FROM m

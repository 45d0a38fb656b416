-- Outcome of every message by the first-match call rule.
WITH c AS (SELECT * FROM communication_log QUALIFY row_number() OVER (PARTITION BY id) = 1),
m AS (
  SELECT id, type, direction,
    coalesce(CAST(json_extract(message, '$.isMissed') AS BOOLEAN), false) AS missed,
    coalesce(CAST(json_extract(message, '$.isVoiceMail') AS BOOLEAN), false) AS vm,
    CASE WHEN regexp_matches(json_extract_string(message, '$.duration'), '^\d+:\d+$')
      THEN CAST(split_part(json_extract_string(message, '$.duration'), ':', 1) AS INTEGER) * 60
         + CAST(split_part(json_extract_string(message, '$.duration'), ':', 2) AS INTEGER) END AS secs,
    json_extract_string(message, '$.dialStatus') AS dial,
    queue_stats.caller_requested_action AS action
  FROM c
)
SELECT id AS comm_id, type, direction, CAST(secs AS INTEGER) AS call_seconds,
  CASE WHEN type <> 'Call' THEN 'Not a call'
       WHEN vm THEN 'Voicemail'
       WHEN action = 'voicemail' AND NOT vm THEN 'Hang up'
       WHEN NOT missed AND coalesce(secs, 0) = 0 AND (dial IS NULL OR dial = '' OR dial = 'completed') THEN 'Hang up'
       WHEN missed AND action IS NULL THEN 'Hang up'
       WHEN NOT missed AND secs > 0 THEN 'Completed'
       WHEN action IN ('call back', 'call_back') THEN 'Callback'
  END AS outcome
FROM m

-- Typed messages: one row per distinct id whose message is a JSON object.
WITH c AS (SELECT DISTINCT * FROM communication_log),
ok AS (
  SELECT * FROM c
  WHERE message IS NOT NULL AND json_valid(message)
    AND CASE WHEN json_valid(message) THEN json_type(message) END = 'OBJECT'
)
SELECT id,
  CASE WHEN len(parties) > 0 THEN parties[1] END AS first_party,
  CAST(len(parties) AS INTEGER) AS n_parties,
  type, direction,
  CASE WHEN json_type(message, '$.isMissed') = 'BOOLEAN'
       THEN CAST(message->>'$.isMissed' AS BOOLEAN) ELSE false END AS is_missed,
  CASE WHEN json_type(message, '$.isVoiceMail') = 'BOOLEAN'
       THEN CAST(message->>'$.isVoiceMail' AS BOOLEAN) ELSE false END AS is_voicemail,
  CASE WHEN regexp_matches(message->>'$.duration', '^\d+:\d+$')
       THEN CAST(CAST(regexp_extract(message->>'$.duration', '^(\d+):', 1) AS BIGINT) * 60
               + CAST(regexp_extract(message->>'$.duration', ':(\d+)$', 1) AS BIGINT) AS INTEGER)
  END AS duration_seconds,
  message->>'$.dialStatus' AS dial_status,
  message->>'$.campaignData.source' AS source,
  message->>'$.campaignData.campaignId' AS campaign_id,
  CAST(length(message->>'$.text') AS INTEGER) AS text_chars,
  created_at, updated_at
FROM ok

-- Typed parties: metadata and qualification answers as columns, for rows whose metadata is a JSON object.
WITH ok AS (
  SELECT * FROM leasing_party
  WHERE metadata IS NOT NULL AND json_valid(metadata)
    AND CASE WHEN json_valid(metadata) THEN json_type(metadata) END = 'OBJECT'
),
q AS (
  SELECT *, CASE WHEN json_valid(qualification_questions)
                  AND json_type(qualification_questions) = 'OBJECT'
                 THEN qualification_questions END AS qq
  FROM ok
)
SELECT id, assigned_property_id, workflow_name, state,
  try_cast(metadata->>'$.firstContactedDate' AS TIMESTAMPTZ) AS first_contacted_at,
  metadata->>'$.firstContactChannel' AS first_contact_channel,
  metadata->>'$.source' AS source,
  metadata->>'$.campaignId' AS campaign_id,
  metadata->>'$.closeReasonId' AS close_reason_id,
  metadata->>'$.archiveReasonId' AS archive_reason_id,
  metadata->>'$.creationType' AS creation_type,
  qq->>'$.moveInTime' AS move_in_time,
  qq->>'$.cashAvailable' AS cash_available,
  qq->>'$.groupProfile' AS group_profile,
  CASE WHEN json_type(qq, '$.numBedrooms') = 'ARRAY'
       THEN CAST(json_extract_string(qq, '$.numBedrooms[*]') AS VARCHAR[])
       ELSE CAST([] AS VARCHAR[]) END AS num_bedrooms,
  created_at
FROM q

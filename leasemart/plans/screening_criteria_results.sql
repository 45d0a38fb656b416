-- One row per response and criterion code with pass/fail and denial class.
WITH s AS (SELECT DISTINCT id, criteria_result FROM screening_response)
SELECT s.id AS response_id, e.key AS code, e.value->>'passFail' AS pass_fail,
  e.value->>'passFail' = 'F' AS failed,
  CASE WHEN e.key IN ('116', '701', '702', '806', '849', '851', '852', '853', '901') THEN 'financial'
       WHEN e.key IN ('306', '321', '327', '329', '330', '331', '337', '501') THEN 'criminal'
       WHEN e.key = '100' THEN 'special' ELSE 'other' END AS denial_class
FROM s, json_each(s.criteria_result) e
WHERE s.criteria_result IS NOT NULL

-- Party counts per property on the seven ordered sales stages, empty stages as 0.
WITH stages(stage, stage_order) AS (VALUES ('1-Prospect', 1), ('2-Contacts', 2), ('3-Tour/Quoted', 3),
  ('4-Applicant', 4), ('5-Leasing', 5), ('6-Future Resident', 6), ('7-Resident', 7)),
mapped AS (
  SELECT assigned_property_id AS property_id,
    CASE state WHEN 'Contact' THEN '1-Prospect' WHEN 'Lead' THEN '2-Contacts'
      WHEN 'Prospect' THEN '3-Tour/Quoted' WHEN 'Applicant' THEN '4-Applicant'
      WHEN 'Lease' THEN '5-Leasing' WHEN 'FutureResident' THEN '6-Future Resident'
      WHEN 'Resident' THEN '7-Resident' WHEN 'MovingOut' THEN '7-Resident' END AS stage
  FROM leasing_party
),
props AS (SELECT DISTINCT property_id FROM mapped)
SELECT p.property_id, s.stage, s.stage_order,
  (SELECT count(*) FROM mapped m WHERE m.property_id = p.property_id AND m.stage = s.stage) AS parties
FROM props p CROSS JOIN stages s

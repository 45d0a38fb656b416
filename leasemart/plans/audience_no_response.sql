-- People with an email in lost parties, last inbound up to the run time.
SELECT pc.person_id, pc.party_id, pc.email, pc.full_name, pc.last_inbound
FROM ({{person_contacts}}) pc JOIN leasing_party p ON p.id = pc.party_id
WHERE pc.email IS NOT NULL AND trim(pc.email) <> ''
  AND pc.last_inbound <= {{as_of}}
  AND p.end_date IS NOT NULL AND json_extract_string(p.metadata, '$.closeReasonId')
       IN ('FOUND_ANOTHER_PLACE', 'NOT_INTERESTED', 'NO_RESPONSE')

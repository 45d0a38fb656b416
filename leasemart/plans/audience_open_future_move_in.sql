-- People with an email in open unsigned parties, last inbound 7 to 14 days ago.
SELECT pc.person_id, pc.party_id, pc.email, pc.full_name, pc.last_inbound
FROM ({{person_contacts}}) pc JOIN leasing_party p ON p.id = pc.party_id
WHERE pc.email IS NOT NULL AND trim(pc.email) <> '' AND p.end_date IS NULL
  AND pc.last_inbound BETWEEN {{as_of}} - INTERVAL 14 DAY AND {{as_of}} - INTERVAL 7 DAY
  AND NOT EXISTS (SELECT 1 FROM lease_contract l WHERE l.party_id = p.id AND l.status = 'executed')

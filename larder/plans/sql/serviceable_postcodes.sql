-- Distinct raw postcodes served by an active shop.
SELECT DISTINCT p.value AS postal_code
FROM (SELECT unnest(postalcode_ids) AS pc_id FROM shop WHERE is_active = 1) s
JOIN postcode p ON p.id = s.pc_id

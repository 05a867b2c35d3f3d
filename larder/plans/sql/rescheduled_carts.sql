-- Carts moved to a slot with a different start time.
SELECT DISTINCT r.cart_id
FROM (SELECT id AS cart_id, unnest(reassignments, recursive := true) FROM cart) r
JOIN shopper_timeslot p ON p.id = r.previous_shopper_timeslot_id
JOIN shopper_timeslot n ON n.id = r.new_shopper_timeslot_id
WHERE p.start_datetime <> n.start_datetime

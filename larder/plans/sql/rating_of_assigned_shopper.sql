-- Bills of each cart by its assigned slot's shopper.
SELECT c.id AS cart_id, sb.id AS bill_id, sb.rating
FROM cart c LEFT JOIN shopper_timeslot st ON st.id = c.shopper_timeslot_id
LEFT JOIN shopper_bill sb ON sb.cart_id = c.id AND sb.shopper_id = st.shopper_id

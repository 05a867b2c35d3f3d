-- Express and on-time flags per non-deleted cart with an order.
SELECT c.id AS cart_id,
       CASE WHEN c.status = 'delivered'
            THEN (floor(st.start_datetime / 3600) - floor(co.finish_datetime / 3600)) <= 2 ELSE false END AS express,
       c.date_delivered < st.finish_datetime AS otd
FROM cart c JOIN cash_order co ON co.id = c.cash_order_id
LEFT JOIN shopper_timeslot st ON st.id = c.shopper_timeslot_id
WHERE c.status <> 'deleted'

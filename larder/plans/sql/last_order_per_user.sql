-- Rank-1 carts per user under the last-cart and latest-expected orders.
WITH k AS (
  SELECT co.user_id, c.id AS cart_id,
    rank() OVER (PARTITION BY co.user_id ORDER BY (c.status = 'delivered') DESC NULLS FIRST,
                 coalesce(st.start_datetime, 0) DESC NULLS FIRST, c.date_delivered DESC NULLS FIRST,
                 c.last_update DESC NULLS FIRST, c.id DESC NULLS FIRST) AS rank_last,
    rank() OVER (PARTITION BY co.user_id ORDER BY c.expected_delivering_time DESC NULLS FIRST,
                 c.last_update DESC NULLS FIRST, c.id DESC NULLS FIRST) AS rank_last_any
  FROM cart c JOIN cash_order co ON co.id = c.cash_order_id JOIN app_user u ON u.id = co.user_id
  LEFT JOIN shopper_timeslot st ON st.id = c.shopper_timeslot_id
  WHERE c.status <> 'deleted')
SELECT user_id, cart_id, CAST(rank_last AS INTEGER) AS rank_last, CAST(rank_last_any AS INTEGER) AS rank_last_any
FROM k WHERE rank_last = 1 OR rank_last_any = 1

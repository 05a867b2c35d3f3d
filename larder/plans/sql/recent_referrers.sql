-- Latest delivery date of another user's cart using each owner's personal coupon, last 7 days.
SELECT cp.user_id, CAST(DATE '1970-01-01' + CAST(floor(max(c.date_delivered) / 86400) AS INTEGER) AS DATE) AS date_mgm
FROM (SELECT id AS cart_id, unnest(coupon_ids) AS coupon_id FROM cart) l
JOIN coupon cp ON cp.id = l.coupon_id AND cp.type = 'person'
JOIN app_user u ON u.id = cp.user_id
JOIN cart c ON c.id = l.cart_id
JOIN cash_order co ON co.id = c.cash_order_id
WHERE c.status = 'delivered' AND c.date_delivered IS NOT NULL AND c.date_delivered >= 1706054400
  AND co.user_id <> cp.user_id
GROUP BY cp.user_id

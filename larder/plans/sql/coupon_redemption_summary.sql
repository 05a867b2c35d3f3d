-- Carts, delivered carts, users and first and last use per applied coupon.
SELECT l.coupon_id, max(cp.type) AS type, count(DISTINCT l.cart_id) AS carts,
       count(DISTINCT CASE WHEN c.status = 'delivered' THEN l.cart_id END) AS delivered_carts,
       count(DISTINCT co.user_id) AS users, min(c.date_started) AS first_use, max(c.date_started) AS last_use
FROM (SELECT id AS cart_id, unnest(coupon_ids) AS coupon_id FROM cart) l
JOIN coupon cp ON cp.id = l.coupon_id
JOIN cart c ON c.id = l.cart_id
LEFT JOIN cash_order co ON co.id = c.cash_order_id
GROUP BY l.coupon_id

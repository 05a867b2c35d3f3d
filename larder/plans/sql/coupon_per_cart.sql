-- Greatest coupon code per cart over its matched coupon links.
SELECT l.cart_id, max(c.code) AS code
FROM (SELECT id AS cart_id, unnest(coupon_ids) AS coupon_id FROM cart) l
JOIN coupon c ON c.id = l.coupon_id
GROUP BY l.cart_id

-- Contactable users with any activity since 06:00 on the as_of day.
WITH k AS (
  SELECT co.user_id, max(c.last_update) AS deal, max(c.date_delivered) AS deliv
  FROM cart c JOIN cash_order co ON co.id = c.cash_order_id JOIN app_user u ON u.id = co.user_id
  WHERE c.status <> 'deleted' GROUP BY co.user_id),
mgm AS (
  SELECT cp.user_id, floor(max(c.date_delivered) / 86400) * 86400 AS mgm_epoch
  FROM (SELECT id AS cart_id, unnest(coupon_ids) AS coupon_id FROM cart) l
  JOIN coupon cp ON cp.id = l.coupon_id AND cp.type = 'person'
  JOIN app_user u ON u.id = cp.user_id
  JOIN cart c ON c.id = l.cart_id
  JOIN cash_order co ON co.id = c.cash_order_id
  WHERE c.status = 'delivered' AND c.date_delivered IS NOT NULL AND c.date_delivered >= 1706054400
    AND co.user_id <> cp.user_id
  GROUP BY cp.user_id)
SELECT u.id AS user_id
FROM app_user u LEFT JOIN k ON k.user_id = u.id LEFT JOIN mgm ON mgm.user_id = u.id
WHERE (u.email IS NOT NULL OR u.phone IS NOT NULL)
  AND (k.deal >= 1706680800 OR k.deliv >= 1706680800 OR u.date_registered >= 1706680800
       OR u.last_access >= 1706680800 OR mgm.mgm_epoch >= 1706680800)

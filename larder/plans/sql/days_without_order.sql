-- Days since the last delivery per user, 999 when never or over 100.
WITH k AS (
  SELECT co.user_id, max(c.date_delivered) AS last
  FROM cart c JOIN cash_order co ON co.id = c.cash_order_id JOIN app_user u ON u.id = co.user_id
  WHERE c.status <> 'deleted' GROUP BY co.user_id),
d AS (
  SELECT u.id AS user_id, k.last,
         CAST(19753 - floor(k.last / 86400) AS INTEGER) AS days
  FROM app_user u LEFT JOIN k ON k.user_id = u.id)
SELECT user_id, CAST(CASE WHEN last IS NULL OR days > 100 THEN 999 ELSE days END AS INTEGER) AS days_without_ors FROM d

-- Ten catalogue items with the most units sold in delivered carts, per shop.
WITH per AS (
  SELECT c.shop_id, cp.product_shop_id, CAST(coalesce(sum(cp.quantity), 0) AS BIGINT) AS units,
         count(DISTINCT cp.cart_id) AS carts
  FROM cart_product cp JOIN cart c ON c.id = cp.cart_id
  WHERE c.status = 'delivered' AND c.shop_id IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY units DESC, product_shop_id ASC NULLS LAST) AS rk FROM per)
SELECT shop_id, CAST(rk AS INTEGER) AS rank, product_shop_id, units, carts FROM r WHERE rk <= 10

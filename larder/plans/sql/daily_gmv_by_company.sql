-- Delivered kept carts, users and GMV per delivery day, company and currency.
SELECT CAST(DATE '1970-01-01' + CAST(floor(c.date_delivered / 86400) AS INTEGER) AS DATE) AS day,
       s.company_name AS company, co.currency,
       count(*) AS carts, count(DISTINCT co.user_id) AS users,
       CAST(sum(coalesce(c.shopper_total_price, 0) + coalesce(co.delivery_price, 0)
                - coalesce(c.total_price_discount, 0) - coalesce(co.delivery_price_discount, 0)) AS DECIMAL(18,2)) AS gmv
FROM cart c JOIN cash_order co ON co.id = c.cash_order_id JOIN app_user u ON u.id = co.user_id
LEFT JOIN shop s ON s.id = c.shop_id
WHERE c.status = 'delivered' AND c.date_delivered IS NOT NULL
GROUP BY 1, 2, 3

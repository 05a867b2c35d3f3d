-- Delivered carts, express and on-time shares and rescheduled carts per resolved city.
WITH cc AS (
  SELECT city, min(CASE WHEN city = 'Bucharest' THEN 'Romania' ELSE replace(country, 'España', 'Spain') END) AS country
  FROM postcode
  WHERE city IS NOT NULL AND country IS NOT NULL AND country <> 'Singapur' AND country <> 'Estados Unidos'
  GROUP BY city),
g AS (
  SELECT c.id AS cart_id, coalesce(d.area_name, h.area_name) AS area, coalesce(d.value, h.value) AS raw_postal_code,
         d.country AS d_country, cc.country AS cc_country
  FROM cart c JOIN cash_order co ON co.id = c.cash_order_id JOIN app_user u ON u.id = co.user_id
  LEFT JOIN postcode d ON d.id = c.delivery_postalcode_id
  LEFT JOIN postcode h ON h.id = u.postalcode_id
  LEFT JOIN cc ON cc.city = d.city
  WHERE c.status <> 'deleted'),
g2 AS (
  SELECT cart_id, CASE WHEN area = 'Cluj' THEN 'Bucharest' ELSE area END AS city, raw_postal_code,
         CASE WHEN area = 'ES' THEN 'Spain' WHEN area = 'RO' THEN 'Romani' WHEN area = 'HU' THEN 'Hungary'
              ELSE coalesce(d_country, cc_country, '') END AS country,
         CASE WHEN regexp_full_match(trim(raw_postal_code), '[+-]?[0-9]+') THEN TRY_CAST(trim(raw_postal_code) AS INTEGER) END AS n
  FROM g),
geo AS (
SELECT cart_id, city, raw_postal_code, country,
  CASE
    WHEN country = 'Romania' THEN CASE WHEN n IS NOT NULL THEN right(CAST(1000000 + CAST(n AS BIGINT) AS VARCHAR), 6) END
    WHEN country <> 'España' AND country <> 'Spain' THEN raw_postal_code
    WHEN raw_postal_code = '' THEN NULL
    WHEN NOT regexp_matches(raw_postal_code, '[0-9]{4}') THEN NULL
    WHEN regexp_matches(lower(raw_postal_code), '[a-z]') THEN NULL
    WHEN n IS NULL THEN NULL
    WHEN n < 1000 OR n > 99999 THEN NULL
    ELSE right(CAST(100000 + CAST(n AS BIGINT) AS VARCHAR), 5)
  END AS postal_code
FROM g2),
resch AS (
  SELECT DISTINCT r.cart_id
  FROM (SELECT id AS cart_id, unnest(reassignments, recursive := true) FROM cart) r
  JOIN shopper_timeslot p ON p.id = r.previous_shopper_timeslot_id
  JOIN shopper_timeslot n ON n.id = r.new_shopper_timeslot_id
  WHERE p.start_datetime <> n.start_datetime),
f AS (
  SELECT c.id AS cart_id,
         (floor(st.start_datetime / 3600) - floor(co.finish_datetime / 3600)) <= 2 AS express,
         c.date_delivered < st.finish_datetime AS otd
  FROM cart c JOIN cash_order co ON co.id = c.cash_order_id
  LEFT JOIN shopper_timeslot st ON st.id = c.shopper_timeslot_id
  WHERE c.status = 'delivered')
SELECT geo.city, count(*) AS carts,
       count(*) FILTER (WHERE f.express) / count(*) AS express_share,
       CASE WHEN count(f.otd) > 0 THEN count(*) FILTER (WHERE f.otd) / count(f.otd) END AS otd_share,
       count(resch.cart_id) AS rescheduled
FROM geo JOIN cart c ON c.id = geo.cart_id AND c.status = 'delivered'
LEFT JOIN f ON f.cart_id = geo.cart_id
LEFT JOIN resch ON resch.cart_id = geo.cart_id
GROUP BY geo.city

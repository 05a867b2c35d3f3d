-- Bills, rated bills, average rating and five-star share per shopper.
SELECT shopper_id, count(*) AS bills, count(rating) AS rated, avg(rating) AS avg_rating,
       CASE WHEN count(rating) > 0 THEN count(*) FILTER (WHERE rating = 5) / count(rating) END AS five_star_share
FROM shopper_bill WHERE shopper_id IS NOT NULL GROUP BY shopper_id

-- Share of each first-delivery monthly cohort with a delivered cart in each later month.
WITH um AS (
  SELECT DISTINCT co.user_id,
         date_trunc('month', CAST(DATE '1970-01-01' + CAST(floor(c.date_delivered / 86400) AS INTEGER) AS DATE)) AS month
  FROM cart c JOIN cash_order co ON co.id = c.cash_order_id JOIN app_user u ON u.id = co.user_id
  WHERE c.status = 'delivered' AND c.date_delivered IS NOT NULL),
coh AS (SELECT user_id, min(month) AS cohort_month FROM um GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month),
lastm AS (SELECT max(month) AS last FROM um),
grid AS (
  SELECT s.cohort_month, s.cohort_size, o.month_offset
  FROM sizes s, lastm,
       LATERAL (SELECT unnest(range(0, CAST(datediff('month', s.cohort_month, lastm.last) AS INTEGER) + 1)) AS month_offset) o),
act AS (
  SELECT coh.cohort_month, datediff('month', coh.cohort_month, um.month) AS month_offset, count(*) AS active_users
  FROM um JOIN coh USING (user_id) GROUP BY 1, 2)
SELECT CAST(g.cohort_month AS DATE) AS cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset,
       CAST(g.cohort_size AS BIGINT) AS cohort_size, CAST(coalesce(a.active_users, 0) AS BIGINT) AS active_users,
       coalesce(a.active_users, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort_month = g.cohort_month AND a.month_offset = g.month_offset

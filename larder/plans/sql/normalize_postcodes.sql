-- Postcode normalised for its country.
WITH p AS (
  SELECT id, value, country, coalesce(country, '') AS ctry,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END AS n
  FROM postcode)
SELECT id, value, country,
  CASE
    WHEN ctry = 'Romania' THEN CASE WHEN n IS NOT NULL THEN right(CAST(1000000 + CAST(n AS BIGINT) AS VARCHAR), 6) END
    WHEN ctry <> 'España' AND ctry <> 'Spain' THEN value
    WHEN value = '' THEN NULL
    WHEN NOT regexp_matches(value, '[0-9]{4}') THEN NULL
    WHEN regexp_matches(lower(value), '[a-z]') THEN NULL
    WHEN n IS NULL THEN NULL
    WHEN n < 1000 OR n > 99999 THEN NULL
    ELSE right(CAST(100000 + CAST(n AS BIGINT) AS VARCHAR), 5)
  END AS normalized
FROM p

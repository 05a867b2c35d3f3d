-- Listed or other incidents per cart with non-empty audit problem types.
SELECT cart_id,
       bool_or(problem_type IN ('cold_chain_break','item_damaged','item_lost_but_paid','item_missed_but_charged',
                                'late','late_delivery','no_call','wrong_item')) AS has_incidence,
       NOT bool_or(problem_type IN ('cold_chain_break','item_damaged','item_lost_but_paid','item_missed_but_charged',
                                    'late','late_delivery','no_call','wrong_item')) AS has_other_incidence
FROM (SELECT id AS cart_id, unnest(problem_types) AS problem_type FROM cart)
WHERE problem_type IS NOT NULL AND problem_type <> ''
GROUP BY cart_id

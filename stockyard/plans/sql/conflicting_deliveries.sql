SELECT delivery_id, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT delivery_status) AS BIGINT) AS statuses,
       bool_or(is_late_delivery) AS has_late, bool_or(NOT is_late_delivery) AS has_not_late
FROM delivery_dim
GROUP BY delivery_id
HAVING count(*) >= 2

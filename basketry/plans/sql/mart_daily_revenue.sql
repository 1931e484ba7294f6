-- Daily revenue before refunds, from the staging orders model.
-- A null status is left out (it is not "other than cancelled"); a null date forms its own day.
-- Raw copies are not deduplicated: a copy adds to revenue but not to the distinct order count.
SELECT
    order_date AS date,
    sum(quantity * unit_price * (1 - discount_pct)) AS revenue,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers
FROM staging_stg_orders
WHERE status <> 'cancelled'
GROUP BY order_date
ORDER BY date

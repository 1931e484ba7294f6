-- Lifetime value of every customer id in the fact table, buyers only, exact text ids.
-- Ids unknown to the customer export are included; a null id forms its own row.
SELECT
    customer_id,
    sum(net_revenue) AS ltv,
    count(DISTINCT order_id) AS orders,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM analytics_fact_order_lines
GROUP BY customer_id

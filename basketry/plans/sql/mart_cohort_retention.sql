-- Retention per signup cohort and calendar-month period, from the customer-cohort intermediate.
SELECT
    cohort_month,
    period_number,
    count(DISTINCT customer_id) AS active_customers,
    CAST(count(DISTINCT customer_id) AS DOUBLE) / max(cohort_size) AS retention_rate
FROM analytics_customer_cohorts
GROUP BY cohort_month, period_number
ORDER BY cohort_month, period_number

-- Return on ad spend and acquisition cost per month and channel; null on a zero denominator.
SELECT
    month,
    channel,
    revenue,
    spend,
    try_divide(CAST(revenue AS DOUBLE), CAST(spend AS DOUBLE)) AS roas,
    try_divide(CAST(spend AS DOUBLE), CAST(new_customers AS DOUBLE)) AS cac
FROM analytics_channel_revenue_and_spend
ORDER BY month, channel

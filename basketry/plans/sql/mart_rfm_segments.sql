-- RFM projection of the scored customers: the three score digits joined as text, and the segment.
SELECT
    customer_id,
    recency_days,
    frequency,
    monetary,
    concat(CAST(r_score AS STRING), CAST(f_score AS STRING), CAST(m_score AS STRING)) AS rfm_score,
    segment
FROM analytics_customer_rfm_scores

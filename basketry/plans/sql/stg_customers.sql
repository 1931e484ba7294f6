-- Staging model of raw customers: signup as a date, lower-case channel, upper-case country.
-- No dedupe, trimming or defaults: one row per raw row, padding kept, missing cells null.
SELECT
    customer_id,
    CASE WHEN regexp_replace(signup_date, r'(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$', '')
              RLIKE r'^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$'
         THEN to_date(try_cast(
             regexp_replace(signup_date, r'(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$', '') AS TIMESTAMP_NTZ))
    END AS signup_date,
    lower(acquisition_channel) AS acquisition_channel,
    upper(country) AS country
FROM raw_customers

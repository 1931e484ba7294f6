-- Staging model of raw orders: typed columns, lower-cased status, positive quantity and price.
-- No dedupe, trimming of labels or defaults: every qualifying raw row appears, copies included.
-- Casts read the text with surrounding whitespace removed; text that does not parse is null.
WITH stripped AS (
    SELECT
        order_id,
        customer_id,
        product_id,
        regexp_replace(order_date, r'(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$', '') AS order_date,
        regexp_replace(quantity, r'(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$', '') AS quantity,
        regexp_replace(unit_price, r'(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$', '') AS unit_price,
        regexp_replace(discount_pct, r'(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$', '') AS discount_pct,
        status
    FROM raw_orders
),
typed AS (
    SELECT
        CAST(order_id AS BIGINT) AS order_id,
        customer_id,
        product_id,
        CASE WHEN order_date RLIKE r'^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$'
             THEN to_date(try_cast(order_date AS TIMESTAMP_NTZ)) END AS order_date,
        CASE WHEN quantity RLIKE r'^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'
             THEN try_cast(quantity AS DECIMAL(12, 3)) END AS quantity,
        CASE WHEN unit_price RLIKE r'^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'
             THEN try_cast(unit_price AS DECIMAL(14, 4)) END AS unit_price,
        CASE WHEN discount_pct RLIKE r'^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'
             THEN try_cast(discount_pct AS DECIMAL(7, 4)) END AS discount_pct,
        lower(status) AS status
    FROM stripped
)
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount_pct, status
FROM typed
WHERE quantity > 0 AND unit_price > 0

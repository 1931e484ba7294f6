"""The same results stated as DuckDB SQL, used to test the Spark operators.

Each constant in :data:`REFERENCE_SQL` is one standalone DuckDB ``SELECT`` over
the six raw exports registered as views under their stored names
(``shop_orders`` ...). The statements share common table expressions for the
cleaning rules, the fact table and the marts, written independently of the
Spark code: file order comes from ``row_number() OVER ()`` on the scan, parsing
from regular expressions plus ``TRY_CAST``, and money from exact decimals.
"""

from __future__ import annotations

# Missing-cell tokens, as a SQL list.
_TOKENS = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'"
# Whitespace removed by a strip: Unicode White_Space plus U+001C..U+001F.
_WS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_TS_RE = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?"
_NUM_RE = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_TS_RE}') THEN TRY_CAST({s} AS TIMESTAMP) END)"


def _num(x: str, p: int, s: int) -> str:
    t = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUM_RE}') THEN CAST({t} AS DECIMAL({p},{s})) "
        f"ELSE CAST(0 AS DECIMAL({p},{s})) END)"
    )


def _num_or_null(x: str, p: int, s: int) -> str:
    t = _strip(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM_RE}') THEN TRY_CAST({t} AS DECIMAL({p},{s})) END)"


def _label(x: str, default: str, case: str | None) -> str:
    v = f"COALESCE({_tok(x)}, '{default}')"
    if case == "lower":
        v = f"lower({v})"
    elif case == "upper":
        v = f"upper({v})"
    return _strip(v)


def _ratio(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


def _zratio(a: str, b: str) -> str:
    return f"COALESCE({_ratio(a, b)}, 0.0)"


def _month(x: str) -> str:
    return f"COALESCE(strftime({x}, '%Y-%m'), 'NaT')"


# Common table expressions, in dependency order.
_CTES: dict[str, str] = {
    "r_orders": "SELECT *, row_number() OVER () AS seq FROM shop_orders",
    "r_customers": "SELECT *, row_number() OVER () AS seq FROM shop_customers",
    "r_products": "SELECT *, row_number() OVER () AS seq FROM shop_products",
    "r_payments": "SELECT *, row_number() OVER () AS seq FROM shop_payments",
    "r_refunds": "SELECT *, row_number() OVER () AS seq FROM shop_refunds",
    "c_customers": f"""
        SELECT {_strip(_tok('customer_id'))} AS customer_id, {_ts('signup_date')} AS signup_date,
               {_label('acquisition_channel', 'unknown', 'lower')} AS acquisition_channel,
               {_label('country', 'UNKNOWN', 'upper')} AS country, seq
        FROM (SELECT * FROM r_customers
              QUALIFY row_number() OVER (PARTITION BY {_tok('customer_id')} ORDER BY seq) = 1)""",
    "c_products": f"""
        SELECT {_tok('product_id')} AS product_id, {_tok('sku')} AS sku, {_tok('name')} AS name,
               {_label('category', 'uncategorized', 'lower')} AS category,
               {_label('brand', 'unknown', None)} AS brand, {_num(_tok('unit_cost'), 14, 4)} AS unit_cost
        FROM (SELECT * FROM r_products
              QUALIFY row_number() OVER (PARTITION BY {_tok('product_id')} ORDER BY seq) = 1)""",
    "p_orders": f"""
        SELECT order_id, {_tok('customer_id')} AS customer_id, {_tok('product_id')} AS product_id,
               {_ts('order_date')} AS order_date, {_num(_tok('quantity'), 12, 3)} AS quantity,
               {_num(_tok('unit_price'), 14, 4)} AS unit_price, {_num(_tok('discount_pct'), 7, 4)} AS discount_pct,
               {_tok('shipping_country')} AS shipping_country, {_label('status', 'completed', 'lower')} AS status, seq
        FROM r_orders""",
    "c_orders": """
        SELECT * EXCLUDE (seq) FROM (SELECT * FROM p_orders
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
        WHERE quantity > 0 AND unit_price > 0""",
    "c_payments": f"""
        SELECT payment_id, order_id, {_ts('payment_date')} AS payment_date, {_num(_tok('amount'), 14, 4)} AS amount,
               {_label('currency', 'USD', 'upper')} AS currency, {_tok('payment_method')} AS payment_method,
               {_label('status', 'captured', 'lower')} AS status
        FROM (SELECT * FROM r_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq) = 1)""",
    "c_refunds": f"""
        SELECT refund_id, order_id, {_ts('refund_date')} AS refund_date, {_num(_tok('amount'), 14, 4)} AS amount,
               {_tok('reason')} AS reason
        FROM (SELECT * FROM r_refunds QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY seq) = 1)""",
    "c_spend": f"""
        SELECT {_ts('spend_date')} AS spend_date, {_label('channel', 'unknown', 'lower')} AS channel,
               {_tok('campaign')} AS campaign, {_num(_tok('spend'), 14, 4)} AS spend
        FROM shop_marketing_spend""",
    "c_touches": f"""
        SELECT {_tok('customer_id')} AS customer_id, {_ts(_tok('touch_time'))} AS touch_time,
               {_label('channel', 'unknown', 'lower')} AS channel, {_tok('campaign')} AS campaign,
               {_num(_tok('cost'), 14, 4)} AS cost, touch_id
        FROM (SELECT *, row_number() OVER () AS seq FROM shop_ad_touches)
        QUALIFY row_number() OVER (PARTITION BY touch_id ORDER BY seq) = 1""",
    "basket_lines": f"""
        SELECT DISTINCT i.order_id, {_tok('i.product_id')} AS product_id
        FROM shop_order_items i JOIN c_orders o ON i.order_id = o.order_id
        WHERE o.status <> 'cancelled' AND {_tok('i.product_id')} IS NOT NULL""",
    "basket_sizes": "SELECT product_id, count(*) AS n FROM basket_lines GROUP BY 1",
    "order_ranks": """
        SELECT customer_id, order_date, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS k
        FROM c_orders WHERE status <> 'cancelled' AND customer_id IS NOT NULL AND order_date IS NOT NULL""",
    "first_gaps": """
        SELECT CAST(floor(epoch(COALESCE(b.order_date, (SELECT max(order_date) FROM order_ranks)) - a.order_date) / 86400) AS INTEGER) AS days,
               b.order_date IS NOT NULL AS returned
        FROM order_ranks a LEFT JOIN order_ranks b ON a.customer_id = b.customer_id AND b.k = 2 WHERE a.k = 1""",
    "gap_days": """
        SELECT days, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk, count(*) FILTER (returned) AS second_orders
        FROM first_gaps GROUP BY days""",
    "refund_totals": """
        SELECT order_id, sum(amount) AS refund_amount FROM c_refunds WHERE order_id IS NOT NULL GROUP BY order_id""",
    "fact_base": """
        SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.unit_price, o.discount_pct,
               o.shipping_country, o.status, p.sku, p.name, p.category, p.brand, p.unit_cost,
               CAST(COALESCE(r.refund_amount, 0) AS DECIMAL(38,4)) AS refund_amount,
               CAST(CAST(o.quantity * o.unit_price AS DECIMAL(27,7)) * CAST(1 - o.discount_pct AS DECIMAL(8,4))
                    AS DECIMAL(38,11)) AS gross_revenue,
               CAST(o.quantity * p.unit_cost AS DECIMAL(38,7)) AS cogs
        FROM c_orders o
        LEFT JOIN c_products p ON o.product_id = p.product_id
        LEFT JOIN refund_totals r ON o.order_id = r.order_id
        WHERE o.status <> 'cancelled'""",
    "fact": f"""
        SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount_pct, shipping_country,
               status, sku, name, category, brand, unit_cost, refund_amount, gross_revenue, cogs,
               CAST(gross_revenue - cogs AS DECIMAL(38,11)) AS gross_profit,
               CAST(gross_revenue - refund_amount AS DECIMAL(38,11)) AS net_revenue,
               {_month('order_date')} AS order_month,
               COALESCE(strftime(date_trunc('week', order_date), '%Y-%m-%d') || '/' ||
                        strftime(date_trunc('week', order_date) + INTERVAL 6 DAY, '%Y-%m-%d'), 'NaT') AS order_week
        FROM fact_base""",
    "ad_leads": """
        SELECT t.touch_id, t.channel, t.campaign, f.order_id, f.order_month, f.net_revenue
        FROM c_touches t JOIN fact f ON t.customer_id = f.customer_id AND f.order_date >= t.touch_time
        WHERE f.order_date <= t.touch_time + INTERVAL 720 HOUR
        QUALIFY row_number() OVER (PARTITION BY t.touch_id ORDER BY f.order_date, f.order_id) = 1""",
    "refund_ages": """
        SELECT f.order_month, 1 AS n, r.amount, CAST(greatest(0, COALESCE(
                   year(r.refund_date) * 12 + month(r.refund_date) - year(f.order_date) * 12 - month(f.order_date), 0)) AS INTEGER) AS months_after
        FROM fact f JOIN c_refunds r ON f.order_id = r.order_id WHERE f.order_date IS NOT NULL
        UNION ALL SELECT DISTINCT order_month, 0, 0, 0 FROM fact WHERE order_date IS NOT NULL""",
    "daily": f"""
        SELECT CAST(order_date AS DATE) AS date, CAST(sum(net_revenue) AS DECIMAL(38,11)) AS revenue,
               CAST(COALESCE(sum(gross_profit), 0) AS DECIMAL(38,11)) AS gross_profit,
               count(*) AS orders, count(DISTINCT customer_id) AS customers,
               CAST(sum(quantity) AS DECIMAL(38,3)) AS units_sold,
               CAST(sum(refund_amount) AS DECIMAL(38,4)) AS refunds
        FROM fact WHERE order_date IS NOT NULL GROUP BY 1""",
    "daily_mart": f"""
        SELECT *, {_ratio('gross_profit', 'revenue')} AS gross_margin,
               {_ratio('revenue', 'orders')} AS average_order_value
        FROM daily""",
    "ltv_totals": """
        SELECT customer_id, sum(net_revenue) AS revenue, sum(gross_profit) AS gross_profit, count(*) AS orders,
               min(order_date) AS first_order_date, max(order_date) AS last_order_date,
               sum(refund_amount) AS refunds
        FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id""",
    "ltv": f"""
        SELECT c.customer_id, c.signup_date, c.acquisition_channel, c.country,
               CAST(COALESCE(t.revenue, 0) AS DECIMAL(38,11)) AS revenue,
               CAST(COALESCE(t.gross_profit, 0) AS DECIMAL(38,11)) AS gross_profit,
               CAST(COALESCE(t.orders, 0) AS BIGINT) AS orders, t.first_order_date, t.last_order_date,
               CAST(COALESCE(t.refunds, 0) AS DECIMAL(38,4)) AS refunds,
               CAST(COALESCE(t.revenue, 0) AS DECIMAL(38,11)) AS ltv,
               {_ratio('COALESCE(t.gross_profit, 0)', 'COALESCE(t.revenue, 0)')} AS gross_margin,
               c.seq
        FROM c_customers c LEFT JOIN ltv_totals t ON c.customer_id = t.customer_id""",
    "cohorts": """
        SELECT DISTINCT customer_id, year(signup_date) * 12 + month(signup_date) AS cohort_index,
               strftime(signup_date, '%Y-%m') AS cohort_month
        FROM c_customers WHERE signup_date IS NOT NULL""",
    "channel_cohorts": """
        SELECT DISTINCT customer_id, acquisition_channel AS channel,
               year(signup_date) * 12 + month(signup_date) AS cohort_index,
               strftime(signup_date, '%Y-%m') AS cohort_month
        FROM c_customers WHERE signup_date IS NOT NULL""",
    "cohort_profit": """
        SELECT c.cohort_month, c.channel, sum(f.gross_profit) AS profit,
               CAST(year(f.order_date) * 12 + month(f.order_date) - c.cohort_index AS INTEGER) AS period
        FROM channel_cohorts c JOIN fact f ON f.customer_id = c.customer_id
        WHERE year(f.order_date) * 12 + month(f.order_date) >= c.cohort_index GROUP BY ALL""",
    "cohort_sizes": """
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM cohorts GROUP BY 1""",
    "cohort_activity": """
        SELECT * FROM (
            SELECT DISTINCT f.customer_id, c.cohort_month,
                   CAST(year(f.order_date) * 12 + month(f.order_date) - c.cohort_index AS INTEGER) AS period_number
            FROM fact f JOIN cohorts c ON f.customer_id = c.customer_id
            WHERE f.order_date IS NOT NULL) WHERE period_number >= 0""",
    "cohort_mart": f"""
        SELECT a.cohort_month, a.period_number, count(DISTINCT a.customer_id) AS active_customers,
               max(s.cohort_size) AS cohort_size,
               {_ratio('count(DISTINCT a.customer_id)', 'max(s.cohort_size)')} AS retention_rate
        FROM cohort_activity a JOIN cohort_sizes s ON a.cohort_month = s.cohort_month
        GROUP BY 1, 2""",
    "product_mart": f"""
        SELECT product_id, name, category, brand, CAST(sum(quantity) AS DECIMAL(38,3)) AS units_sold,
               CAST(sum(net_revenue) AS DECIMAL(38,11)) AS revenue,
               CAST(COALESCE(sum(gross_profit), 0) AS DECIMAL(38,11)) AS gross_profit,
               CAST(sum(refund_amount) AS DECIMAL(38,4)) AS refunds, count(*) AS orders,
               {_ratio('COALESCE(sum(gross_profit), 0)', 'sum(net_revenue)')} AS gross_margin,
               {_ratio('sum(refund_amount)', 'sum(net_revenue)')} AS refund_rate
        FROM fact
        WHERE product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
        GROUP BY 1, 2, 3, 4""",
    "roi_buyers": """
        SELECT f.order_month AS month, c.acquisition_channel AS channel, sum(f.net_revenue) AS revenue,
               COALESCE(sum(f.gross_profit), 0) AS gross_profit, count(DISTINCT f.customer_id) AS customers
        FROM fact f JOIN c_customers c ON f.customer_id = c.customer_id GROUP BY 1, 2""",
    "roi_spend": f"""
        SELECT {_month('spend_date')} AS month, channel, sum(spend) AS spend FROM c_spend GROUP BY 1, 2""",
    "roi_signups": f"""
        SELECT {_month('signup_date')} AS month, acquisition_channel AS channel,
               count(DISTINCT customer_id) AS new_customers
        FROM c_customers GROUP BY 1, 2""",
    "roi_base": """
        SELECT k.month, k.channel, CAST(COALESCE(b.revenue, 0) AS DECIMAL(38,11)) AS revenue,
               CAST(COALESCE(b.gross_profit, 0) AS DECIMAL(38,11)) AS gross_profit,
               CAST(COALESCE(b.customers, 0) AS BIGINT) AS customers,
               CAST(COALESCE(s.spend, 0) AS DECIMAL(38,4)) AS spend,
               CAST(COALESCE(n.new_customers, 0) AS BIGINT) AS new_customers
        FROM (SELECT month, channel FROM roi_buyers UNION SELECT month, channel FROM roi_spend
              UNION SELECT month, channel FROM roi_signups) k
        LEFT JOIN roi_buyers b ON k.month = b.month AND k.channel = b.channel
        LEFT JOIN roi_spend s ON k.month = s.month AND k.channel = s.channel
        LEFT JOIN roi_signups n ON k.month = n.month AND k.channel = n.channel""",
    "roi": f"""
        SELECT *, {_ratio('revenue', 'spend')} AS roas, {_ratio('spend', 'new_customers')} AS cac FROM roi_base""",
    "rfm_measures": """
        SELECT l.customer_id, l.acquisition_channel, l.orders AS frequency, l.revenue AS monetary, l.seq,
               COALESCE(CAST(floor(date_diff('microsecond', l.last_order_date, r.ref) / 86400000000.0) AS BIGINT), 999)
                   AS recency_days,
               count(*) OVER () AS n
        FROM ltv l, (SELECT max(last_order_date) + INTERVAL 1 DAY AS ref FROM ltv) r""",
    "rfm_ranked": """
        SELECT *,
               row_number() OVER (ORDER BY recency_days ASC, seq) AS r_rank,
               row_number() OVER (ORDER BY frequency DESC, seq) AS f_rank,
               row_number() OVER (ORDER BY monetary DESC, seq) AS m_rank,
               row_number() OVER (ORDER BY recency_days DESC, seq) AS r_rank_high,
               row_number() OVER (ORDER BY frequency ASC, seq) AS f_rank_high,
               row_number() OVER (ORDER BY monetary ASC, seq) AS m_rank_high
        FROM rfm_measures""",
}

_DEPENDS: dict[str, tuple[str, ...]] = {
    "c_customers": ("r_customers",),
    "c_products": ("r_products",),
    "p_orders": ("r_orders",),
    "c_orders": ("p_orders",),
    "c_payments": ("r_payments",),
    "c_refunds": ("r_refunds",),
    "refund_totals": ("c_refunds",),
    "fact_base": ("c_orders", "c_products", "refund_totals"),
    "fact": ("fact_base",),
    "ad_leads": ("c_touches", "fact"),
    "refund_ages": ("c_refunds", "fact"),
    "basket_lines": ("c_orders",),
    "basket_sizes": ("basket_lines",),
    "order_ranks": ("c_orders",),
    "first_gaps": ("order_ranks",),
    "gap_days": ("first_gaps",),
    "daily": ("fact",),
    "daily_mart": ("daily",),
    "ltv_totals": ("fact",),
    "ltv": ("c_customers", "ltv_totals"),
    "cohorts": ("c_customers",),
    "cohort_sizes": ("cohorts",),
    "channel_cohorts": ("c_customers",),
    "cohort_profit": ("fact", "channel_cohorts"),
    "cohort_activity": ("fact", "cohorts"),
    "cohort_mart": ("cohort_activity", "cohort_sizes"),
    "product_mart": ("fact",),
    "roi_buyers": ("fact", "c_customers"),
    "roi_spend": ("c_spend",),
    "roi_signups": ("c_customers",),
    "roi_base": ("roi_buyers", "roi_spend", "roi_signups"),
    "roi": ("roi_base",),
    "rfm_measures": ("ltv",),
    "rfm_ranked": ("rfm_measures",),
}


def _closure(names: tuple[str, ...]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        for d in _DEPENDS.get(n, ()):
            visit(d)
        if n not in seen:
            seen.append(n)

    for n in names:
        visit(n)
    return seen


def _statement(select: str, *needs: str) -> str:
    ctes = ",\n".join(f"{n} AS ({_CTES[n]})" for n in _closure(needs))
    return f"WITH {ctes}\n{select}" if ctes else select


def _score(rank: str) -> str:
    return (
        f"CAST(CASE WHEN n = 1 THEN 3 ELSE greatest(1, floor((least(5, n) * ({rank} - 1) + n - 2) / (n - 1))) END AS INTEGER)"
    )


def _rfm(high: bool) -> str:
    suffix = "_high" if high else ""
    return f"""
        SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
               CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
               CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
                    WHEN f_score >= 4 AND m_score >= 3 THEN 'Loyal Customers'
                    WHEN m_score >= 4 THEN 'Big Spenders'
                    WHEN r_score <= 2 AND m_score >= 3 THEN 'At Risk'
                    WHEN r_score >= 4 AND frequency <= 1 THEN 'New Customers'
                    ELSE 'Regular' END AS segment,
               acquisition_channel
        FROM (SELECT *, {_score('r_rank' + suffix)} AS r_score, {_score('f_rank' + suffix)} AS f_score,
                        {_score('m_rank' + suffix)} AS m_score
              FROM rfm_ranked)"""


_GROWTH = f"""
    SELECT month, revenue, gross_profit,
           {_ratio('revenue', 'lag(revenue) OVER (ORDER BY month)')} - 1 AS revenue_mom_change,
           gross_margin, gross_margin - lag(gross_margin) OVER (ORDER BY month) AS margin_delta
    FROM (SELECT strftime(date, '%Y-%m') AS month, CAST(sum(revenue) AS DECIMAL(38,11)) AS revenue,
                 CAST(sum(gross_profit) AS DECIMAL(38,11)) AS gross_profit,
                 {_ratio('sum(gross_profit)', 'sum(revenue)')} AS gross_margin
          FROM daily GROUP BY 1)"""

_CHANNEL_RANKING = """
    SELECT channel, mean_roas, total_spend,
           CAST(row_number() OVER (ORDER BY mean_roas DESC NULLS LAST, channel ASC) AS INTEGER) AS rank
    FROM (SELECT channel, avg(roas) AS mean_roas, CAST(sum(spend) AS DECIMAL(38,4)) AS total_spend
          FROM roi GROUP BY channel)"""

_KPI = f"""
    SELECT d.revenue, d.gross_profit, {_zratio('d.gross_profit', 'd.revenue')} AS gross_margin,
           {_zratio('d.revenue', 'd.orders')} AS average_order_value,
           {_zratio('c.repeaters', 'c.customers')} AS repeat_purchase_rate,
           {_zratio('d.refunds', 'd.revenue')} AS refund_rate,
           c.customers, d.orders, c.average_ltv,
           {_zratio('s.spend', 'c.customers')} AS cac, {_zratio('d.revenue', 's.spend')} AS roas
    FROM (SELECT CAST(COALESCE(sum(revenue), 0) AS DECIMAL(38,11)) AS revenue,
                 CAST(COALESCE(sum(gross_profit), 0) AS DECIMAL(38,11)) AS gross_profit,
                 CAST(COALESCE(sum(orders), 0) AS BIGINT) AS orders, COALESCE(sum(refunds), 0) AS refunds FROM daily) d,
         (SELECT count(*) FILTER (WHERE orders > 0) AS customers, count(*) FILTER (WHERE orders > 1) AS repeaters,
                 {_ratio('sum(ltv)', 'count(*)')} AS average_ltv FROM ltv) c,
         (SELECT COALESCE(sum(spend), 0) AS spend FROM roi) s"""

_PAYMENT_RECON = """
    SELECT f.order_id, f.gross_revenue, CAST(COALESCE(p.captured, 0) AS DECIMAL(38,4)) AS captured_amount,
           COALESCE(p.n_captured, 0) AS captured_payments, COALESCE(p.n_failed, 0) AS failed_payments,
           CAST(COALESCE(p.captured, 0) - f.gross_revenue AS DECIMAL(38,11)) AS difference
    FROM fact f LEFT JOIN (
        SELECT order_id, sum(amount) FILTER (WHERE status = 'captured') AS captured,
               count(*) FILTER (WHERE status = 'captured') AS n_captured,
               count(*) FILTER (WHERE status = 'failed') AS n_failed
        FROM c_payments WHERE order_id IS NOT NULL GROUP BY order_id) p ON f.order_id = p.order_id"""

_DATA_QUALITY_CHECKS = {
    "shop_orders": ("r_orders", [
        "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "discount_pct",
        "shipping_country", "status"], ["order_date"], ["quantity", "unit_price", "discount_pct"], "order_id"),
    "shop_customers": ("r_customers", ["customer_id", "signup_date", "acquisition_channel", "country"],
                       ["signup_date"], [], "customer_id"),
    "shop_products": ("r_products", ["product_id", "sku", "name", "category", "brand", "unit_cost"], [],
                      ["unit_cost"], "product_id"),
    "shop_payments": ("r_payments", ["payment_id", "order_id", "payment_date", "amount", "currency",
                                     "payment_method", "status"], ["payment_date"], ["amount"], "payment_id"),
    "shop_refunds": ("r_refunds", ["refund_id", "order_id", "refund_date", "amount", "reason"], ["refund_date"],
                     ["amount"], "refund_id"),
    "shop_marketing_spend": ("shop_marketing_spend", ["spend_date", "channel", "campaign", "spend"], ["spend_date"],
                             ["spend"], None),
}


_INTEGER_COLUMNS = {
    ("shop_orders", "order_id"), ("shop_payments", "payment_id"), ("shop_payments", "order_id"),
    ("shop_refunds", "refund_id"), ("shop_refunds", "order_id"),
}


def _data_quality() -> str:
    parts = []
    for table, (src, cols, dates, nums, key) in _DATA_QUALITY_CHECKS.items():
        for c in cols:
            cell = c if (table, c) in _INTEGER_COLUMNS else _tok(c)
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'missing' AS \"check\", "
                         f"count(*) FILTER (WHERE {cell} IS NULL) AS rows FROM {src}")
        for c in dates:
            parts.append(f"SELECT '{table}', '{c}', 'unparseable', count(*) FILTER (WHERE {_tok(c)} IS NOT NULL "
                         f"AND {_ts(_tok(c))} IS NULL) FROM {src}")
        for c in nums:
            parts.append(f"SELECT '{table}', '{c}', 'unparseable', count(*) FILTER (WHERE {_tok(c)} IS NOT NULL "
                         f"AND NOT COALESCE(regexp_full_match({_strip(_tok(c))}, '{_NUM_RE}'), false)) FROM {src}")
        if key:
            k = _tok(key) if table in ("shop_customers", "shop_products") else key
            parts.append(f"SELECT '{table}', '{key}', 'repeated_key', count({k}) - count(DISTINCT {k}) + "
                         f"greatest(count(*) FILTER (WHERE {k} IS NULL) - 1, 0) FROM {src}")
    parts.append("SELECT 'shop_orders', 'customer_id', 'unknown_reference', count(*) FROM "
                 f"(SELECT {_tok('customer_id')} AS v FROM shop_orders) WHERE v IS NOT NULL AND v NOT IN "
                 "(SELECT customer_id FROM c_customers WHERE customer_id IS NOT NULL)")
    parts.append("SELECT 'shop_orders', 'product_id', 'unknown_reference', count(*) FROM "
                 f"(SELECT {_tok('product_id')} AS v FROM shop_orders) WHERE v IS NOT NULL AND v NOT IN "
                 "(SELECT product_id FROM c_products WHERE product_id IS NOT NULL)")
    for t in ("shop_payments", "shop_refunds"):
        parts.append(f"SELECT '{t}', 'order_id', 'unknown_reference', count(*) FROM {t} WHERE order_id IS NOT NULL "
                     "AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


REFERENCE_SQL: dict[str, str] = {
    "load_raw_tables": """
        SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
        UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
        UNION ALL SELECT 'shop_products', count(*) FROM shop_products
        UNION ALL SELECT 'shop_payments', count(*) FROM shop_payments
        UNION ALL SELECT 'shop_refunds', count(*) FROM shop_refunds
        UNION ALL SELECT 'shop_marketing_spend', count(*) FROM shop_marketing_spend""",
    "dedupe_keep_first": _statement(
        "SELECT customer_id, signup_date, acquisition_channel, country FROM r_customers "
        "QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq) = 1", "r_customers"),
    "coerce_timestamps": f"SELECT order_id, order_date AS order_date_raw, {_ts(_tok('order_date'))} AS order_date FROM shop_orders",
    "coerce_numerics": f"""
        SELECT order_id, {_num(_tok('quantity'), 12, 3)} AS quantity, {_num(_tok('unit_price'), 14, 4)} AS unit_price,
               {_num(_tok('discount_pct'), 7, 4)} AS discount_pct FROM shop_orders""",
    "normalize_labels": f"SELECT order_id, status AS status_raw, {_label('status', 'completed', 'lower')} AS status FROM shop_orders",
    "clean_customers": _statement("SELECT customer_id, signup_date, acquisition_channel, country FROM c_customers", "c_customers"),
    "clean_products": _statement("SELECT * FROM c_products", "c_products"),
    "clean_orders": _statement("SELECT * FROM c_orders", "c_orders"),
    "clean_payments": _statement("SELECT * FROM c_payments", "c_payments"),
    "clean_refunds": _statement("SELECT * FROM c_refunds", "c_refunds"),
    "clean_marketing_spend": _statement("SELECT * FROM c_spend", "c_spend"),
    "fact_order_lines": _statement("SELECT * FROM fact", "fact"),
    "daily_revenue": _statement("SELECT * FROM daily_mart", "daily_mart"),
    "customer_ltv": _statement("SELECT * EXCLUDE (seq) FROM ltv", "ltv"),
    "cohort_retention": _statement("SELECT * FROM cohort_mart", "cohort_mart"),
    "product_profitability": _statement("SELECT * FROM product_mart", "product_mart"),
    "marketing_roi": _statement("SELECT * FROM roi", "roi"),
    "quantile_score": _statement(
        f"SELECT customer_id, monetary, m_rank AS rank, {_score('m_rank')} AS m_score FROM rfm_ranked", "rfm_ranked"),
    "rfm_segments": _statement(_rfm(False), "rfm_ranked"),
    "rfm_segments_best_high": _statement(_rfm(True), "rfm_ranked"),
    "rfm_segment_summary": _statement(
        f"SELECT segment, count(DISTINCT customer_id) AS customers, CAST(sum(monetary) AS DECIMAL(38,11)) AS revenue "
        f"FROM ({_rfm(False)}) GROUP BY segment ORDER BY revenue DESC, segment", "rfm_ranked"),
    "kpi_summary": _statement(_KPI, "daily", "ltv", "roi"),
    "monthly_growth": _statement(_GROWTH, "daily"),
    "revenue_forecast": _statement(
        "SELECT CAST(last_date + INTERVAL (i) DAY AS TIMESTAMP) AS date, forecast_revenue, "
        "'14-day moving average' AS method "
        f"FROM (SELECT max(date) AS last_date, {_ratio('sum(revenue)', 'count(*)')} AS forecast_revenue "
        "      FROM (SELECT date, revenue FROM daily ORDER BY date DESC LIMIT 14)) b, range(1, 15) t(i) "
        "WHERE last_date IS NOT NULL", "daily"),
    "latest_month_change": _statement(
        f"SELECT month, revenue, revenue_mom_change, gross_margin, margin_delta FROM ({_GROWTH}) "
        f"WHERE (SELECT count(*) FROM ({_GROWTH})) >= 2 ORDER BY month DESC LIMIT 1", "daily"),
    "channel_roas_ranking": _statement(_CHANNEL_RANKING, "roi"),
    "revenue_concentration": _statement(
        f"""SELECT n AS customers, k AS top_customers, CAST(top_revenue AS DECIMAL(38,11)) AS top_revenue,
                   CAST(total_revenue AS DECIMAL(38,11)) AS total_revenue, {_ratio('top_revenue', 'total_revenue')} AS share
            FROM (SELECT count(*) AS n, greatest(1, CAST(floor(0.2 * count(*)) AS BIGINT)) AS k,
                         COALESCE(sum(revenue) FILTER (WHERE rk <= greatest(1, CAST(floor(0.2 * n_all) AS BIGINT))), 0) AS top_revenue,
                         COALESCE(sum(revenue), 0) AS total_revenue
                  FROM (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, seq) AS rk, count(*) OVER () AS n_all FROM ltv))""",
        "ltv"),
    "lowest_margin_product": _statement(
        "SELECT product_id, name, category, gross_margin FROM product_mart "
        "ORDER BY gross_margin ASC NULLS LAST, product_id LIMIT 1", "product_mart"),
    "trailing_revenue_average": _statement(
        "SELECT date, revenue, CAST(count(*) OVER w AS INTEGER) AS window_rows, "
        f"{_ratio('sum(revenue) OVER w', 'count(*) OVER w')} AS trailing_mean "
        "FROM daily WINDOW w AS (ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)", "daily"),
    "repeat_purchase_intervals": _statement(
        """SELECT customer_id, order_id, previous_order_id,
                  date_diff('microsecond', previous_date, order_date) / 86400000000.0 AS gap_days
           FROM (SELECT customer_id, order_id, order_date,
                        lag(order_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous_order_id,
                        lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous_date
                 FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
           WHERE previous_order_id IS NOT NULL""", "fact"),
    "discount_impact": _statement(
        f"""SELECT order_month, CAST(sum(quantity * unit_price) AS DECIMAL(38,11)) AS list_revenue,
                   CAST(sum(CAST(quantity * unit_price AS DECIMAL(27,7)) * discount_pct) AS DECIMAL(38,11)) AS discount_amount,
                   CAST(sum(gross_revenue) AS DECIMAL(38,11)) AS gross_revenue,
                   {_ratio('sum(CAST(quantity * unit_price AS DECIMAL(27,7)) * discount_pct)', 'sum(quantity * unit_price)')} AS discount_rate
            FROM fact GROUP BY order_month""", "fact"),
    "top_products_by_month": _statement(
        """SELECT order_month, CAST(rk AS INTEGER) AS rank, product_id, name, revenue, units_sold FROM (
               SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, product_id) AS rk FROM (
                   SELECT order_month, product_id, max(name) AS name, CAST(sum(net_revenue) AS DECIMAL(38,11)) AS revenue,
                          CAST(sum(quantity) AS DECIMAL(38,3)) AS units_sold
                   FROM fact WHERE product_id IS NOT NULL AND order_month <> 'NaT' GROUP BY 1, 2))
           WHERE rk <= 10""", "fact"),
    "weekly_revenue": _statement(
        """SELECT order_week, CAST(sum(net_revenue) AS DECIMAL(38,11)) AS revenue,
                  CAST(COALESCE(sum(gross_profit), 0) AS DECIMAL(38,11)) AS gross_profit,
                  count(*) AS orders, count(DISTINCT customer_id) AS customers
           FROM fact GROUP BY order_week""", "fact"),
    "country_monthly_revenue": _statement(
        """SELECT order_month, shipping_country, CAST(sum(net_revenue) AS DECIMAL(38,11)) AS revenue,
                  count(*) AS orders, count(DISTINCT customer_id) AS customers
           FROM fact GROUP BY 1, 2""", "fact"),
    "category_monthly_revenue": _statement(
        f"""SELECT order_month, category, CAST(sum(quantity) AS DECIMAL(38,3)) AS units_sold,
                   CAST(sum(net_revenue) AS DECIMAL(38,11)) AS revenue,
                   CAST(COALESCE(sum(gross_profit), 0) AS DECIMAL(38,11)) AS gross_profit, count(*) AS orders,
                   {_ratio('COALESCE(sum(gross_profit), 0)', 'sum(net_revenue)')} AS gross_margin
            FROM fact WHERE category IS NOT NULL GROUP BY 1, 2""", "fact"),
    "new_vs_returning_revenue": _statement(
        """SELECT f.order_month,
                  count(DISTINCT f.customer_id) FILTER (WHERE f.order_month = m.first_month) AS new_customers,
                  count(DISTINCT f.customer_id) FILTER (WHERE f.order_month > m.first_month) AS returning_customers,
                  CAST(COALESCE(sum(f.net_revenue) FILTER (WHERE f.order_month = m.first_month), 0) AS DECIMAL(38,11)) AS new_revenue,
                  CAST(COALESCE(sum(f.net_revenue) FILTER (WHERE f.order_month > m.first_month), 0) AS DECIMAL(38,11)) AS returning_revenue
           FROM fact f JOIN (SELECT customer_id, min(order_month) AS first_month FROM fact
                             WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) m
             ON f.customer_id = m.customer_id
           WHERE f.order_date IS NOT NULL GROUP BY 1""", "fact"),
    "channel_ltv_cac": _statement(
        f"""SELECT channel, customers, buyers, total_ltv, {_ratio('total_ltv', 'customers')} AS average_ltv, spend,
                   {_ratio('spend', 'buyers')} AS cac, {_ratio('total_ltv', 'spend')} AS ltv_to_spend
            FROM (SELECT COALESCE(v.channel, s.channel) AS channel, COALESCE(v.customers, 0) AS customers,
                         COALESCE(v.buyers, 0) AS buyers, CAST(COALESCE(v.total_ltv, 0) AS DECIMAL(38,11)) AS total_ltv,
                         CAST(COALESCE(s.spend, 0) AS DECIMAL(38,4)) AS spend
                  FROM (SELECT acquisition_channel AS channel, count(*) AS customers,
                               count(*) FILTER (WHERE orders > 0) AS buyers, sum(ltv) AS total_ltv FROM ltv GROUP BY 1) v
                  FULL OUTER JOIN (SELECT channel, sum(spend) AS spend FROM c_spend GROUP BY 1) s ON v.channel = s.channel)""",
        "ltv", "c_spend"),
    "refund_reason_summary": _statement(
        f"""SELECT reason, count(*) AS refunds, CAST(sum(amount) AS DECIMAL(38,4)) AS amount,
                   count(DISTINCT order_id) AS orders, {_ratio('sum(amount)', '(SELECT sum(amount) FROM counted)')} AS share
            FROM counted GROUP BY reason""".replace(
            "FROM counted GROUP BY reason",
            "FROM (SELECT * FROM c_refunds WHERE order_id IN (SELECT order_id FROM fact)) counted GROUP BY reason").replace(
            "(SELECT sum(amount) FROM counted)",
            "(SELECT sum(amount) FROM c_refunds WHERE order_id IN (SELECT order_id FROM fact))"),
        "c_refunds", "fact"),
    "order_status_summary": _statement(
        f"""SELECT {_month('order_date')} AS month, status, count(*) AS orders,
                   CAST(sum(CAST(quantity * unit_price AS DECIMAL(27,7)) * CAST(1 - discount_pct AS DECIMAL(8,4))) AS DECIMAL(38,11)) AS order_value
            FROM c_orders GROUP BY 1, 2""", "c_orders"),
    "campaign_spend_monthly": _statement(
        f"""SELECT {_month('spend_date')} AS month, channel, campaign, count(*) AS bookings,
                   CAST(sum(spend) AS DECIMAL(38,4)) AS spend FROM c_spend GROUP BY 1, 2, 3""", "c_spend"),
    "payment_reconciliation": _statement(_PAYMENT_RECON, "fact", "c_payments"),
    "payment_method_mix": _statement(
        f"""SELECT {_month('payment_date')} AS month, payment_method, currency, status, count(*) AS payments,
                   CAST(sum(amount) AS DECIMAL(38,4)) AS amount FROM c_payments GROUP BY 1, 2, 3, 4""", "c_payments"),
    "orphan_references": _statement(
        """SELECT 'orders' AS source_table, 'customer_id' AS column_name, customer_id AS value, count(*) AS rows
           FROM c_orders WHERE customer_id IS NOT NULL
             AND customer_id NOT IN (SELECT customer_id FROM c_customers WHERE customer_id IS NOT NULL) GROUP BY 3
           UNION ALL
           SELECT 'orders', 'product_id', product_id, count(*) FROM c_orders WHERE product_id IS NOT NULL
             AND product_id NOT IN (SELECT product_id FROM c_products WHERE product_id IS NOT NULL) GROUP BY 3
           UNION ALL
           SELECT 'payments', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM c_payments WHERE order_id IS NOT NULL
             AND order_id NOT IN (SELECT order_id FROM c_orders) GROUP BY 3
           UNION ALL
           SELECT 'refunds', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM c_refunds WHERE order_id IS NOT NULL
             AND order_id NOT IN (SELECT order_id FROM c_orders) GROUP BY 3""",
        "c_orders", "c_customers", "c_products", "c_payments", "c_refunds"),
    "cohort_revenue": _statement(
        f"""SELECT cohort_month, period_number, revenue,
                   CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY period_number
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,11)) AS cumulative_revenue,
                   cohort_size,
                   {_ratio('sum(revenue) OVER (PARTITION BY cohort_month ORDER BY period_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'cohort_size')} AS revenue_per_member
            FROM (SELECT c.cohort_month,
                         CAST(year(f.order_date) * 12 + month(f.order_date) - c.cohort_index AS INTEGER) AS period_number,
                         CAST(sum(f.net_revenue) AS DECIMAL(38,11)) AS revenue, max(s.cohort_size) AS cohort_size
                  FROM fact f JOIN cohorts c ON f.customer_id = c.customer_id
                  JOIN cohort_sizes s ON c.cohort_month = s.cohort_month
                  WHERE f.order_date IS NOT NULL
                    AND year(f.order_date) * 12 + month(f.order_date) - c.cohort_index >= 0
                  GROUP BY 1, 2)""", "fact", "cohorts", "cohort_sizes"),
    "customer_ltv_by_country": _statement(
        f"""SELECT country, count(*) AS customers, count(*) FILTER (WHERE orders > 0) AS buyers,
                   count(*) FILTER (WHERE orders > 1) AS repeat_buyers, CAST(sum(ltv) AS DECIMAL(38,11)) AS total_ltv,
                   {_ratio('sum(ltv)', 'count(*)')} AS average_ltv,
                   {_ratio('count(*) FILTER (WHERE orders > 1)', 'count(*) FILTER (WHERE orders > 0)')} AS repeat_purchase_rate
            FROM ltv GROUP BY country""", "ltv"),
    "channel_cohort_retention": _statement(
        f"""SELECT c.cohort_month, c.channel, c.period_number, c.active_customers, s.cohort_size,
                   {_ratio('c.active_customers', 's.cohort_size')} AS retention_rate
            FROM (SELECT cc.cohort_month, cc.channel,
                         CAST(year(f.order_date) * 12 + month(f.order_date) - cc.cohort_index AS INTEGER) AS period_number,
                         count(DISTINCT f.customer_id) AS active_customers
                  FROM fact f JOIN channel_cohorts cc ON f.customer_id = cc.customer_id
                  WHERE f.order_date IS NOT NULL
                    AND year(f.order_date) * 12 + month(f.order_date) - cc.cohort_index >= 0
                  GROUP BY 1, 2, 3) c
            JOIN (SELECT cohort_month, channel, count(DISTINCT customer_id) AS cohort_size
                  FROM channel_cohorts GROUP BY 1, 2) s
              ON c.cohort_month = s.cohort_month AND c.channel = s.channel""",
        "fact", "channel_cohorts"),
    "data_quality_report": _statement(_data_quality(), "r_orders", "r_customers", "r_products", "r_payments",
                                      "r_refunds", "c_customers", "c_products"),
    "multi_touch_attribution": _statement(
        f"""SELECT month, channel, campaign, sum(revenue), CAST(sum(touches) AS BIGINT), CAST(sum(cost) AS DECIMAL(38,4)),
                   {_ratio('sum(revenue)', 'sum(cost)')}
            FROM (SELECT order_month AS month, channel, campaign,
                         CAST(net_revenue AS DOUBLE) / count(*) OVER (PARTITION BY order_id) AS revenue, 0 AS touches, 0 AS cost
                  FROM ad_leads
                  UNION ALL
                  SELECT order_month, 'none', NULL, CAST(net_revenue AS DOUBLE), 0, 0
                  FROM fact WHERE order_id NOT IN (SELECT order_id FROM ad_leads)
                  UNION ALL
                  SELECT {_month('touch_time')}, channel, campaign, 0, 1, cost FROM c_touches)
            GROUP BY 1, 2, 3""", "fact", "ad_leads"),
    "products_bought_together": _statement(
        """SELECT p.*, p.baskets / CAST(a.n AS DOUBLE) AS confidence,
                  p.baskets * CAST((SELECT count(DISTINCT order_id) FROM basket_lines) AS DOUBLE) / (a.n * b.n) AS lift
           FROM (SELECT x.product_id, CAST(row_number() OVER (PARTITION BY x.product_id ORDER BY count(*) DESC, y.product_id) AS INTEGER) AS rank,
                        y.product_id AS other_product_id, count(*) AS baskets
                 FROM basket_lines x JOIN basket_lines y ON x.order_id = y.order_id AND x.product_id <> y.product_id
                 GROUP BY x.product_id, y.product_id QUALIFY rank <= 10) p
           JOIN basket_sizes a ON p.product_id = a.product_id JOIN basket_sizes b ON p.other_product_id = b.product_id""",
        "basket_lines", "basket_sizes"),
    "second_purchase_curve": _statement(
        """SELECT days, at_risk, second_orders, second_orders / CAST(at_risk AS DOUBLE),
                  (SELECT 1 - product(1 - e.second_orders / CAST(e.at_risk AS DOUBLE)) FROM gap_days e WHERE e.days <= d.days)
           FROM gap_days d WHERE second_orders > 0""", "gap_days"),
    "refund_development": _statement(
        f"""SELECT order_month, months_after, CAST(refunds AS BIGINT), refund_amount, so_far,
                   CAST(gross - so_far AS DECIMAL(38,11)), {_ratio('so_far', 'gross')}
            FROM (SELECT c.*, g.gross, CAST(sum(refund_amount) OVER (PARTITION BY c.order_month ORDER BY months_after) AS DECIMAL(38,4)) AS so_far
                  FROM (SELECT order_month, months_after, sum(n) AS refunds, CAST(sum(amount) AS DECIMAL(38,4)) AS refund_amount
                        FROM refund_ages GROUP BY 1, 2) c
                  JOIN (SELECT order_month, sum(gross_revenue) AS gross FROM fact GROUP BY 1) g USING (order_month))""",
        "fact", "refund_ages"),
    "forecast_backtest": _statement(
        f"""SELECT CAST(h AS INTEGER), count(*), avg(f - a), avg(abs(f - a)), {_ratio('sum(abs(f - a))', 'sum(abs(a))')}
            FROM (SELECT h, b.forecast AS f, CAST(d.revenue AS DOUBLE) AS a
                  FROM (SELECT date, avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY date ROWS 13 PRECEDING) AS forecast FROM daily) b
                  CROSS JOIN range(1, 15) r(h) JOIN daily d ON d.date = b.date + CAST(h AS INTEGER))
            GROUP BY h""", "daily"),
    "channel_payback": _statement(
        """SELECT k.cohort_month, k.channel, k.new_customers, CAST(COALESCE(s.spend, 0) AS DECIMAL(38,4)),
                  CAST(COALESCE((SELECT sum(p.profit) FROM cohort_profit p
                                 WHERE p.cohort_month = k.cohort_month AND p.channel = k.channel), 0) AS DECIMAL(38,11)),
                  (SELECT min(q.period) FROM cohort_profit q
                   WHERE q.cohort_month = k.cohort_month AND q.channel = k.channel AND s.spend > 0
                     AND s.spend <= (SELECT sum(e.profit) FROM cohort_profit e
                                     WHERE e.cohort_month = q.cohort_month AND e.channel = q.channel AND e.period <= q.period))
           FROM (SELECT cohort_month, channel, count(DISTINCT customer_id) AS new_customers FROM channel_cohorts GROUP BY 1, 2) k
           LEFT JOIN roi_spend s ON s.month = k.cohort_month AND s.channel = k.channel""",
        "channel_cohorts", "cohort_profit", "roi_spend"),
    "quarantine_rejected_orders": _statement(
        f"""SELECT order_id, copy_number,
                   CASE WHEN copy_number > 1 THEN 'duplicate' WHEN NOT q > 0 THEN 'bad_quantity'
                        WHEN NOT p > 0 THEN 'bad_price' END AS reason
            FROM (SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY seq) AS INTEGER) AS copy_number,
                         {_num(_tok('quantity'), 12, 3)} AS q, {_num(_tok('unit_price'), 14, 4)} AS p
                  FROM r_orders)
            WHERE copy_number > 1 OR NOT q > 0 OR NOT p > 0""", "r_orders"),
    "sql_stg_orders": f"""
        SELECT * FROM (
            SELECT order_id, customer_id, product_id,
                   CAST({_ts('order_date')} AS DATE) AS order_date,
                   {_num_or_null('quantity', 12, 3)} AS quantity, {_num_or_null('unit_price', 14, 4)} AS unit_price,
                   {_num_or_null('discount_pct', 7, 4)} AS discount_pct, lower(status) AS status
            FROM shop_orders) WHERE quantity > 0 AND unit_price > 0""",
    "sql_stg_customers": f"""
        SELECT customer_id, CAST({_ts('signup_date')} AS DATE) AS signup_date,
               lower(acquisition_channel) AS acquisition_channel, upper(country) AS country
        FROM shop_customers""",
    "sql_daily_revenue": f"""
        SELECT order_date AS date,
               CAST(sum(CAST(quantity * unit_price AS DECIMAL(27,7)) * CAST(1 - discount_pct AS DECIMAL(8,4))) AS DECIMAL(38,11)) AS revenue,
               count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
        FROM (SELECT * FROM (
                  SELECT order_id, customer_id, CAST({_ts('order_date')} AS DATE) AS order_date,
                         {_num_or_null('quantity', 12, 3)} AS quantity,
                         {_num_or_null('unit_price', 14, 4)} AS unit_price,
                         {_num_or_null('discount_pct', 7, 4)} AS discount_pct, lower(status) AS status
                  FROM shop_orders) WHERE quantity > 0 AND unit_price > 0)
        WHERE status <> 'cancelled' GROUP BY order_date""",
    "sql_customer_ltv": _statement(
        """SELECT customer_id, CAST(sum(net_revenue) AS DECIMAL(38,11)) AS ltv, count(DISTINCT order_id) AS orders,
                  min(order_date) AS first_order_date, max(order_date) AS last_order_date
           FROM fact GROUP BY customer_id""", "fact"),
    "sql_cohort_retention": _statement(
        "SELECT cohort_month, period_number, active_customers, retention_rate FROM cohort_mart", "cohort_mart"),
    "sql_marketing_roi": _statement("SELECT month, channel, revenue, spend, roas, cac FROM roi", "roi"),
    "sql_rfm_segments": _statement(
        f"SELECT customer_id, recency_days, frequency, monetary, rfm_score, segment FROM ({_rfm(False)})", "rfm_ranked"),
}

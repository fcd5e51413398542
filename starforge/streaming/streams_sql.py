"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from __future__ import annotations

from starforge.plans.warehouse_sql import CURRENT_RENTAL, with_warehouse, ymd

STREAM_HOURLY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment)
SELECT date_trunc('hour', payment_date) AS window_start, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM p GROUP BY 1"""

STREAM_PAYMENT_FACT_APPEND_SQL = with_warehouse(f"""
SELECT p.payment_id, coalesce(c.customer_key, 1) AS customer_key,
       coalesce(s.staff_key, 1) AS staff_key, {ymd('p.payment_date')} AS payment_date_key,
       p.amount
FROM pay p LEFT JOIN dim_customer c ON p.customer_id = c.customer_id
LEFT JOIN dim_staff s ON p.staff_id = s.staff_id""")

STREAM_OPEN_RENTALS_BY_STORE_SQL = f"""WITH {CURRENT_RENTAL}
SELECT i.store_id, CAST(count(*) AS BIGINT) AS open_rentals
FROM rental_cur r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE r.return_date IS NULL GROUP BY i.store_id"""

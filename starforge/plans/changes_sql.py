"""Reference SQL (DuckDB dialect) for the incremental jobs' final tables."""

from __future__ import annotations

from starforge.plans.warehouse_sql import CURRENT_RENTAL, GEOGRAPHY

CUSTOMER_HISTORY_SCD2_SQL = f"""WITH {GEOGRAPHY},
v AS (SELECT DISTINCT ON (customer_id, last_update) * FROM renter),
i AS (SELECT *, lead(last_update) OVER (PARTITION BY customer_id ORDER BY last_update) AS nxt
      FROM v)
SELECT CAST(row_number() OVER (ORDER BY i.customer_id, i.last_update) AS BIGINT) AS version_key,
       i.customer_id, i.first_name, i.last_name, coalesce(i.email, '') AS email,
       CASE WHEN i.active = 1 THEN 'Active' ELSE 'Inactive' END AS active_status,
       g.address, coalesce(g.district, '') AS district, g.city, g.country,
       i.last_update AS valid_from, i.nxt AS valid_to, i.nxt IS NULL AS is_current
FROM i LEFT JOIN geo g ON i.address_id = g.address_id"""

RENTAL_UPSERT_BY_BATCH_SQL = f"""WITH {CURRENT_RENTAL}
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM rental_cur"""

PAYMENT_DEDUP_APPEND_SQL = """SELECT DISTINCT ON (payment_id) payment_id, customer_id, staff_id,
       rental_id, amount, payment_date, last_update FROM payment"""

RENTAL_CUSTOMER_AS_RENTED_SQL = f"""WITH {CURRENT_RENTAL},
h AS ({CUSTOMER_HISTORY_SCD2_SQL}),
first AS (SELECT customer_id, min(valid_from) AS since FROM h GROUP BY 1)
SELECT r.rental_id, r.customer_id, h.version_key, h.city, h.country
FROM rental_cur r LEFT JOIN first ON r.customer_id = first.customer_id
LEFT JOIN h ON h.customer_id = r.customer_id
    AND h.valid_from <= greatest(r.rental_date, first.since)
    AND (h.valid_to IS NULL OR h.valid_to > greatest(r.rental_date, first.since))"""

MONTHLY_REVENUE_CLOSE_SQL = """WITH p AS (SELECT DISTINCT * FROM payment),
b AS (SELECT staff_id, amount, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
             CAST(date_trunc('month', greatest(payment_date, last_update)) AS DATE) AS booked_month FROM p)
SELECT s.store_id, booked_month, payment_month, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue,
       count(*) AS payments
FROM b LEFT JOIN staff s ON b.staff_id = s.staff_id GROUP BY 1, 2, 3"""

"""Reference SQL (DuckDB dialect) for the reports in ``starforge.plans.reports``.

Plain single-node SQL over the extracts, written for clarity rather than scale;
tests run it next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

from starforge.plans.warehouse_sql import (_WS, CURRENT_RENTAL, CURRENT_RENTER,
                                           DISTINCT_PAYMENT, GEOGRAPHY, days_between)

BASE = f"WITH {CURRENT_RENTAL},\n{CURRENT_RENTER},\n{DISTINCT_PAYMENT},\n{GEOGRAPHY}"


def q(body: str) -> str:
    return f"{BASE}\n{body}"


CUSTOMER_LIFETIME_VALUE_SQL = q("""
, ids AS (SELECT DISTINCT customer_id FROM renter),
r AS (SELECT customer_id, count(*) AS n, min(rental_date) AS f, max(rental_date) AS l
      FROM rental_cur GROUP BY customer_id),
p AS (SELECT customer_id, count(*) AS n, sum(amount) AS s FROM pay GROUP BY customer_id)
SELECT ids.customer_id, CAST(coalesce(r.n, 0) AS BIGINT) AS rentals,
       CAST(coalesce(p.n, 0) AS BIGINT) AS payments,
       CAST(coalesce(p.s, 0) AS DECIMAL(18,2)) AS total_paid, r.f AS first_rental,
       r.l AS last_rental
FROM ids LEFT JOIN r ON ids.customer_id = r.customer_id
LEFT JOIN p ON ids.customer_id = p.customer_id""")

TOP_FILMS_PER_CATEGORY_SQL = q("""
, counts AS (SELECT i.film_id, count(*) AS rentals FROM rental_cur r
             JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY i.film_id),
rows AS (SELECT DISTINCT coalesce(c.name, 'Unknown') AS category_name, k.film_id, k.rentals
         FROM counts k LEFT JOIN film_category fc ON k.film_id = fc.film_id
         LEFT JOIN category c ON fc.category_id = c.category_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_name
                                         ORDER BY rentals DESC, film_id) AS rk FROM rows)
SELECT category_name, CAST(rk AS INTEGER) AS rank, film_id, CAST(rentals AS BIGINT) AS rentals
FROM ranked WHERE rk <= 10""")

TOP_CUSTOMERS_PER_COUNTRY_SQL = q("""
, paid AS (SELECT customer_id, sum(amount) AS total FROM pay GROUP BY customer_id),
rows AS (SELECT g.country, p.customer_id, p.total FROM paid p
         JOIN renter_cur r ON p.customer_id = r.customer_id
         LEFT JOIN geo g ON r.address_id = g.address_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY total DESC, customer_id)
           AS rk FROM rows)
SELECT country, CAST(rk AS INTEGER) AS rank, customer_id,
       CAST(total AS DECIMAL(18,2)) AS total_paid FROM ranked WHERE rk <= 5""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = q("""
SELECT CAST(year(rental_date) AS INTEGER) AS year, CAST(month(rental_date) AS INTEGER) AS month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT rental_id) AS BIGINT) AS rentals
FROM rental_cur GROUP BY 1, 2""")

COHORT_RETENTION_SQL = q("""
, m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month
        FROM rental_cur),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
a AS (SELECT c.cohort_month,
             CAST((year(m.month) * 12 + month(m.month))
                  - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
               AS months_since,
             count(*) AS customers
      FROM m JOIN c ON m.customer_id = c.customer_id GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, CAST(a.customers AS BIGINT) AS customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.customers AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month""")

CUSTOMER_RENTAL_GAPS_SQL = q(f"""
, o AS (SELECT customer_id, rental_id, rental_date,
               lag(rental_id) OVER w AS prev_id, lag(rental_date) OVER w AS prev_date
        FROM rental_cur WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id))
SELECT customer_id, rental_id, prev_id AS previous_rental_id,
       {days_between('prev_date', 'rental_date')} AS gap_days
FROM o WHERE prev_id IS NOT NULL""")

CUSTOMER_CHURN_FLAGS_SQL = q(f"""
, ids AS (SELECT DISTINCT customer_id FROM renter),
l AS (SELECT customer_id, max(rental_date) AS last_rental FROM rental_cur GROUP BY customer_id)
SELECT ids.customer_id, l.last_rental,
       {days_between('l.last_rental', "TIMESTAMP '2026-12-20 00:00:00'")} AS days_since,
       (l.last_rental IS NULL OR
        {days_between('l.last_rental', "TIMESTAMP '2026-12-20 00:00:00'")} > 90) AS churned
FROM ids LEFT JOIN l ON ids.customer_id = l.customer_id""")

CUSTOMER_RFM_SCORES_SQL = q(f"""
, b AS (SELECT customer_id,
               {days_between('max(payment_date)', "TIMESTAMP '2026-12-31 00:00:00'")}
                 AS recency_days,
               CAST(count(*) AS BIGINT) AS frequency,
               CAST(sum(amount) AS DECIMAL(18,2)) AS monetary
        FROM pay GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM b""")

CUSTOMER_FIRST_LAST_RENTAL_SQL = q("""
, r AS (SELECT r.customer_id, r.rental_id, r.rental_date, i.film_id FROM rental_cur r
        JOIN inventory i ON r.inventory_id = i.inventory_id),
f AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id) AS a,
             row_number() OVER (PARTITION BY customer_id ORDER BY rental_date DESC,
                                rental_id DESC) AS z FROM r)
SELECT x.customer_id, x.rental_id AS first_rental_id, x.film_id AS first_film_id,
       y.rental_id AS last_rental_id, y.film_id AS last_film_id
FROM f x JOIN f y ON x.customer_id = y.customer_id AND x.a = 1 AND y.z = 1""")

RENTAL_CURRENT_STATE_SQL = """
WITH v AS (SELECT rental_id, count(DISTINCT last_update) AS versions FROM rental GROUP BY 1),
c AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY rental_id
                                     ORDER BY last_update DESC) AS rn_ FROM rental) WHERE rn_ = 1)
SELECT c.rental_id, c.rental_date, c.inventory_id, c.customer_id, c.return_date, c.staff_id,
       c.last_update, c.return_date IS NULL AS is_open, CAST(v.versions AS INTEGER) AS versions
FROM c JOIN v ON c.rental_id = v.rental_id"""

RENTER_CURRENT_STATE_SQL = q("""
SELECT customer_id, store_id, first_name, last_name, email, address_id, active, create_date,
       last_update FROM renter_cur""")

LATE_VERSION_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM rental), p AS (SELECT DISTINCT * FROM payment),
d AS (SELECT 'rental' AS source_table,
             {days_between('coalesce(return_date, rental_date)', 'last_update')} AS d FROM r
      UNION ALL
      SELECT 'payment', {days_between('payment_date', 'last_update')} FROM p)
SELECT source_table,
       CASE WHEN d < 0 THEN 'negative' WHEN d = 0 THEN '0' WHEN d < 10 THEN '1-9'
            WHEN d < 100 THEN '10-99' ELSE '100+' END AS lag_bucket,
       CAST(count(*) AS BIGINT) AS rows
FROM d GROUP BY 1, 2"""

SOURCE_QUALITY_QUARANTINE_SQL = q("""
, p AS (SELECT DISTINCT * FROM payment),
ids AS (SELECT DISTINCT customer_id FROM renter),
rids AS (SELECT DISTINCT rental_id FROM rental),
bad AS (
  SELECT 'rental' AS source_table, rental_id AS row_id, 'unknown_inventory' AS reason
  FROM rental_cur WHERE inventory_id NOT IN (SELECT inventory_id FROM inventory)
  UNION SELECT 'rental', rental_id, 'unknown_customer' FROM rental_cur
  WHERE customer_id NOT IN (SELECT customer_id FROM ids)
  UNION SELECT 'rental', rental_id, 'unknown_staff' FROM rental_cur
  WHERE staff_id NOT IN (SELECT staff_id FROM staff)
  UNION SELECT 'rental', rental_id, 'return_before_rental' FROM rental_cur
  WHERE return_date < rental_date
  UNION SELECT 'payment', payment_id, 'unknown_customer' FROM p
  WHERE customer_id NOT IN (SELECT customer_id FROM ids)
  UNION SELECT 'payment', payment_id, 'unknown_staff' FROM p
  WHERE staff_id NOT IN (SELECT staff_id FROM staff)
  UNION SELECT 'payment', payment_id, 'unknown_rental' FROM p
  WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rids)
  UNION SELECT 'payment', payment_id, 'non_positive_amount' FROM p WHERE amount <= 0)
SELECT * FROM bad""")

STAFF_MONTHLY_PAYMENTS_SQL = q("""
SELECT staff_id, CAST(year(payment_date) AS INTEGER) AS year,
       CAST(month(payment_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS refunds
FROM pay GROUP BY 1, 2, 3""")

INVENTORY_UTILIZATION_SQL = q(f"""
, r AS (SELECT inventory_id, count(*) AS n,
               sum(CASE WHEN {days_between('rental_date', 'return_date')} >= 0
                        THEN {days_between('rental_date', 'return_date')} END) AS d,
               count(*) FILTER (WHERE return_date IS NULL) AS o
        FROM rental_cur GROUP BY 1)
SELECT i.inventory_id, i.film_id, i.store_id, CAST(coalesce(r.n, 0) AS BIGINT) AS rentals,
       CAST(coalesce(r.d, 0) AS BIGINT) AS days_out, CAST(coalesce(r.o, 0) AS BIGINT) AS open_now
FROM inventory i LEFT JOIN r ON i.inventory_id = r.inventory_id""")

NEVER_RENTED_SQL = """
SELECT 'copy' AS kind, inventory_id AS id FROM inventory
WHERE inventory_id NOT IN (SELECT inventory_id FROM rental WHERE inventory_id IS NOT NULL)
UNION ALL
SELECT 'film', film_id FROM film WHERE film_id NOT IN (
  SELECT i.film_id FROM inventory i JOIN rental r ON r.inventory_id = i.inventory_id
  WHERE i.film_id IS NOT NULL)"""

_PAYMENT_STORE = """
, rs AS (SELECT r.rental_id, i.store_id FROM rental_cur r
         JOIN inventory i ON r.inventory_id = i.inventory_id),
ps AS (SELECT p.*, rs.store_id FROM pay p LEFT JOIN rs ON p.rental_id = rs.rental_id)"""

STORE_DAILY_REVENUE_RUNNING_SQL = q(_PAYMENT_STORE + """,
d AS (SELECT store_id, CAST(payment_date AS DATE) AS day, sum(amount) AS revenue FROM ps
      WHERE store_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, day, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id, year(day) ORDER BY day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(18,2)) AS running_revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY day
                               RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(18,2)) AS moving_7d
FROM d""")

YEAR_OVER_YEAR_STORE_REVENUE_SQL = q(_PAYMENT_STORE + """,
y AS (SELECT store_id, CAST(year(payment_date) AS INTEGER) AS year, sum(amount) AS revenue
      FROM ps WHERE store_id IS NOT NULL GROUP BY 1, 2)
SELECT a.store_id, a.year, CAST(a.revenue AS DECIMAL(18,2)) AS revenue,
       CAST(b.revenue AS DECIMAL(18,2)) AS previous_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON a.store_id = b.store_id AND b.year = a.year - 1""")

RENTAL_HOUR_WEEKDAY_MATRIX_SQL = q("""
SELECT dayname(rental_date) AS day_of_week, CAST(hour(rental_date) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS rentals FROM rental_cur GROUP BY 1, 2""")

UNPAID_RENTALS_SQL = q("""
SELECT rental_id, customer_id, return_date FROM rental_cur
WHERE return_date IS NOT NULL
  AND rental_id NOT IN (SELECT rental_id FROM payment WHERE rental_id IS NOT NULL)""")

PAYMENT_RENTAL_RECONCILIATION_SQL = q("""
, paid AS (SELECT rental_id, sum(amount) AS s FROM pay GROUP BY 1),
r AS (SELECT r.rental_id, f.rental_rate, p.s FROM rental_cur r
      JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
      LEFT JOIN paid p ON r.rental_id = p.rental_id)
SELECT rental_id, rental_rate, CAST(coalesce(s, 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(s, 0) - rental_rate AS DECIMAL(18,2)) AS difference,
       CASE WHEN s IS NULL THEN 'unpaid' WHEN coalesce(s, 0) - rental_rate < 0 THEN 'under'
            WHEN coalesce(s, 0) - rental_rate = 0 THEN 'exact' ELSE 'over' END AS status
FROM r""")

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT 'rental' AS source_table, CAST((SELECT count(*) FROM rental) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM rental)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM rental) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental))
            AS BIGINT) AS repeated_rows,
       CAST((SELECT count(DISTINCT rental_id) FROM rental) AS BIGINT) AS distinct_ids
UNION ALL
SELECT 'payment', (SELECT count(*) FROM payment),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payment)),
       (SELECT count(*) FROM payment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment)),
       (SELECT count(DISTINCT payment_id) FROM payment)
UNION ALL
SELECT 'renter', (SELECT count(*) FROM renter),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM renter)),
       (SELECT count(*) FROM renter) - (SELECT count(*) FROM (SELECT DISTINCT * FROM renter)),
       (SELECT count(DISTINCT customer_id) FROM renter)"""

STAFF_CROSS_STORE_ACTIVITY_SQL = q("""
, j AS (SELECT r.staff_id, i.store_id AS copy_store, s.store_id AS staff_store
        FROM rental_cur r JOIN inventory i ON r.inventory_id = i.inventory_id
        JOIN staff s ON r.staff_id = s.staff_id)
SELECT staff_id, CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(*) FILTER (WHERE copy_store IS DISTINCT FROM staff_store) AS BIGINT)
         AS cross_store,
       CAST(count(*) FILTER (WHERE copy_store IS DISTINCT FROM staff_store) AS DOUBLE)
         / count(*) AS share
FROM j GROUP BY staff_id""")

REVENUE_BY_STORE_SQL = q(_PAYMENT_STORE + """
SELECT store_id, CAST(year(payment_date) AS INTEGER) AS year,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, CAST(count(*) AS BIGINT) AS payments
FROM ps GROUP BY 1, 2""")

LATE_RETURN_RATE_BY_STORE_SQL = q(f"""
, r AS (SELECT i.store_id, CAST(year(r.rental_date) AS INTEGER) AS year,
               CASE WHEN {days_between('r.rental_date', 'r.return_date')} > f.rental_duration
                    THEN 1 ELSE 0 END AS late
        FROM rental_cur r JOIN inventory i ON r.inventory_id = i.inventory_id
        LEFT JOIN film f ON i.film_id = f.film_id WHERE r.return_date IS NOT NULL)
SELECT store_id, year, CAST(count(*) AS BIGINT) AS returned, CAST(sum(late) AS BIGINT) AS late,
       CAST(sum(late) AS DOUBLE) / count(*) AS late_rate
FROM r GROUP BY 1, 2""")

FALLBACK_KEY_AUDIT_SQL = q("""
, ids AS (SELECT DISTINCT customer_id FROM renter),
r AS (SELECT r.*, i.store_id AS inv_store, i.inventory_id AS inv FROM rental_cur r
      LEFT JOIN inventory i ON r.inventory_id = i.inventory_id)
SELECT 'fact_rental' AS fact_table, 'customer' AS dimension,
       CAST(count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM ids)) AS BIGINT)
         AS fallback_rows FROM r
UNION ALL SELECT 'fact_rental', 'film', count(*) FILTER (WHERE inv IS NULL) FROM r
UNION ALL SELECT 'fact_rental', 'store', count(*) FILTER (
  WHERE inv_store IS NULL OR inv_store NOT IN (SELECT store_id FROM store)) FROM r
UNION ALL SELECT 'fact_rental', 'staff', count(*) FILTER (
  WHERE staff_id NOT IN (SELECT staff_id FROM staff)) FROM r
UNION ALL SELECT 'fact_payment', 'customer', count(*) FILTER (
  WHERE customer_id NOT IN (SELECT customer_id FROM ids)) FROM pay
UNION ALL SELECT 'fact_payment', 'staff', count(*) FILTER (
  WHERE staff_id NOT IN (SELECT staff_id FROM staff)) FROM pay""")

OPEN_RENTALS_AS_OF_SQL = q(f"""
SELECT rental_id, customer_id, inventory_id, rental_date,
       {days_between('rental_date', "TIMESTAMP '2026-06-30 00:00:00'")} AS days_out
FROM rental_cur
WHERE rental_date <= TIMESTAMP '2026-06-30 00:00:00'
  AND (return_date IS NULL OR return_date > TIMESTAMP '2026-06-30 00:00:00')
  AND NOT coalesce(return_date < rental_date, false)""")

OVERDUE_RENTALS_AS_OF_SQL = q(f"""
, r AS (SELECT r.rental_id, r.customer_id, i.film_id, f.rental_duration,
               {days_between('r.rental_date', "TIMESTAMP '2026-12-31 00:00:00'")} AS days_out
        FROM rental_cur r JOIN inventory i ON r.inventory_id = i.inventory_id
        JOIN film f ON i.film_id = f.film_id
        WHERE r.return_date IS NULL AND r.rental_date <= TIMESTAMP '2026-12-31 00:00:00')
SELECT rental_id, customer_id, film_id, days_out,
       CAST(days_out - rental_duration AS INTEGER) AS days_overdue
FROM r WHERE days_out > rental_duration""")


def _orphan(name: str, table: str, col: str, ref: str, ref_col: str) -> str:
    return (f"SELECT '{name}' AS relation, "
            f"CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {ref_col} FROM {ref} WHERE {ref_col} IS NOT NULL)) AS BIGINT) AS orphan_rows, "
            f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows FROM {table}")


ORPHAN_REFERENCE_REPORT_SQL = q(", p AS (SELECT DISTINCT * FROM payment)\n" + "\nUNION ALL\n".join([
    _orphan("rental.inventory_id", "rental_cur", "inventory_id", "inventory", "inventory_id"),
    _orphan("rental.customer_id", "rental_cur", "customer_id", "renter", "customer_id"),
    _orphan("rental.staff_id", "rental_cur", "staff_id", "staff", "staff_id"),
    _orphan("payment.customer_id", "p", "customer_id", "renter", "customer_id"),
    _orphan("payment.staff_id", "p", "staff_id", "staff", "staff_id"),
    _orphan("payment.rental_id", "p", "rental_id", "rental", "rental_id"),
    _orphan("store.manager_staff_id", "store", "manager_staff_id", "staff", "staff_id"),
    _orphan("film_category.category_id", "film_category", "category_id", "category",
            "category_id"),
    _orphan("renter.address_id", "renter_cur", "address_id", "address", "address_id"),
    _orphan("address.city_id", "address", "city_id", "city", "city_id")]))

REVENUE_ROLLUP_SQL = q(_PAYMENT_STORE + """,
x AS (SELECT g.country, ps.store_id, CAST(year(ps.payment_date) AS INTEGER) AS year,
             CAST(quarter(ps.payment_date) AS INTEGER) AS quarter, ps.amount
      FROM ps LEFT JOIN store s ON ps.store_id = s.store_id LEFT JOIN geo g ON s.address_id = g.address_id
      WHERE ps.store_id IS NOT NULL)
SELECT country, store_id, year, quarter, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS payments
FROM x GROUP BY ROLLUP (country, store_id, year, quarter)""")

POSSIBLE_DUPLICATE_CUSTOMERS_SQL = q(f"""
, n AS (SELECT customer_id, address_id,
               lower(trim(nfc_normalize(first_name), {_WS})) AS fn,
               lower(trim(nfc_normalize(last_name), {_WS})) AS ln,
               lower(trim(nfc_normalize(email), {_WS})) AS em
        FROM renter_cur),
m AS (SELECT a.customer_id AS x, b.customer_id AS y, 'email' AS reason
      FROM n a JOIN n b ON a.em = b.em AND a.customer_id < b.customer_id WHERE a.em <> ''
      UNION ALL
      SELECT a.customer_id, b.customer_id, 'name_address'
      FROM n a JOIN n b ON a.fn = b.fn AND a.ln = b.ln AND a.address_id = b.address_id
                        AND a.customer_id < b.customer_id)
SELECT x AS customer_id_a, y AS customer_id_b, min(reason) AS reason FROM m GROUP BY 1, 2""")

# Report names with a reference query above.
REPORTS = (
    "customer_lifetime_value", "top_films_per_category", "top_customers_per_country",
    "monthly_active_customers", "cohort_retention", "customer_rental_gaps",
    "customer_churn_flags", "customer_rfm_scores", "customer_first_last_rental",
    "rental_current_state", "renter_current_state", "late_version_report",
    "source_quality_quarantine", "staff_monthly_payments", "inventory_utilization",
    "never_rented", "store_daily_revenue_running", "year_over_year_store_revenue",
    "rental_hour_weekday_matrix", "unpaid_rentals", "payment_rental_reconciliation",
    "duplicate_delivery_report", "staff_cross_store_activity", "revenue_by_store",
    "late_return_rate_by_store", "fallback_key_audit", "open_rentals_as_of",
    "overdue_rentals_as_of", "orphan_reference_report", "revenue_rollup",
    "possible_duplicate_customers",
)

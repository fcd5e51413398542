"""Reference SQL (DuckDB dialect) for the warehouse tables and star reports.

Each constant is one self-contained query over the raw extracts, registered as
views under their own names; tests compare the Spark builders with it. The
shared CTEs spell out the warehouse rules once in plain SQL: current versions,
defaults, fan-out through the film bridge, fallback key 1, and numbering by
business id.
"""

from __future__ import annotations

from starforge.functions.columns import UNICODE_WHITESPACE

# chr(...) || chr(...) for the white space trimmed from language names.
_WS = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)

CURRENT_RENTER = """renter_cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) AS rn_
    FROM renter) WHERE rn_ = 1)"""

CURRENT_RENTAL = """rental_cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn_
    FROM rental) WHERE rn_ = 1)"""

DISTINCT_PAYMENT = """pay AS (SELECT DISTINCT ON (payment_id) * FROM payment)"""

GEOGRAPHY = """geo AS (
  SELECT a.address_id, a.address, a.district, a.city_id, ci.city, ci.country_id, co.country
  FROM address a LEFT JOIN city ci ON a.city_id = ci.city_id
  LEFT JOIN country co ON ci.country_id = co.country_id)"""

DIM_DATE_CTE = """dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         CAST(d AS DATE) AS full_date, dayname(d) AS day_of_week,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month_number,
         monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) AS INTEGER) AS year
  FROM (SELECT CAST(generate_series AS DATE) AS d
        FROM generate_series(TIMESTAMP '2005-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY)))"""

DIM_CUSTOMER_CTE = """dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY r.customer_id) AS BIGINT) AS customer_key,
         r.customer_id, r.first_name, r.last_name, coalesce(r.email, '') AS email,
         CASE WHEN r.active = 1 THEN 'Active' ELSE 'Inactive' END AS active_status,
         g.address, coalesce(g.district, '') AS district, g.city, g.country
  FROM renter_cur r LEFT JOIN geo g ON r.address_id = g.address_id)"""

FILM_COLUMNS = f"""f.film_id, f.title, coalesce(f.description, '') AS description,
         CAST(coalesce(f.release_year, 0) AS INTEGER) AS release_year,
         trim(f.language_name, {_WS}) AS language,
         f.rental_duration, f.rental_rate, CAST(coalesce(f.length, 0) AS INTEGER) AS length,
         f.replacement_cost, coalesce(f.rating, 'G') AS rating,
         coalesce(c.name, 'Unknown') AS category_name"""

DIM_FILM_CTE = f"""dim_film AS (
  SELECT CAST(row_number() OVER (ORDER BY f.film_id, fc.category_id NULLS FIRST) AS BIGINT)
           AS film_key,
         {FILM_COLUMNS}
  FROM film f LEFT JOIN film_category fc ON f.film_id = fc.film_id
  LEFT JOIN category c ON fc.category_id = c.category_id)"""

DIM_STORE_CTE = """dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY s.store_id) AS BIGINT) AS store_key, s.store_id,
         coalesce(m.first_name || ' ' || m.last_name, 'Unknown') AS manager_name,
         g.address, coalesce(g.district, '') AS district, g.city, g.country
  FROM store s LEFT JOIN staff m ON s.manager_staff_id = m.staff_id
  LEFT JOIN geo g ON s.address_id = g.address_id)"""

DIM_STAFF_CTE = """dim_staff AS (
  SELECT CAST(row_number() OVER (ORDER BY staff_id) AS BIGINT) AS staff_key, staff_id,
         first_name, last_name, coalesce(email, '') AS email, store_id,
         CASE WHEN active = 1 THEN 'Active' ELSE 'Inactive' END AS active_status
  FROM staff)"""


def days_between(start: str, end: str) -> str:
    """Whole 24-hour periods, floored, in DuckDB SQL."""
    return (f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS INTEGER)")


def ymd(c: str) -> str:
    return f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER)"


FACT_RENTAL_CTE = f"""fr_rows AS (
  SELECT r.rental_id, coalesce(dc.customer_key, 1) AS customer_key,
         coalesce(df.film_key, 1) AS film_key, coalesce(ds.store_key, 1) AS store_key,
         coalesce(st.staff_key, 1) AS staff_key,
         {ymd('r.rental_date')} AS rental_date_key,
         {ymd('r.return_date')} AS return_date_key,
         {days_between('r.rental_date', 'r.return_date')} AS rental_duration_days,
         CASE WHEN coalesce({days_between('r.rental_date', 'r.return_date')}, 0)
                   > df.rental_duration THEN 1 ELSE 0 END AS is_late_return
  FROM rental_cur r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN dim_film df ON i.film_id = df.film_id
  LEFT JOIN dim_customer dc ON r.customer_id = dc.customer_id
  LEFT JOIN dim_store ds ON i.store_id = ds.store_id
  LEFT JOIN dim_staff st ON r.staff_id = st.staff_id),
fact_rental AS (
  SELECT CAST(row_number() OVER (ORDER BY rental_id, film_key) AS BIGINT) AS rental_key, *
  FROM fr_rows)"""

FACT_PAYMENT_CTE = f"""fp_rows AS (
  SELECT p.payment_id, coalesce(dc.customer_key, 1) AS customer_key,
         coalesce(st.staff_key, 1) AS staff_key, fr.rental_key,
         {ymd('p.payment_date')} AS payment_date_key, p.amount
  FROM pay p LEFT JOIN fact_rental fr ON p.rental_id = fr.rental_id
  LEFT JOIN dim_customer dc ON p.customer_id = dc.customer_id
  LEFT JOIN dim_staff st ON p.staff_id = st.staff_id),
fact_payment AS (
  SELECT CAST(row_number() OVER (ORDER BY payment_id, rental_key NULLS FIRST) AS BIGINT)
           AS payment_key, *
  FROM fp_rows)"""

# Every CTE, in dependency order; DuckDB ignores the ones a query does not use.
WAREHOUSE_CTES = ",\n".join([CURRENT_RENTER, CURRENT_RENTAL, DISTINCT_PAYMENT, GEOGRAPHY,
                             DIM_DATE_CTE, DIM_CUSTOMER_CTE, DIM_FILM_CTE, DIM_STORE_CTE,
                             DIM_STAFF_CTE, FACT_RENTAL_CTE, FACT_PAYMENT_CTE])


def with_warehouse(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{select}"


DIM_DATE_SQL = with_warehouse("SELECT * FROM dim_date")
DIM_CUSTOMER_SQL = with_warehouse("SELECT * FROM dim_customer")
DIM_FILM_SQL = with_warehouse("SELECT * FROM dim_film")
DIM_STORE_SQL = with_warehouse("SELECT * FROM dim_store")
DIM_STAFF_SQL = with_warehouse("SELECT * FROM dim_staff")
FACT_RENTAL_SQL = with_warehouse(
    "SELECT rental_key, rental_id, customer_key, film_key, store_key, staff_key, "
    "rental_date_key, return_date_key, rental_duration_days, is_late_return FROM fact_rental")
FACT_PAYMENT_SQL = with_warehouse(
    "SELECT payment_key, payment_id, customer_key, staff_key, rental_key, payment_date_key, "
    "amount FROM fact_payment")

DIM_FILM_PRIMARY_CATEGORY_SQL = f"""WITH fc1 AS (
  SELECT film_id, min(category_id) AS category_id FROM film_category GROUP BY film_id)
SELECT CAST(row_number() OVER (ORDER BY f.film_id) AS BIGINT) AS film_key, {FILM_COLUMNS}
FROM film f LEFT JOIN fc1 fc ON f.film_id = fc.film_id
LEFT JOIN category c ON fc.category_id = c.category_id"""

ADDRESS_GEOGRAPHY_SQL = f"WITH {GEOGRAPHY}\nSELECT * FROM geo"

DIMENSION_KEY_MAP_SQL = with_warehouse("""
SELECT 'dim_customer' AS table_name, customer_key AS surrogate_key, customer_id AS business_id
FROM dim_customer
UNION ALL SELECT 'dim_film', film_key, film_id FROM dim_film
UNION ALL SELECT 'dim_store', store_key, store_id FROM dim_store
UNION ALL SELECT 'dim_staff', staff_key, staff_id FROM dim_staff
UNION ALL SELECT 'fact_rental', rental_key, rental_id FROM fact_rental""")

MONTHLY_REVENUE_BY_COUNTRY_SQL = with_warehouse("""
SELECT d.year, d.month_number, c.country, CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS payments
FROM fact_payment f JOIN dim_date d ON f.payment_date_key = d.date_key
JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY d.year, d.month_number, c.country""")

RENTALS_BY_FILM_CATEGORY_SQL = with_warehouse("""
SELECT f.category_name, d.year, d.month_number, CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(DISTINCT r.rental_id) AS BIGINT) AS distinct_rentals
FROM fact_rental r JOIN dim_film f ON r.film_key = f.film_key
JOIN dim_date d ON r.rental_date_key = d.date_key
GROUP BY f.category_name, d.year, d.month_number""")

RENTAL_STAR_WIDE_SQL = with_warehouse("""
SELECT r.rental_key, r.rental_id, c.country, f.title, f.category_name, s.store_id,
       st.active_status AS staff_status, d.full_date AS rental_day, r.rental_duration_days,
       r.is_late_return
FROM fact_rental r LEFT JOIN dim_customer c ON r.customer_key = c.customer_key
LEFT JOIN dim_film f ON r.film_key = f.film_key
LEFT JOIN dim_store s ON r.store_key = s.store_key
LEFT JOIN dim_staff st ON r.staff_key = st.staff_key
LEFT JOIN dim_date d ON r.rental_date_key = d.date_key""")

REVENUE_FANOUT_AUDIT_SQL = with_warehouse("""
, src AS (SELECT CAST(year(payment_date) AS INTEGER) AS year, count(*) AS n, sum(amount) AS amt
          FROM pay GROUP BY 1),
fact AS (SELECT CAST(payment_date_key // 10000 AS INTEGER) AS year, count(*) AS n,
                sum(amount) AS amt FROM fact_payment GROUP BY 1)
SELECT s.year, CAST(s.n AS BIGINT) AS source_payments,
       CAST(s.amt AS DECIMAL(18,2)) AS source_amount, CAST(f.n AS BIGINT) AS fact_rows,
       CAST(f.amt AS DECIMAL(18,2)) AS fact_amount,
       CAST(f.amt - s.amt AS DECIMAL(18,2)) AS extra_amount
FROM src s JOIN fact f ON s.year = f.year""")


def _check_sql() -> tuple[str, str, str]:
    from starforge.sources.schemas import FOREIGN_KEYS, WAREHOUSE
    pk = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST({s.key} AS BIGINT) AS key_value, "
        f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} GROUP BY {s.key} "
        f"HAVING count(*) > 1 OR {s.key} IS NULL" for t, s in WAREHOUSE.items())
    fk = " UNION ALL ".join(
        f"SELECT '{f}' AS fact_table, '{c}' AS fact_column, CAST({c} AS BIGINT) AS missing_value, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {f} WHERE {c} IS NOT NULL "
        f"AND {c} NOT IN (SELECT {k} FROM {d}) GROUP BY {c}" for f, c, d, k in FOREIGN_KEYS)
    nn = " UNION ALL ".join(
        f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {t}) "
        f"WHERE null_rows > 0" for t, s in WAREHOUSE.items() for c in s.required)
    return pk, fk, nn


def _domain_sql() -> str:
    from starforge.sources.schemas import WAREHOUSE
    parts = []
    for t, s in WAREHOUSE.items():
        rules = {c: f"length({c}) > {n}" for c, n in s.max_length.items()}
        for c, lo, hi, extra in s.ranges:
            ok = " AND ".join([f"{c} >= {lo}"] * (lo is not None) + [f"{c} <= {hi}"] * (hi is not None))
            if extra:
                ok = f"({ok}) OR {c} IN ({', '.join(map(str, extra))})"
            rules[c] = f"NOT ({ok})"
        for c, bound in s.abs_max.items():
            rules[c] = f"abs({c}) > {bound}"
        for c, rule in rules.items():
            parts.append(f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {rule}) AS BIGINT) AS bad_rows FROM {t}) "
                         f"WHERE bad_rows > 0")
    return " UNION ALL ".join(parts)


_PK, _FK, _NN = _check_sql()
CHECK_PRIMARY_KEYS_SQL = with_warehouse(_PK)
CHECK_FOREIGN_KEYS_SQL = with_warehouse(_FK)
CHECK_REQUIRED_COLUMNS_SQL = with_warehouse(_NN)
CHECK_VALUE_DOMAINS_SQL = with_warehouse(_domain_sql())

WAREHOUSE_COUNTS_SQL = with_warehouse(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("dim_date", "dim_customer", "dim_film", "dim_store", "dim_staff", "fact_rental",
              "fact_payment")))

STAGE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(count(*) AS BIGINT) AS rows_staged FROM {t}"
    for t in ("country", "category", "city", "address", "renter", "staff", "store", "film",
              "film_category", "inventory", "rental", "payment"))

DENSE_SURROGATE_KEYS_SQL = """SELECT rental_id, CAST(row_number() OVER (ORDER BY rental_id) AS BIGINT) AS seq
FROM (SELECT DISTINCT rental_id FROM rental)"""

"""Reference SQL (DuckDB dialect) for ``starforge.plans.catalogue``."""

from __future__ import annotations

from starforge.plans.warehouse_sql import CURRENT_RENTAL, DISTINCT_PAYMENT

# Exact distinct renters: the sketch has no error at the few hundred renters
# that a film has in the small tables.
APPROX_DISTINCT_RENTERS_PER_FILM_SQL = """
SELECT i.film_id, CAST(count(DISTINCT r.customer_id) AS BIGINT) AS renters_estimate
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE r.customer_id IS NOT NULL GROUP BY i.film_id"""

APPROX_TOP_FILMS_SQL = f"""WITH {CURRENT_RENTAL}
SELECT i.film_id, CAST(count(*) AS BIGINT) AS rentals_estimate
FROM rental_cur r JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY i.film_id ORDER BY rentals_estimate DESC, film_id LIMIT 20"""

PEAK_CONCURRENT_RENTALS_SQL = f"""WITH {CURRENT_RENTAL},
r AS (SELECT i.store_id, r.rental_date AS s,
             coalesce(r.return_date, TIMESTAMP '2027-01-01 00:00:00') AS e
      FROM rental_cur r JOIN inventory i ON r.inventory_id = i.inventory_id
      WHERE r.return_date IS NULL OR r.return_date >= r.rental_date),
ev AS (SELECT store_id, s AS t, 1 AS d FROM r UNION ALL SELECT store_id, e, -1 FROM r),
inst AS (SELECT store_id, t, sum(d) AS net FROM ev GROUP BY 1, 2),
lv AS (SELECT store_id, t, sum(net) OVER (PARTITION BY store_id ORDER BY t
                                          ROWS UNBOUNDED PRECEDING) AS lvl FROM inst),
span AS (SELECT store_id, CAST(min(t) AS DATE) AS a, CAST(max(t) AS DATE) AS b
         FROM inst GROUP BY 1),
days AS (SELECT store_id, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP),
                                                      INTERVAL 1 DAY)) AS TIMESTAMP) AS ts
         FROM span),
st AS (SELECT d.store_id, d.ts, coalesce(lv.lvl, 0) AS lvl0
       FROM days d ASOF LEFT JOIN lv ON d.store_id = lv.store_id AND d.ts > lv.t),
dm AS (SELECT store_id, CAST(t AS DATE) AS day, max(lvl) AS m,
              bool_or(t = CAST(CAST(t AS DATE) AS TIMESTAMP)) AS mid FROM lv GROUP BY 1, 2),
pk AS (SELECT st.store_id, CAST(st.ts AS DATE) AS day,
              greatest(dm.m, CASE WHEN coalesce(dm.mid, false) THEN NULL ELSE st.lvl0 END) AS p
       FROM st LEFT JOIN dm ON st.store_id = dm.store_id AND CAST(st.ts AS DATE) = dm.day)
SELECT store_id, day, CAST(p AS BIGINT) AS peak_out FROM pk WHERE p > 0"""

FILM_CO_RENTAL_PAIRS_SQL = f"""WITH {CURRENT_RENTAL},
cf AS (SELECT DISTINCT r.customer_id, i.film_id FROM rental_cur r
       JOIN inventory i ON r.inventory_id = i.inventory_id
       WHERE r.customer_id <> 77
         AND r.customer_id IN (SELECT customer_id FROM renter))
SELECT a.film_id AS film_id_a, b.film_id AS film_id_b, CAST(count(*) AS BIGINT) AS shared
FROM cf a JOIN cf b ON a.customer_id = b.customer_id AND a.film_id < b.film_id
GROUP BY 1, 2 HAVING count(*) >= 3"""

# Counts, at every instant when a rental starts, the copies out then; a period
# ends with the first instant after it at which some copy is in.
FILM_STOCKOUTS_SQL = f"""WITH {CURRENT_RENTAL},
r AS (SELECT i.store_id, i.film_id, i.inventory_id, c.rental_date AS s,
             coalesce(c.return_date, TIMESTAMP '2027-01-01 00:00:00') AS e
      FROM rental_cur c JOIN inventory i ON c.inventory_id = i.inventory_id),
ok AS (SELECT * FROM r WHERE e > s),
stock AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY 1, 2),
t AS (SELECT store_id, film_id, s AS t FROM ok UNION SELECT store_id, film_id, e FROM ok),
state AS (SELECT t.store_id, t.film_id, t.t, count(DISTINCT ok.inventory_id) AS n_out
          FROM t LEFT JOIN ok ON ok.store_id = t.store_id AND ok.film_id = t.film_id
                              AND ok.s <= t.t AND t.t < ok.e
          GROUP BY 1, 2, 3),
full_out AS (SELECT state.*, copies, n_out = copies AS gone,
                    lag(n_out = copies, 1, false) OVER (PARTITION BY store_id, film_id ORDER BY t) AS was
             FROM state JOIN stock USING (store_id, film_id)),
edges AS (SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS nxt
          FROM full_out WHERE gone <> was)
SELECT store_id, film_id, CAST(copies AS BIGINT) AS copies, t AS out_from, nxt AS out_until
FROM edges WHERE gone"""

COPY_TRANSFER_PLAN_SQL = f"""WITH {CURRENT_RENTAL},
half AS (SELECT TIMESTAMP '2026-07-01' AS a, TIMESTAMP '2027-01-01' AS z),
periods AS ({FILM_STOCKOUTS_SQL}),
lack AS (SELECT film_id, store_id, sum(epoch_us(least(out_until, z)) - epoch_us(greatest(out_from, a))) AS t
         FROM periods, half WHERE out_from < z AND out_until > a GROUP BY 1, 2),
takers AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY t DESC, store_id) AS n FROM lack),
used AS (SELECT inventory_id FROM rental_cur, half WHERE rental_date < z
         AND coalesce(return_date, z) > greatest(a, rental_date)),
idle AS (SELECT * FROM inventory WHERE inventory_id NOT IN (SELECT inventory_id FROM used)),
givers AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY inventory_id) AS n FROM idle)
SELECT g.inventory_id, g.film_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       CAST(t.t // 86400000000 AS INT) AS days_out_of_stock
FROM givers g JOIN takers t ON g.film_id = t.film_id AND g.n = t.n"""

COPY_PAYBACK_SQL = f"""WITH {CURRENT_RENTAL}, {DISTINCT_PAYMENT},
p AS (SELECT r.inventory_id, pay.payment_date, pay.amount
      FROM pay JOIN rental_cur r ON pay.rental_id = r.rental_id),
c AS (SELECT i.inventory_id, i.film_id, i.store_id, f.replacement_cost
      FROM inventory i LEFT JOIN film f ON i.film_id = f.film_id),
running AS (SELECT inventory_id, payment_date,
                   sum(amount) OVER (PARTITION BY inventory_id ORDER BY payment_date) AS total FROM p)
SELECT c.inventory_id, c.film_id, c.store_id, c.replacement_cost,
       CAST(coalesce((SELECT sum(amount) FROM p WHERE p.inventory_id = c.inventory_id), 0)
            AS DECIMAL(18, 2)) AS revenue,
       (SELECT min(payment_date) FROM running
        WHERE running.inventory_id = c.inventory_id AND total >= c.replacement_cost) AS paid_back_at
FROM c"""

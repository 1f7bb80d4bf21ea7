"""Reference SQL (DuckDB dialect) for the clean tables after the full
incremental load, over views named after the feed tables.

Each report's reference SQL starts with ``LOADED_TABLES_CTE`` and selects from
its ``users_table``, ``products_table`` and ``carts_table``; each carries a
``snapshot_id`` column saying which load wrote the row.  Money is summed as
DECIMAL(18,6) so the result is exact.
"""

LOADED_TABLES_CTE = """
WITH
u_rec AS (SELECT snapshot_id, unnest(users) AS r FROM user_feed),
u_runs AS (SELECT snapshot_id, date_trunc('second', min(fetched_at)) AS run_ts FROM user_feed GROUP BY snapshot_id),
u_snap AS (
  SELECT s.snapshot_id, max(CASE WHEN u.r.id > 0 THEN u.r.id END) AS smax
  FROM u_runs s LEFT JOIN u_rec u ON u.snapshot_id = s.snapshot_id GROUP BY s.snapshot_id),
u_mark AS (
  SELECT snapshot_id, coalesce(max(smax) OVER (ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark
  FROM u_snap),
users_table AS (
  SELECT u.snapshot_id, u.r.id AS user_id, u.r.firstName AS first_name, u.r.lastName AS last_name,
         u.r.gender AS gender, u.r.age AS age, u.r.address.address AS street, u.r.address.city AS city,
         u.r.address.postalCode AS postal_code, t.run_ts AS load_timestamp
  FROM u_rec u JOIN u_mark m USING (snapshot_id) JOIN u_runs t USING (snapshot_id)
  WHERE u.r.id > 0 AND u.r.id > m.mark),
p_rec AS (SELECT snapshot_id, unnest(products) AS r FROM product_feed),
p_runs AS (SELECT snapshot_id, date_trunc('second', min(fetched_at)) AS run_ts FROM product_feed GROUP BY snapshot_id),
p_ok AS (SELECT snapshot_id, r, (r.id > 0 AND r.price > 50 AND NOT isnan(r.price)) AS ok FROM p_rec),
p_snap AS (
  SELECT s.snapshot_id, max(CASE WHEN p.ok THEN p.r.id END) AS smax
  FROM p_runs s LEFT JOIN p_ok p ON p.snapshot_id = s.snapshot_id GROUP BY s.snapshot_id),
p_mark AS (
  SELECT snapshot_id, coalesce(max(smax) OVER (ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark
  FROM p_snap),
products_table AS (
  SELECT p.snapshot_id, p.r.id AS product_id, p.r.title AS name, p.r.category AS category, p.r.brand AS brand,
         p.r.price AS price, t.run_ts AS load_timestamp
  FROM p_ok p JOIN p_mark m USING (snapshot_id) JOIN p_runs t USING (snapshot_id)
  WHERE p.ok AND p.r.id > m.mark),
c_rec AS (SELECT snapshot_id, unnest(carts) AS r FROM cart_feed),
c_runs AS (SELECT snapshot_id, date_trunc('second', min(fetched_at)) AS run_ts FROM cart_feed GROUP BY snapshot_id),
c_ok AS (SELECT snapshot_id, r, (r.id > 0 AND coalesce(len(r.products), 0) > 0) AS ok FROM c_rec),
c_snap AS (
  SELECT s.snapshot_id, max(CASE WHEN c.ok THEN c.r.id END) AS smax
  FROM c_runs s LEFT JOIN c_ok c ON c.snapshot_id = s.snapshot_id GROUP BY s.snapshot_id),
c_mark AS (
  SELECT snapshot_id, coalesce(max(smax) OVER (ORDER BY snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS mark
  FROM c_snap),
c_new AS (
  SELECT c.snapshot_id, c.r, t.run_ts FROM c_ok c JOIN c_mark m USING (snapshot_id) JOIN c_runs t USING (snapshot_id)
  WHERE c.ok AND c.r.id > m.mark),
carts_table AS (
  SELECT snapshot_id, r.id AS cart_id, r.userId AS user_id, l.id AS product_id, l.quantity AS quantity,
         l.price AS price, r.total AS total_cart_value, run_ts AS load_timestamp
  FROM (SELECT snapshot_id, r, run_ts, unnest(r.products) AS l FROM c_new))
"""

"""Clean batches and load audits over the feeds.

Every job here is one lazy plan over the feed tables.  The newest snapshot is
found with a one-value aggregate and applied as a literal filter, so it
reaches the Parquet scan; the multi-snapshot ones use the running marks of
``operators.marks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.clean import above_mark, passes_rules, to_clean_rows
from tidewater.plans.loaded_sql import LOADED_TABLES_CTE
from tidewater.plans.state import entity_load, run_times
from tidewater.sources.feeds import read_feed, record_count, unwrap
from tidewater.specs import CARTS, ENTITIES, PRODUCTS, USERS, EntitySpec

def _zero():
    return F.lit(0).cast("bigint")


def newest_snapshot(envelopes: DataFrame) -> int:
    """Largest snapshot id present (one scalar; Parquet statistics answer it)."""
    value = envelopes.agg(F.max("snapshot_id")).first()[0]
    if value is None:
        raise ValueError("the feed holds no snapshot")
    return int(value)


def clean_newest(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    """The newest snapshot cleaned against an empty target (mark 0)."""
    envelopes = read_feed(spark, tables_dir, spec)
    newest = envelopes.where(F.col("snapshot_id") == F.lit(newest_snapshot(envelopes)))
    records = unwrap(newest, spec)
    # One run-time row for the one snapshot: a constant-size broadcast.
    stamped = records.where(passes_rules(spec) & above_mark(F.lit(0))).join(
        F.broadcast(run_times(newest)), "snapshot_id"
    )
    return to_clean_rows(stamped, spec, F.col("run_ts"))


def clean_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_newest(spark, tables_dir, USERS)


def clean_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_newest(spark, tables_dir, PRODUCTS)


def clean_carts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_newest(spark, tables_dir, CARTS)


def unwrap_product_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product record of every envelope, with page and snapshot."""
    records = unwrap(read_feed(spark, tables_dir, PRODUCTS), PRODUCTS)
    return records.select("snapshot_id", "page_id", "fetched_at", "r.*").select(
        "snapshot_id", "page_id", "fetched_at", "id", "title", "description", "category",
        "brand", "price", "stock", "updatedAt",
    )


# ---------------------------------------------------------------------------
# Marks and batch sizes per snapshot


def _per_entity(spark: SparkSession, tables_dir: str, build) -> DataFrame:
    parts = [build(entity_load(spark, tables_dir, spec)) for spec in ENTITIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark before and after loading each snapshot, per entity."""
    return _per_entity(
        spark, tables_dir,
        lambda load: load.marks.select("snapshot_id", "data_type", "mark_before", "mark_after"),
    )


def _rows_per_snapshot(load) -> DataFrame:
    counts = load.loaded.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows"))
    return load.marks.join(counts, "snapshot_id", "left").withColumn("rows", F.coalesce("rows", _zero()))


def transform_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark read before cleaning each snapshot and the clean batch size."""
    return _per_entity(
        spark, tables_dir,
        lambda load: _rows_per_snapshot(load).select(
            "snapshot_id", "data_type", F.col("mark_before").alias("mark"), F.col("rows").alias("clean_rows")
        ),
    )


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every run accounted for: dropped by the mark, by the
    price rule, as an empty cart, or loaded (with rows written)."""

    def build(load) -> DataFrame:
        spec = load.spec
        recs = load.records.join(F.broadcast(load.marks.select("snapshot_id", "mark_before")), "snapshot_id")
        above = F.coalesce(F.col("r.id") > F.col("mark_before"), F.lit(False))
        price_bad = above & F.lit(spec.price_rule) & ~passes_rules(spec) if spec.price_rule else F.lit(False)
        empty = (
            above & ~F.coalesce(F.size(F.col("r.products")) > 0, F.lit(False)) if spec.explode else F.lit(False)
        )
        # Ids of 0 or less are never above a mark, which starts at 0.
        counts = recs.groupBy("snapshot_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(~above, 1)).alias("at_or_below_mark"),
            F.count(F.when(price_bad, 1)).alias("price_rejected"),
            F.count(F.when(empty, 1)).alias("empty"),
            F.count(F.when(above & passes_rules(spec), 1)).alias("loaded_records"),
        )
        return (
            _rows_per_snapshot(load)
            .join(counts, "snapshot_id", "left")
            .select(
                "snapshot_id",
                "data_type",
                *[F.coalesce(c, _zero()).alias(c) for c in ("records", "at_or_below_mark", "price_rejected", "empty", "loaded_records")],
                F.col("rows").alias("loaded_rows"),
            )
        )

    return _per_entity(spark, tables_dir, build)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids first seen in a later snapshot at or below the mark then in force."""

    def build(load) -> DataFrame:
        first = (
            load.records.where(F.col("r.id").isNotNull())
            .groupBy(F.col("r.id").alias("id"))
            .agg(F.min("snapshot_id").alias("first_snapshot"))
        )
        first_snap = load.marks.agg(F.min("snapshot_id")).scalar()
        marks = load.marks.select(F.col("snapshot_id").alias("first_snapshot"), F.col("mark_before").alias("mark"))
        return (
            first.where(F.col("first_snapshot") > first_snap)
            .join(F.broadcast(marks), "first_snapshot")
            .where(F.col("id") <= F.col("mark"))
            .select(F.lit(load.spec.name).alias("data_type"), "id", "first_snapshot", "mark")
        )

    return _per_entity(spark, tables_dir, build)


def unloaded_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded records whose later snapshot versions differ; the id mark never
    applies those changes."""

    def build(load) -> DataFrame:
        loaded = (
            load.records.join(F.broadcast(load.marks.select("snapshot_id", "mark_before")), "snapshot_id")
            .where(passes_rules(load.spec) & F.coalesce(F.col("r.id") > F.col("mark_before"), F.lit(False)))
            .select(F.col("r.id").alias("id"), F.col("snapshot_id").alias("loaded_snapshot"), F.col("r").alias("loaded"))
            .dropDuplicates()
        )
        later = load.records.where(F.col("r.id").isNotNull()).select(
            F.col("r.id").alias("id"), F.col("snapshot_id").alias("s"), F.col("r").alias("seen")
        )
        # Per id the fan-out is bounded by snapshots times copies of a record.
        diffs = loaded.join(later, "id").where(
            (F.col("s") > F.col("loaded_snapshot")) & ~F.col("seen").eqNullSafe(F.col("loaded"))
        )
        return diffs.groupBy("id").agg(
            F.min("loaded_snapshot").alias("loaded_snapshot"), F.min("s").alias("changed_snapshot")
        ).select(F.lit(load.spec.name).alias("data_type"), "id", "loaded_snapshot", "changed_snapshot")

    return _per_entity(spark, tables_dir, build)


# ---------------------------------------------------------------------------
# Envelope and record audits


def envelope_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for spec in ENTITIES:
        env = read_feed(spark, tables_dir, spec)
        lines = (
            F.sum(F.aggregate(F.coalesce(F.col(spec.array), F.array()), _zero(),
                              lambda acc, c: acc + F.coalesce(F.size(c.getField("products")).cast("bigint"), _zero())))
            if spec.explode
            else F.lit(None).cast("bigint")
        )
        parts.append(
            env.groupBy("snapshot_id").agg(
                F.count(F.lit(1)).alias("pages"),
                F.count(F.when(F.col(spec.array).isNull(), 1)).alias("missing_arrays"),
                F.sum(record_count(spec)).alias("records"),
                lines.alias("lines"),
            ).select("snapshot_id", F.lit(spec.name).alias("data_type"), "pages", "missing_arrays", "records", "lines")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_records_in_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids present in two or more records of one snapshot; identical when all
    copies are equal (struct min equals struct max: nulls and NaN compare
    equal in Spark's ordering)."""
    parts = []
    for spec in ENTITIES:
        recs = unwrap(read_feed(spark, tables_dir, spec), spec, keep=("snapshot_id",))
        parts.append(
            recs.where(F.col("r.id").isNotNull())
            .groupBy("snapshot_id", F.col("r.id").alias("id"))
            .agg(F.count(F.lit(1)).alias("copies"), F.min("r").alias("lo"), F.max("r").alias("hi"))
            .where(F.col("copies") >= 2)
            .select(
                F.lit(spec.name).alias("data_type"), "snapshot_id", "id", "copies",
                F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids added, changed and removed between consecutive snapshots.

    Each (id, snapshot) is summarised by its sorted set of distinct records;
    snapshot k meets k-1 through a full outer join on (id, k).
    """
    parts = []
    kinds = F.array(F.lit("added"), F.lit("changed"), F.lit("removed"))
    for spec in ENTITIES:
        env = read_feed(spark, tables_dir, spec)
        sets = (
            unwrap(env, spec, keep=("snapshot_id",))
            .where(F.col("r.id").isNotNull())
            .groupBy("snapshot_id", F.col("r.id").alias("id"))
            .agg(F.array_sort(F.collect_set("r")).alias("recs"))
        )
        cur = sets.select(F.col("snapshot_id").alias("k"), "id", F.col("recs").alias("cur"))
        prev = sets.select((F.col("snapshot_id") + 1).alias("k"), "id", F.col("recs").alias("prev"))
        snaps = env.select(F.col("snapshot_id").alias("k")).distinct()
        first = snaps.agg(F.min("k")).scalar()
        pairs = cur.join(prev, ["k", "id"], "full_outer").where(F.col("k") > first)
        change = (
            F.when(F.col("prev").isNull(), F.lit("added"))
            .when(F.col("cur").isNull(), F.lit("removed"))
            .when(~F.col("cur").eqNullSafe(F.col("prev")), F.lit("changed"))
        )
        counts = pairs.select("k", change.alias("change")).where(F.col("change").isNotNull()).groupBy("k", "change").agg(
            F.count(F.lit(1)).alias("ids")
        )
        grid = snaps.where(F.col("k") > first).select("k", F.explode(kinds).alias("change"))
        parts.append(
            grid.join(counts, ["k", "change"], "left").select(
                F.lit(spec.name).alias("data_type"), F.col("k").alias("snapshot_id"), "change",
                F.coalesce("ids", _zero()).alias("ids"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def price_boundary_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    price = F.col("r.price")
    cls = (
        F.when(price.isNull(), F.lit("null"))
        .when(F.isnan(price), F.lit("nan"))
        .when(price == F.lit(50.0), F.lit("at_50"))
        .when(price < F.lit(50.0), F.lit("below_50"))
        .otherwise(F.lit("above_50"))
    )
    recs = unwrap(read_feed(spark, tables_dir, PRODUCTS), PRODUCTS, keep=("snapshot_id",))
    return recs.groupBy("snapshot_id", cls.alias("price_class")).agg(F.count(F.lit(1)).alias("records"))


# White space at either end, Unicode separators included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def category_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = unwrap(read_feed(spark, tables_dir, PRODUCTS), PRODUCTS, keep=())
    per_text = (
        recs.where(F.col("r.category").isNotNull())
        .groupBy(F.col("r.category").alias("category"))
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("normal_form", F.lower(F.regexp_replace("category", _EDGE_SPACE, "")))
    )
    variants = per_text.groupBy("normal_form").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= 2)
    return per_text.join(variants, "normal_form", "left_semi").select("normal_form", "category", "records")


def user_text_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    env = read_feed(spark, tables_dir, USERS)
    recs = unwrap(env.where(F.col("snapshot_id") == F.lit(newest_snapshot(env))), USERS, keep=())
    first, last = F.col("r.firstName"), F.col("r.lastName")
    postal = F.col("r.address.postalCode")

    def padded(c):
        return F.coalesce(c.rlike(r"^[\s\p{Z}]|[\s\p{Z}]$"), F.lit(False))

    def non_ascii(c):
        return F.coalesce(c.rlike(r"[^\x00-\x7F]"), F.lit(False))

    flags = recs.select(
        F.col("r.id").alias("id"),
        (padded(first) | padded(last)).alias("name_padded"),
        (first.isNull() | last.isNull()).alias("name_missing"),
        (postal.isNotNull() & ~postal.rlike(r"^[0-9]{5}\z")).alias("postal_not_5_digits"),
        F.col("r.address").isNull().alias("address_missing"),
        (non_ascii(first) | non_ascii(last)).alias("non_ascii_name"),
    )
    return flags.where(
        F.col("name_padded") | F.col("name_missing") | F.col("postal_not_5_digits")
        | F.col("address_missing") | F.col("non_ascii_name")
    )


def _newest_distinct_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    env = read_feed(spark, tables_dir, CARTS)
    newest = env.where(F.col("snapshot_id") == F.lit(newest_snapshot(env)))
    return unwrap(newest, CARTS, keep=()).select("r").distinct()


def cart_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct carts of the newest snapshot whose total differs from the sum
    of their lines (computed per record, without exploding)."""
    carts = _newest_distinct_carts(spark, tables_dir).where(F.size("r.products") > 0)
    line_sum = F.aggregate(
        F.col("r.products"), F.lit(0.0),
        lambda acc, x: acc + F.coalesce(x.getField("price"), F.lit(0.0)) * F.coalesce(x.getField("quantity"), _zero()),
    )
    out = carts.select(
        F.col("r.id").alias("cart_id"),
        F.col("r.total").alias("total"),
        line_sum.alias("line_sum"),
        F.size("r.products").cast("bigint").alias("lines"),
    )
    return out.where(F.abs(F.col("total") - F.col("line_sum")) > F.lit(0.005))


def empty_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = unwrap(read_feed(spark, tables_dir, CARTS), CARTS, keep=("snapshot_id",))
    empty = recs.where(F.coalesce(F.size("r.products"), F.lit(0)) <= 0)
    return empty.groupBy("snapshot_id", F.col("r.id").alias("cart_id")).agg(
        F.max(F.col("r.products").isNull()).alias("list_null")
    )


def repeated_cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct cart record of the newest snapshot, product ids listed
    more than once; counted inside each record with array functions."""
    carts = _newest_distinct_carts(spark, tables_dir)
    ids = F.filter(F.array_distinct(F.transform("r.products", lambda x: x.getField("id"))), lambda i: i.isNotNull())

    def summary(pid):
        same = F.filter("r.products", lambda x: x.getField("id") == pid)
        return F.struct(
            pid.alias("product_id"),
            F.size(same).cast("bigint").alias("copies"),
            F.aggregate(same, F.lit(None).cast("bigint"),
                        lambda acc, x: F.when(acc.isNull(), x.getField("quantity"))
                        .otherwise(acc + F.coalesce(x.getField("quantity"), _zero()))).alias("quantity"),
        )

    per = carts.select(F.col("r.id").alias("cart_id"), F.explode(F.transform(ids, summary)).alias("s"))
    return per.where(F.col("s.copies") >= 2).select("cart_id", "s.product_id", "s.copies", "s.quantity")


def carts_with_unknown_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    carts = _newest_distinct_carts(spark, tables_dir).select(
        F.col("r.id").alias("cart_id"),
        F.col("r.userId").alias("user_id"),
        F.coalesce(F.size("r.products"), F.lit(0)).cast("bigint").alias("lines"),
    )
    known = unwrap(read_feed(spark, tables_dir, USERS), USERS, keep=()).select(F.col("r.id").alias("user_id")).where(
        F.col("user_id").isNotNull()
    ).distinct()
    return carts.join(known, "user_id", "left_anti").select("cart_id", "user_id", "lines")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

NEWEST = "(SELECT max(snapshot_id) FROM {feed})"

CLEAN_USERS_SQL = """
WITH f AS (SELECT * FROM user_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM user_feed)),
t AS (SELECT date_trunc('second', min(fetched_at)) AS run_ts FROM f),
r AS (SELECT unnest(users) AS r FROM f)
SELECT r.id AS user_id, r.firstName AS first_name, r.lastName AS last_name, r.gender, r.age,
       r.address.address AS street, r.address.city AS city, r.address.postalCode AS postal_code,
       (SELECT run_ts FROM t) AS load_timestamp
FROM r WHERE r.id > 0
"""

CLEAN_PRODUCTS_SQL = """
WITH f AS (SELECT * FROM product_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM product_feed)),
t AS (SELECT date_trunc('second', min(fetched_at)) AS run_ts FROM f),
r AS (SELECT unnest(products) AS r FROM f)
SELECT r.id AS product_id, r.title AS name, r.category, r.brand, r.price, (SELECT run_ts FROM t) AS load_timestamp
FROM r WHERE r.id > 0 AND r.price > 50 AND NOT isnan(r.price)
"""

CLEAN_CARTS_SQL = """
WITH f AS (SELECT * FROM cart_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM cart_feed)),
t AS (SELECT date_trunc('second', min(fetched_at)) AS run_ts FROM f),
r AS (SELECT unnest(carts) AS r FROM f),
l AS (SELECT r, unnest(r.products) AS l FROM r WHERE r.id > 0)
SELECT r.id AS cart_id, r.userId AS user_id, l.id AS product_id, l.quantity, l.price, r.total AS total_cart_value,
       (SELECT run_ts FROM t) AS load_timestamp
FROM l
"""

UNWRAP_PRODUCT_ENVELOPES_SQL = """
SELECT snapshot_id, page_id, fetched_at, r.id, r.title, r.description, r.category, r.brand, r.price, r.stock, r.updatedAt
FROM (SELECT snapshot_id, page_id, fetched_at, unnest(products) AS r FROM product_feed)
"""

HIGH_WATER_MARKS_SQL = LOADED_TABLES_CTE + """
SELECT snapshot_id, 'users' AS data_type, mark AS mark_before, greatest(mark, coalesce(smax, 0)) AS mark_after FROM u_mark JOIN u_snap USING (snapshot_id)
UNION ALL
SELECT snapshot_id, 'products', mark, greatest(mark, coalesce(smax, 0)) FROM p_mark JOIN p_snap USING (snapshot_id)
UNION ALL
SELECT snapshot_id, 'carts', mark, greatest(mark, coalesce(smax, 0)) FROM c_mark JOIN c_snap USING (snapshot_id)
"""

TRANSFORM_ALL_FEEDS_SQL = LOADED_TABLES_CTE + """
SELECT m.snapshot_id, 'users' AS data_type, m.mark, (SELECT count(*) FROM users_table t WHERE t.snapshot_id = m.snapshot_id) AS clean_rows FROM u_mark m
UNION ALL
SELECT m.snapshot_id, 'products', m.mark, (SELECT count(*) FROM products_table t WHERE t.snapshot_id = m.snapshot_id) FROM p_mark m
UNION ALL
SELECT m.snapshot_id, 'carts', m.mark, (SELECT count(*) FROM carts_table t WHERE t.snapshot_id = m.snapshot_id) FROM c_mark m
"""

LOAD_RECONCILIATION_SQL = LOADED_TABLES_CTE + """
, u AS (
  SELECT m.snapshot_id, 'users' AS data_type,
         count(r.r) AS records,
         count(r.r) FILTER (WHERE r.r.id IS NULL OR r.r.id <= m.mark) AS at_or_below_mark,
         0 AS price_rejected, 0 AS empty,
         count(r.r) FILTER (WHERE r.r.id > m.mark) AS loaded_records,
         (SELECT count(*) FROM users_table t WHERE t.snapshot_id = m.snapshot_id) AS loaded_rows
  FROM u_mark m LEFT JOIN u_rec r USING (snapshot_id) GROUP BY m.snapshot_id, m.mark),
p AS (
  SELECT m.snapshot_id, 'products', count(r.r),
         count(r.r) FILTER (WHERE r.r.id IS NULL OR r.r.id <= m.mark),
         count(r.r) FILTER (WHERE r.r.id > m.mark AND NOT coalesce(r.ok, false)),
         0,
         count(r.r) FILTER (WHERE r.r.id > m.mark AND r.ok),
         (SELECT count(*) FROM products_table t WHERE t.snapshot_id = m.snapshot_id)
  FROM p_mark m LEFT JOIN p_ok r USING (snapshot_id) GROUP BY m.snapshot_id, m.mark),
c AS (
  SELECT m.snapshot_id, 'carts', count(r.r),
         count(r.r) FILTER (WHERE r.r.id IS NULL OR r.r.id <= m.mark),
         0,
         count(r.r) FILTER (WHERE r.r.id > m.mark AND coalesce(len(r.r.products), 0) = 0),
         count(r.r) FILTER (WHERE r.r.id > m.mark AND coalesce(len(r.r.products), 0) > 0),
         (SELECT count(*) FROM carts_table t WHERE t.snapshot_id = m.snapshot_id)
  FROM c_mark m LEFT JOIN c_ok r USING (snapshot_id) GROUP BY m.snapshot_id, m.mark)
SELECT * FROM u UNION ALL SELECT * FROM p UNION ALL SELECT * FROM c
"""

LATE_ARRIVALS_SQL = LOADED_TABLES_CTE + """
, fu AS (SELECT r.id AS id, min(snapshot_id) AS first_snapshot FROM u_rec WHERE r.id IS NOT NULL GROUP BY 1),
fp AS (SELECT r.id AS id, min(snapshot_id) AS first_snapshot FROM p_rec WHERE r.id IS NOT NULL GROUP BY 1),
fc AS (SELECT r.id AS id, min(snapshot_id) AS first_snapshot FROM c_rec WHERE r.id IS NOT NULL GROUP BY 1)
SELECT 'users' AS data_type, id, first_snapshot, mark FROM fu JOIN u_mark m ON m.snapshot_id = fu.first_snapshot
WHERE first_snapshot > (SELECT min(snapshot_id) FROM u_mark) AND id <= mark
UNION ALL
SELECT 'products', id, first_snapshot, mark FROM fp JOIN p_mark m ON m.snapshot_id = fp.first_snapshot
WHERE first_snapshot > (SELECT min(snapshot_id) FROM p_mark) AND id <= mark
UNION ALL
SELECT 'carts', id, first_snapshot, mark FROM fc JOIN c_mark m ON m.snapshot_id = fc.first_snapshot
WHERE first_snapshot > (SELECT min(snapshot_id) FROM c_mark) AND id <= mark
"""

ENVELOPE_RECORD_COUNTS_SQL = """
SELECT snapshot_id, 'users' AS data_type, count(*) AS pages, count(*) FILTER (WHERE users IS NULL) AS missing_arrays,
       coalesce(sum(coalesce(len(users), 0)), 0) AS records, NULL::BIGINT AS lines FROM user_feed GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'products', count(*), count(*) FILTER (WHERE products IS NULL),
       coalesce(sum(coalesce(len(products), 0)), 0), NULL::BIGINT FROM product_feed GROUP BY snapshot_id
UNION ALL
SELECT snapshot_id, 'carts', count(*), count(*) FILTER (WHERE carts IS NULL),
       coalesce(sum(coalesce(len(carts), 0)), 0),
       coalesce(sum((SELECT coalesce(sum(coalesce(len(c.products), 0)), 0) FROM (SELECT unnest(carts) AS c))), 0)
FROM cart_feed GROUP BY snapshot_id
"""

PRICE_BOUNDARY_PRODUCTS_SQL = """
SELECT snapshot_id,
       CASE WHEN r.price IS NULL THEN 'null' WHEN isnan(r.price) THEN 'nan' WHEN r.price = 50 THEN 'at_50'
            WHEN r.price < 50 THEN 'below_50' ELSE 'above_50' END AS price_class,
       count(*) AS records
FROM (SELECT snapshot_id, unnest(products) AS r FROM product_feed)
GROUP BY ALL
"""

EMPTY_CARTS_SQL = """
SELECT snapshot_id, r.id AS cart_id, bool_or(r.products IS NULL) AS list_null
FROM (SELECT snapshot_id, unnest(carts) AS r FROM cart_feed)
WHERE coalesce(len(r.products), 0) = 0
GROUP BY ALL
"""

CARTS_WITH_UNKNOWN_USER_SQL = """
WITH c AS (SELECT DISTINCT r FROM (SELECT unnest(carts) AS r FROM cart_feed
                                    WHERE snapshot_id = (SELECT max(snapshot_id) FROM cart_feed))),
k AS (SELECT DISTINCT u.id AS id FROM (SELECT unnest(users) AS u FROM user_feed) WHERE u.id IS NOT NULL)
SELECT r.id AS cart_id, r.userId AS user_id, coalesce(len(r.products), 0)::BIGINT AS lines
FROM c WHERE r.userId IS NULL OR r.userId NOT IN (SELECT id FROM k)
"""

UNLOADED_CHANGES_SQL = LOADED_TABLES_CTE + """
, lu AS (SELECT DISTINCT 'users' AS data_type, u.r.id AS id, u.snapshot_id AS k, u.r AS rec FROM u_rec u JOIN u_mark m USING (snapshot_id)
         WHERE u.r.id > 0 AND u.r.id > m.mark),
lp AS (SELECT DISTINCT 'products' AS data_type, p.r.id AS id, p.snapshot_id AS k, p.r AS rec FROM p_ok p JOIN p_mark m USING (snapshot_id)
         WHERE p.ok AND p.r.id > m.mark),
lc AS (SELECT DISTINCT 'carts' AS data_type, c.r.id AS id, c.snapshot_id AS k, c.r AS rec FROM c_ok c JOIN c_mark m USING (snapshot_id)
         WHERE c.ok AND c.r.id > m.mark)
SELECT l.data_type, l.id, min(l.k) AS loaded_snapshot, min(x.snapshot_id) AS changed_snapshot
FROM lu l JOIN u_rec x ON x.r.id = l.id AND x.snapshot_id > l.k AND x.r IS DISTINCT FROM l.rec GROUP BY 1, 2
UNION ALL
SELECT l.data_type, l.id, min(l.k), min(x.snapshot_id)
FROM lp l JOIN p_rec x ON x.r.id = l.id AND x.snapshot_id > l.k AND x.r IS DISTINCT FROM l.rec GROUP BY 1, 2
UNION ALL
SELECT l.data_type, l.id, min(l.k), min(x.snapshot_id)
FROM lc l JOIN c_rec x ON x.r.id = l.id AND x.snapshot_id > l.k AND x.r IS DISTINCT FROM l.rec GROUP BY 1, 2
"""

DUPLICATE_RECORDS_IN_SNAPSHOT_SQL = """
WITH r AS (
  SELECT 'users' AS data_type, snapshot_id, unnest(users)::VARCHAR AS j, unnest(users).id AS id FROM user_feed
  UNION ALL SELECT 'products', snapshot_id, unnest(products)::VARCHAR, unnest(products).id FROM product_feed
  UNION ALL SELECT 'carts', snapshot_id, unnest(carts)::VARCHAR, unnest(carts).id FROM cart_feed)
SELECT data_type, snapshot_id, id, count(*) AS copies, count(DISTINCT j) = 1 AS identical
FROM r WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

SNAPSHOT_CHANGES_SQL = """
WITH r AS (
  SELECT 'users' AS data_type, snapshot_id, unnest(users)::VARCHAR AS j, unnest(users).id AS id FROM user_feed
  UNION ALL SELECT 'products', snapshot_id, unnest(products)::VARCHAR, unnest(products).id FROM product_feed
  UNION ALL SELECT 'carts', snapshot_id, unnest(carts)::VARCHAR, unnest(carts).id FROM cart_feed),
s AS (SELECT data_type, snapshot_id, id, list_sort(list(DISTINCT j)) AS recs FROM r WHERE id IS NOT NULL GROUP BY ALL),
snaps AS (
  SELECT DISTINCT 'users' AS data_type, snapshot_id AS k FROM user_feed
  UNION SELECT DISTINCT 'products', snapshot_id FROM product_feed
  UNION SELECT DISTINCT 'carts', snapshot_id FROM cart_feed),
pairs AS (
  SELECT coalesce(c.data_type, p.data_type) AS data_type, coalesce(c.snapshot_id, p.snapshot_id + 1) AS k,
         CASE WHEN p.recs IS NULL THEN 'added' WHEN c.recs IS NULL THEN 'removed'
              WHEN c.recs <> p.recs THEN 'changed' END AS change
  FROM s c FULL OUTER JOIN s p ON c.data_type = p.data_type AND c.id = p.id AND c.snapshot_id = p.snapshot_id + 1),
grid AS (SELECT data_type, k, unnest(['added', 'changed', 'removed']) AS change FROM snaps
         WHERE k > (SELECT min(k) FROM snaps s2 WHERE s2.data_type = snaps.data_type))
SELECT g.data_type, g.k AS snapshot_id, g.change, count(p.change) AS ids
FROM grid g LEFT JOIN pairs p ON p.data_type = g.data_type AND p.k = g.k AND p.change = g.change
GROUP BY ALL
"""

CATEGORY_TEXT_VARIANTS_SQL = """
WITH t AS (
  SELECT r.category AS category, count(*) AS records,
         lower(regexp_replace(r.category, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS normal_form
  FROM (SELECT unnest(products) AS r FROM product_feed) WHERE r.category IS NOT NULL GROUP BY r.category)
SELECT normal_form, category, records FROM t
WHERE normal_form IN (SELECT normal_form FROM t GROUP BY normal_form HAVING count(*) >= 2)
"""

USER_TEXT_ISSUES_SQL = """
WITH r AS (SELECT unnest(users) AS r FROM user_feed WHERE snapshot_id = (SELECT max(snapshot_id) FROM user_feed)),
f AS (
  SELECT r.id AS id,
    coalesce(regexp_matches(r.firstName, '^[\\s\\p{Z}]|[\\s\\p{Z}]$'), false)
      OR coalesce(regexp_matches(r.lastName, '^[\\s\\p{Z}]|[\\s\\p{Z}]$'), false) AS name_padded,
    r.firstName IS NULL OR r.lastName IS NULL AS name_missing,
    r.address.postalCode IS NOT NULL AND NOT regexp_full_match(r.address.postalCode, '[0-9]{5}') AS postal_not_5_digits,
    r.address IS NULL AS address_missing,
    coalesce(regexp_matches(r.firstName, '[^\\x00-\\x7F]'), false)
      OR coalesce(regexp_matches(r.lastName, '[^\\x00-\\x7F]'), false) AS non_ascii_name
  FROM r)
SELECT * FROM f WHERE name_padded OR name_missing OR postal_not_5_digits OR address_missing OR non_ascii_name
"""

CART_TOTAL_MISMATCH_SQL = """
WITH c AS (SELECT DISTINCT r FROM (SELECT unnest(carts) AS r FROM cart_feed
                                    WHERE snapshot_id = (SELECT max(snapshot_id) FROM cart_feed))),
s AS (
  SELECT r.id AS cart_id, r.total AS total, len(r.products)::BIGINT AS lines,
         (SELECT sum(coalesce(l.price::DECIMAL(18,6), 0) * coalesce(l.quantity, 0)) FROM (SELECT unnest(r.products) AS l))::DOUBLE AS line_sum
  FROM c WHERE len(r.products) > 0)
SELECT cart_id, total, line_sum, lines FROM s WHERE abs(total - line_sum) > 0.005
"""

REPEATED_CART_LINES_SQL = """
WITH c AS (SELECT DISTINCT r FROM (SELECT unnest(carts) AS r FROM cart_feed
                                    WHERE snapshot_id = (SELECT max(snapshot_id) FROM cart_feed))),
l AS (SELECT r, unnest(r.products) AS l FROM c)
SELECT r.id AS cart_id, l.id AS product_id, count(*) AS copies, sum(l.quantity)::BIGINT AS quantity
FROM l WHERE l.id IS NOT NULL GROUP BY r, l.id HAVING count(*) >= 2
"""


def json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user envelope serialised to JSON text as a column job; parsing the
    text back with the feed's schema gives the page's array unchanged."""
    from tidewater.sources.landing import JSON_OPTIONS

    env = read_feed(spark, tables_dir, USERS)
    return env.select("page_id", F.to_json(F.struct(F.col(USERS.array)), JSON_OPTIONS).alias("body"))


def parse_envelope_bodies(bodies: DataFrame, spec: EntitySpec) -> DataFrame:
    """Inverse of ``json_round_trip``: the array parsed back from ``body``."""
    from tidewater.sources.landing import JSON_OPTIONS
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(spec.array, T.ArrayType(spec.record))])
    return bodies.select("page_id", F.from_json("body", schema, JSON_OPTIONS).getField(spec.array).alias(spec.array))

"""Reports from stored sums against rebuilds, and against values worked out by hand."""

import datetime as dt

from tests.conftest import normalise
from tidewater.plans import increments
from tidewater.plans.reports import category_summary, user_summary
from tidewater.session import new_work_dir
from tidewater.specs import CARTS, PRODUCTS, USERS
from tidewater.tables import Warehouse

NOW = dt.datetime(2026, 6, 1)


def add(wh, users=(), products=(), lines=()):
    """Append rows to the clean tables: (id), (id, category) and (cart, user, product, quantity, total)."""
    spark = wh.spark
    rows = {
        USERS: [(u, "A", "B", "female", 30, "street", "city", "0123", NOW) for u in users],
        PRODUCTS: [(p, "name", kind, None, 60.0, NOW) for p, kind in products],
        CARTS: [(c, u, p, n, 1.0, total, NOW) for c, u, p, n, total in lines],
    }
    for spec, new in rows.items():
        wh.ensure(spec.table, spec.table_schema)
        if new:
            wh.append(spec.table, spark.createDataFrame(new, spec.table_schema))


def changed(wh, run):
    return {(r["report"], r["report_key"]): (r["total"], r["items"]) for r in increments.update_reports(wh, run, parts=4).collect()}


def test_changes_of_each_run(spark):
    wh = Warehouse(spark, new_work_dir(spark, "increments"))
    add(wh, [1, 2], [(1, "x"), (2, None)], [(1, 1, 1, 2, 10.0), (1, 1, 2, 1, 10.0), (2, 9, 5, 1, 7.0), (3, None, 1, None, None)])
    assert changed(wh, 1) == {
        ("user_summary", "1"): (20.0, 3), ("user_summary", "2"): (0.0, 0),
        ("category_summary", "x"): (10.0, 2), ("category_summary", None): (10.0, 1),
    }
    # User 9 and product 5 arrive after the line that names them.
    add(wh, [9], [(5, "x"), (6, "unsold")], [(4, 2, 2, 3, 5.0)])
    expected = {("user_summary", "9"): (7.0, 1), ("user_summary", "2"): (5.0, 3), ("category_summary", "x"): (17.0, 3), ("category_summary", None): (15.0, 4)}
    assert changed(wh, 2) == expected
    assert changed(wh, 2) == expected and wh.read(increments.CHANGES).count() == 8
    assert changed(wh, 3) == {}
    same_as_rebuilt(wh)


def same_as_rebuilt(wh):
    users, products, carts = (wh.read(s.table) for s in (USERS, PRODUCTS, CARTS))
    for now, rebuilt in ((increments.user_summary_table(wh, 4).read(), user_summary(users, carts)), (wh.read("category_summary_current"), category_summary(products, carts))):
        assert normalise(now.collect(), now.columns, {"last_updated"}) == normalise(rebuilt.collect(), rebuilt.columns, {"last_updated"})


def test_an_update_that_was_killed_is_made_good(spark, monkeypatch):
    wh = Warehouse(spark, new_work_dir(spark, "increments"))
    add(wh, [1], [(1, "x")], [(1, 1, 1, 2, 10.0)])

    def killed(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(increments, "stored_sums", killed)
    try:
        changed(wh, 1)
    except KeyboardInterrupt:
        monkeypatch.undo()
    add(wh, lines=[(2, 1, 1, 1, 4.0)])
    assert changed(wh, 2) == {("user_summary", "1"): (14.0, 3), ("category_summary", "x"): (14.0, 3)}
    same_as_rebuilt(wh)


def test_only_new_lines_are_read(spark):
    wh = Warehouse(spark, new_work_dir(spark, "increments"))
    add(wh, lines=[(1, 1, 1, 2, 10.0)])
    seen = []
    increments.add_sums(wh, "sums", wh.read(CARTS.table), lambda lines: seen.append(lines) or lines.select("user_id"))
    add(wh, lines=[(5, 1, 1, 2, 10.0)])
    increments.add_sums(wh, "sums", wh.read(CARTS.table), lambda lines: seen.append(lines) or lines.select("user_id"))
    assert [lines.count() for lines in seen] == [1, 1]
    assert "PushedFilters: [IsNotNull(cart_id), GreaterThan(cart_id,1)]" in seen[1]._jdf.queryExecution().toString()

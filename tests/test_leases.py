"""One writer at a time: runs that overlap, and runs that died."""

import threading
import time

import pytest

from tidewater.lease import Lease, LeaseLost
from tidewater.plans.runs import overlapping_runs
from tidewater.plans.state import loaded_tables, table_rows
from tidewater.session import new_work_dir


def test_holders_take_turns(spark):
    folder, inside, most = new_work_dir(spark, "lease"), [], []

    def work():
        with Lease(spark, folder, pause=0.01):
            inside.append(1)
            most.append(len(inside))
            time.sleep(0.05)
            inside.pop()

    threads = [threading.Thread(target=work) for _ in range(6)]
    [t.start() for t in threads]
    [t.join() for t in threads]
    assert most == [1] * 6


def test_a_dead_run_blocks_nobody(spark):
    folder = new_work_dir(spark, "lease")
    dead = Lease(spark, folder, lifetime=2)
    dead.__enter__()
    dead._ended.set()  # the run stops renewing, as if it had been killed
    began = time.monotonic()
    with Lease(spark, folder, lifetime=2) as lease:
        assert 1 < time.monotonic() - began < 20
        lease.confirm()
        with pytest.raises(LeaseLost):
            dead.confirm()


def test_overlapping_runs_load_every_row_once(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = overlapping_runs(spark, tables).collect()
    added = {name: sum(r["rows_added"] for r in rows if r["data_type"] == name) for name in ("users", "products", "carts")}
    assert added == {name: table_rows(load).count() for name, load in loaded_tables(spark, tables).items()}
    assert all(r["adding_runs"] == (r["rows_added"] > 0) for r in rows)

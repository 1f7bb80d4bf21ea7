"""Upserts without a mark against a plain replay of the snapshots."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tidewater.plans import upserts


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def latest_users(tables):
    """The users after each snapshot: its latest record of an id replaces the one before."""
    pages = pq.read_table(f"{tables}/user_feed.parquet").to_pylist()
    never, users, after = dt.datetime.min.replace(tzinfo=dt.timezone.utc), {}, []
    for snapshot in sorted({p["snapshot_id"] for p in pages}):
        best = {}
        for page in (p for p in pages if p["snapshot_id"] == snapshot):
            for place, record in enumerate(page["users"] or []):
                if record and (record["id"] or 0) > 0:
                    updated = record["updatedAt"] and record["updatedAt"].replace(tzinfo=dt.timezone.utc)
                    best[record["id"]] = max(best.get(record["id"], ((never, -1, -1), None)), ((updated or never, page["page_id"], place), record), key=lambda x: x[0])
        users = users | {i: record for i, (_, record) in best.items()}
        after.append(users)
    return after


def test_latest_users_are_stored(spark, tables, latest_users):
    found = {r["user_id"]: (r["first_name"], r["city"]) for r in upserts.upsert_latest_users(spark, tables).collect()}
    assert found == {i: (r["firstName"], (r["address"] or {}).get("city")) for i, r in latest_users[-1].items()}


def test_lookback_takes_everything_first(spark, tables, latest_users):
    rows = upserts.timestamp_lookback_increment(spark, tables).where("data_type = 'users'").orderBy("snapshot_id").collect()
    assert rows[0]["candidates"] == rows[0]["target_rows"] == len(latest_users[0])
    assert all(r["candidates"] <= r["target_rows"] <= len(users) for r, users in zip(rows, latest_users))

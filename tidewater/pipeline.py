"""The scheduled job, run once per snapshot: ensure tables, extract and land,
log, transform, load and rebuild reports.

Every stage is a Spark job over DataFrames; the driver only sequences the
runs and collects marks and row counts (one scalar per entity and stage).
Entities are isolated: a failing entity is logged FAILED with its message and
the others go on.  Loading the same snapshot again is a no-op because the
mark is taken from the stored target.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import batch_label
from tidewater.lease import Lease
from tidewater.operators.checks import enforce_required
from tidewater.operators.clean import clean_batch
from tidewater.operators.merge import merge_upsert, replace_groups
from tidewater.plans.reports import cart_details, category_summary, user_summary
from tidewater.plans.runlog import last_successful_run
from tidewater.sources.feeds import read_feed, unwrap
from tidewater.sources.landing import land_envelopes, read_landed
from tidewater.specs import ENTITIES, REPORT_TABLES, RUN_LOG, EntitySpec
from tidewater.tables import Warehouse

RUN_LOG_TABLE = "pipeline_metadata"


@dataclass
class EntityRun:
    snapshot_id: int
    data_type: str
    pages: int = 0
    records_seen: int = 0
    is_first_run: bool = True
    batch_label: str = ""
    landed_path: str | None = None
    mark_before: int = 0
    clean_rows: int = 0
    rows_loaded: int = 0
    status: str = "FAILED"
    error: str | None = None


@dataclass
class Pipeline:
    """One warehouse and raw zone below ``work_dir``."""

    spark: SparkSession
    work_dir: str
    strict: bool = False
    runs: list[EntityRun] = field(default_factory=list)
    reports: list[dict] = field(default_factory=list)
    entities: tuple[EntitySpec, ...] = ENTITIES
    null_counts: dict[str, dict[str, int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.wh = Warehouse(self.spark, f"{self.work_dir}/warehouse")
        self.raw_root = f"{self.work_dir}/raw"

    # -- setup ---------------------------------------------------------------

    def setup(self) -> None:
        """Create missing tables; existing ones are untouched."""
        self.wh.ensure(RUN_LOG_TABLE, RUN_LOG)
        for spec in self.entities:
            self.wh.ensure(spec.table, spec.table_schema)
            self.wh.ensure(spec.staging_table, spec.table_schema)

    # -- run log -------------------------------------------------------------

    def log(self, rows: list[tuple], part: str | None = None) -> None:
        """Append run-log rows (entity, time, time, status, count, message); those of a named part only once."""
        if rows:
            self.wh.append(RUN_LOG_TABLE, self.spark.createDataFrame(rows, RUN_LOG), part)

    def first_run_flags(self) -> dict[str, bool]:
        entities = self.spark.createDataFrame([(s.name,) for s in self.entities], "data_type string")
        rows = last_successful_run(self.wh.read(RUN_LOG_TABLE), entities).collect()
        return {r["data_type"]: bool(r["is_first_run"]) for r in rows}

    # -- stages --------------------------------------------------------------

    def extract(self, feeds: dict[str, DataFrame], snapshot_id: int, run_ts: dt.datetime) -> list[EntityRun]:
        """Land each entity's envelopes of this run and log EXTRACTED."""
        flags = self.first_run_flags()
        # Both possible labels of this run, formatted once in the session zone.
        labels = self.spark.range(1).select(
            batch_label(F.lit(run_ts).cast("timestamp"), F.lit(True)).alias("first"),
            batch_label(F.lit(run_ts).cast("timestamp"), F.lit(False)).alias("later"),
        ).first()
        out, log_rows = [], []
        for spec in self.entities:
            run = EntityRun(snapshot_id, spec.name, is_first_run=flags.get(spec.name, True))
            run.batch_label = labels["first"] if run.is_first_run else labels["later"]
            kind = "baseline" if run.is_first_run else "incremental"
            try:
                env = feeds[spec.name]
                run.landed_path, run.pages, run.records_seen = land_envelopes(
                    env, spec, self.raw_root, kind, run.batch_label
                )
                run.status = "EXTRACTED"
                log_rows.append((spec.name, run_ts, run_ts, "EXTRACTED", run.records_seen, None))
            except Exception as exc:  # one entity failing leaves the others running
                run.status, run.error = "FAILED", f"extract: {exc}"
                log_rows.append((spec.name, run_ts, run_ts, "FAILED", 0, run.error))
            out.append(run)
        self.log(log_rows)
        return out

    def transform(self, spec: EntitySpec, landed: DataFrame, run_ts: dt.datetime) -> tuple[int, DataFrame]:
        """The mark (read once from the target) and the clean batch."""
        mark = self.wh.max_key(spec.table, spec.key)
        records = unwrap(landed, spec)
        return mark, clean_batch(records, spec, F.lit(mark), F.lit(run_ts).cast("timestamp"))

    def store(self, spec: EntitySpec, name: str, batch: DataFrame) -> int:
        """Replace a table by a batch, count the nulls of its required columns
        in the same pass, and warn of them."""
        nulls = Observation(f"nulls_{name}")
        rows = self.wh.replace(name, batch.observe(nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in batch.columns]))
        if not rows:
            return 0
        self.null_counts[spec.name] = {c: int(n) for c, n in nulls.get.items()}
        if any(self.null_counts[spec.name].values()):
            logging.getLogger(__name__).warning("nulls in required columns of %s: %s", spec.table, self.null_counts[spec.name])
        return rows

    def load(self, spec: EntitySpec, batch: DataFrame, mark: int) -> int:
        """Empty target: overwrite it.  Otherwise stage the batch and upsert it
        on the key; when every staged key is above the mark (always so under
        the id rule) the upsert is a plain append.  The batch is computed once,
        and an empty one leaves the target as it is."""
        if self.strict:
            # A null in any required column aborts the write; the old version stays.
            batch = enforce_required(batch)
        if self.wh.is_empty(spec.table):
            return self.store(spec, spec.table, batch)
        staged = self.store(spec, spec.staging_table, batch)
        if not staged:
            return 0
        source = self.wh.read(spec.staging_table, spec.table_schema)
        low = source.agg(F.min(spec.key)).first()[0]
        if low is not None and low > mark:
            self.wh.append(spec.table, source)
            return staged
        target = self.wh.read(spec.table, spec.table_schema)
        merged = replace_groups(target, source, spec.key) if spec.explode else merge_upsert(target, source, spec.key)
        self.wh.replace(spec.table, merged)
        return staged

    def refresh_reports(self) -> list[dict]:
        """Rebuild user_summary, category_summary and cart_details in order;
        the first failure stops the rest."""
        users = self.wh.read("users_table")
        products = self.wh.read("products_table")
        carts = self.wh.read("carts_table")
        builders = {
            "user_summary": lambda: user_summary(users, carts),
            "category_summary": lambda: category_summary(products, carts),
            "cart_details": lambda: cart_details(carts),
        }
        done = []
        for name in REPORT_TABLES:
            rows = self.wh.replace(name, builders[name]())
            done.append({"report_name": name, "rows": rows})
        self.reports = done
        return done

    # -- one scheduled run ---------------------------------------------------

    def lease(self) -> Lease:
        """The right to write here, which one run has at a time."""
        return Lease(self.spark, f"{self.work_dir}/lease")

    def run_snapshot(self, feeds: dict[str, DataFrame], snapshot_id: int, run_ts: dt.datetime, reports: bool = True) -> list[EntityRun]:
        """Land and load one snapshot.  A run that starts while another is
        still going waits for it, and then finds nothing left to load."""
        with self.lease() as lease:
            return self._run_snapshot(lease, feeds, snapshot_id, run_ts, reports)

    def _run_snapshot(self, lease: Lease, feeds: dict[str, DataFrame], snapshot_id: int, run_ts: dt.datetime, reports: bool) -> list[EntityRun]:
        self.setup()
        runs = self.extract(feeds, snapshot_id, run_ts)
        log_rows = []
        for run, spec in zip(runs, self.entities):
            if run.status == "FAILED":
                continue
            try:
                landed = read_landed(self.spark, run.landed_path, spec.to_load)
                run.mark_before, batch = self.transform(spec, landed, run_ts)
                lease.confirm()
                run.rows_loaded = run.clean_rows = self.load(spec, batch, run.mark_before)
                run.status = "SUCCESS"
                log_rows.append((spec.name, run_ts, run_ts, "SUCCESS", run.rows_loaded, None))
            except Exception as exc:  # logged, and the other entities go on
                run.status, run.error, run.rows_loaded = "FAILED", f"load: {exc}", 0
                log_rows.append((spec.name, run_ts, run_ts, "FAILED", 0, run.error))
        self.log(log_rows)
        if reports:
            self.refresh_reports()
        self.runs.extend(runs)
        return runs

    def manifest(self) -> DataFrame:
        rows = [
            (r.snapshot_id, r.data_type, r.pages, r.records_seen, r.is_first_run, r.batch_label,
             r.mark_before, r.clean_rows, r.rows_loaded, r.status, r.error)
            for r in self.runs
        ]
        return self.spark.createDataFrame(
            rows,
            "snapshot_id bigint, data_type string, pages bigint, records_seen bigint, is_first_run boolean, "
            "batch_label string, mark_before bigint, clean_rows bigint, rows_loaded bigint, status string, error string",
        )


# ---------------------------------------------------------------------------
# Driving the job from the feed tables


def snapshot_plan(spark: SparkSession, tables_dir: str) -> list[tuple[int, dt.datetime]]:
    """Snapshots in order with their run time (earliest fetch over the three
    feeds, to the second).  One row per run comes back to the driver."""
    parts = [read_feed(spark, tables_dir, s).select("snapshot_id", "fetched_at") for s in ENTITIES]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    rows = (
        union.groupBy("snapshot_id")
        .agg(F.date_trunc("second", F.min("fetched_at")).alias("run_ts"))
        .orderBy("snapshot_id")
        .collect()
    )
    return [(int(r["snapshot_id"]), r["run_ts"]) for r in rows]


def snapshot_feeds(spark: SparkSession, tables_dir: str, snapshot_id: int) -> dict[str, DataFrame]:
    """The pages one run fetched, per entity (a literal filter on the scan)."""
    return {
        s.name: read_feed(spark, tables_dir, s).where(F.col("snapshot_id") == F.lit(snapshot_id)) for s in ENTITIES
    }


def run_all_snapshots(spark: SparkSession, tables_dir: str, work_dir: str, upto: int | None = None, reports: bool = True, entities: tuple[EntitySpec, ...] = ENTITIES) -> Pipeline:
    """Run the job for every snapshot in order; reports need all entities."""
    pipe = Pipeline(spark, work_dir, entities=entities)
    for snapshot_id, run_ts in snapshot_plan(spark, tables_dir):
        if upto is not None and snapshot_id > upto:
            break
        pipe.run_snapshot(snapshot_feeds(spark, tables_dir, snapshot_id), snapshot_id, run_ts, reports=reports)
    return pipe

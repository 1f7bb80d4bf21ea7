"""Physical plans: marks are broadcast, reports stay in the JVM, filters and
column pruning reach the scans."""

from tidewater.plans import loads, reports


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_report_plan_broadcasts_marks_and_reads_few_fields(spark, data_root, capsys):
    text = _plan(reports.category_sales_by_line_job(spark, f"{data_root}/sf0.01"), capsys)
    assert "BroadcastExchange" in text
    assert "Generate" in text
    for python_stage in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_stage not in text
    for unused in ("description", "stock", "title", "discountedTotal"):
        assert unused not in text


def test_newest_snapshot_filter_reaches_the_scan(spark, data_root, capsys):
    text = _plan(loads.clean_carts_job(spark, f"{data_root}/sf0.01"), capsys)
    assert "PushedFilters: [IsNotNull(snapshot_id), EqualTo(snapshot_id," in text

"""Snapshot replacement, exports read back, the view catalog and quantiles.

Hand-built rows here (deal names, ids, amounts) are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest

from dealbook.operators import entities, snapshots
from dealbook.plans import catalog, exports, jobs, refresh
from dealbook.plans.store import TableStore
from dealbook.sources.tables import CrmTables
from tests.helpers import deal, records_frame, snapshots_frame
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_snapshot_replaces_only_its_date(spark, folder, scratch):
    before = CrmTables(spark, folder).snapshots
    after = jobs.snapshot_open_deals(spark, folder, as_of="2027-01-05", output=scratch)
    other = after.where("snapshot_date <> DATE'2027-01-05'")
    assert sorted(map(tuple, other.collect())) == sorted(map(tuple, before.collect()))
    open_deals = entities.deals(CrmTables(spark, folder).records).where("is_open").count()
    assert after.where("snapshot_date = DATE'2027-01-05'").count() == open_deals


def test_snapshot_rerun_with_no_open_deals_empties_the_date(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store-empty"))
    store.write(refresh.HISTORY, snapshots_frame(spark, [
        (dt.date(2027, 1, 4), "d1", "n", "Trial", "P", 1.0, 50.0, None, "A"),
        (dt.date(2027, 1, 5), "d1", "n", "Trial", "P", 1.0, 50.0, None, "A")]))
    store.write("records", records_frame(spark, [deal("d1", Stage="Closed Won")]))
    refresh.snapshot_open_deals(store, "2027-01-05")
    got = refresh.snapshot_open_deals(store, "2027-01-05").collect()
    assert [r.snapshot_date for r in got] == [dt.date(2027, 1, 4)]
    store.write("records", records_frame(spark, [deal("d2", Stage="Trial")]))
    again = refresh.snapshot_open_deals(store, "2027-01-05")
    assert sorted((r.snapshot_date, r.deal_id) for r in again.collect()) == [
        (dt.date(2027, 1, 4), "d1"), (dt.date(2027, 1, 5), "d2")]


def test_snapshot_rejects_a_bad_date():
    with pytest.raises(ValueError):
        snapshots.parse_as_of("2027-13-01")
    with pytest.raises(ValueError):
        snapshots.parse_as_of(20270105)


def test_snapshot_summary_of_an_empty_date_is_zero(spark, folder):
    row = jobs.snapshot_summary(spark, folder, as_of="1999-01-01").first()
    assert (row.open_deals, row.value_inr, row.value_cr) == (0, 0.0, 0.0)


def test_csv_export_round_trips_awkward_text(spark, scratch):
    name = "  Zürich – \"Q\", ltd\nline2 "
    recs = records_frame(spark, [deal("1", Deal_Name=name, Stage="Trial")])
    views = {"v_deals": entities.deals(recs)}
    out = os.path.join(scratch, "csv")
    counts = exports.export_csv(views, out).collect()
    assert [(r.view, r.rows) for r in counts] == [("v_deals", 1)]
    back = exports.read_csv_export(spark, out, "v_deals", views["v_deals"].schema).first()
    assert back.deal_name == name and back.stage == "Trial"


def test_exports_never_overwrite(spark, scratch):
    recs = records_frame(spark, [deal("1", Stage="Trial")])
    out = os.path.join(scratch, "csv-twice")
    exports.export_csv({"v_deals": entities.deals(recs)}, out)
    with pytest.raises(Exception):
        exports.export_csv({"v_deals": entities.deals(recs)}, out)
    assert exports.read_csv_export(spark, out, "v_deals", entities.deals(recs).schema).count() == 1


def test_csv_export_validates_names_before_writing(spark, folder, scratch):
    out = os.path.join(scratch, "csv-bad")
    with pytest.raises(ValueError, match="unknown view"):
        jobs.export_views_csv(spark, folder, names=["v_deals", "v_nope"], output=out)
    assert not os.path.exists(out)


def test_exports_match_view_row_counts(spark, folder, scratch):
    counts = {r.view: r.rows for r in jobs.view_row_counts(spark, folder).collect()}
    assert set(counts) == set(catalog.VIEW_NAMES)
    written = {r.view: r.rows for r in
               jobs.export_views_csv(spark, folder, output=os.path.join(scratch, "all")).collect()}
    assert written == counts


def test_json_documents_read_back_with_nulls(spark, folder, scratch):
    out = os.path.join(scratch, "json")
    docs = {r.document: r.rows for r in jobs.export_reports_json(spark, folder, output=out).collect()}
    assert len(docs) == 11
    [run] = [d for d in os.listdir(out) if d.startswith("export_json-")]
    base = os.path.join(out, run)
    fiscal = spark.read.json(os.path.join(base, "bookings_fiscal"))
    assert fiscal.count() == docs["bookings_fiscal"]
    first = next(f for f in os.listdir(os.path.join(base, "v_deals")) if f.endswith(".json"))
    with open(os.path.join(base, "v_deals", first), encoding="utf-8") as fh:
        line = json.loads(fh.readline())
    assert "hold_reason" in line and isinstance(line["is_won"], (bool, type(None)))
    manifest = spark.read.json(os.path.join(base, "manifest")).first()
    assert manifest.currency == "INR" and manifest.fiscal_year == "April-March"


def test_view_rows_cap_and_errors(spark, folder):
    views = catalog.build_views(*(getattr(CrmTables(spark, folder), t)
                                  for t in ("records", "users", "snapshots")))
    assert catalog.view_rows(views, "v_deals", 5).count() == 5
    assert catalog.view_rows(views, "v_deals", 10 ** 9).count() == views["v_deals"].count()
    with pytest.raises(ValueError, match="v_deals"):
        catalog.view_rows(views, "v_missing")
    with pytest.raises(ValueError):
        catalog.view_rows(views, "v_deals", -1)


def test_register_views_is_repeatable(spark, folder):
    first = sorted(r.view_name for r in jobs.register_views(spark, folder).collect())
    again = sorted(r.view_name for r in jobs.register_views(spark, folder).collect())
    assert first == again == sorted(catalog.VIEW_NAMES)
    n = spark.sql("SELECT count(*) AS n FROM v_deals").first().n
    assert n == jobs.typed_deals(spark, folder).count()


def test_adhoc_sql_refuses_statements(spark, folder, scratch):
    out = os.path.join(scratch, "written-by-sql")
    write = f"INSERT OVERWRITE DIRECTORY '{out}' USING parquet SELECT 1 AS a"
    for sql in ("DROP VIEW v_deals", f"WITH x AS (SELECT 1) {write}", f"FROM v_users {write}", ""):
        with pytest.raises(ValueError):
            jobs.adhoc_sql(spark, folder, sql=sql)
    assert not os.path.exists(out)
    rows = jobs.adhoc_sql(spark, folder, sql="SELECT count(*) AS n FROM crm_records").first()
    assert rows.n == CrmTables(spark, folder).records.count()


def test_metadata_report_agrees_with_parts(spark, folder):
    meta = jobs.metadata_report(spark, folder).first()
    depth = jobs.snapshot_depth(spark, folder).first()
    assert (meta.days, meta.first_day, meta.last_day) == tuple(depth)
    assert [s.module for s in meta.last_sync] == sorted(s.module for s in meta.last_sync)
    assert meta.row_counts == {r.view: r.rows for r in jobs.view_row_counts(spark, folder).collect()}


def test_quantiles_are_within_rank_error(spark, folder):
    deals = [r for r in jobs.typed_deals(spark, folder).collect()
             if r.is_won and r.closing_date is not None and r.amount_inr is not None]
    by_year = {}
    for r in deals:
        by_year.setdefault(r.fiscal_year, []).append(r.amount_inr)
    for row in jobs.deal_size_quantiles(spark, folder).collect():
        values = sorted(by_year[row.fiscal_year])
        n = len(values)
        assert row.amounts == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_won_reconciliation_law(spark, folder):
    rows = {r.measure: r.deals for r in jobs.won_reconciliation(spark, folder).collect()}
    assert rows["all_won"] == rows["won_undated"] + rows["booked"]


def test_live_records_rejects_unknown_modules(spark, folder):
    with pytest.raises(ValueError):
        jobs.live_records(spark, folder, modules=["Tasks", "tasks"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_row_counts_equal_counting_each_view(spark, scale):
    t = CrmTables(spark, data_dir(scale))
    views = catalog.build_views(t.records, t.users, t.snapshots)
    direct = {r.view: r.rows for r in catalog.view_row_counts(views).collect()}
    fast = {r.view: r.rows for r in catalog.table_row_counts(t.records, t.users, t.snapshots).collect()}
    assert fast == direct


def test_ordered_report_by_name(spark, folder):
    t = CrmTables(spark, folder)
    deals = entities.deals(t.records)
    got = catalog.ordered_report("bookings_monthly", deals, t.snapshots, pipeline="Advisory")
    months = [r.closing_month for r in got.collect()]
    assert months == sorted(months) and {r.pipeline for r in got.collect()} == {"Advisory"}
    totals = catalog.ordered_report("bookings_monthly", deals, t.snapshots, pipeline="")
    assert totals.columns == ["closing_month", "fiscal_year", "deals_won", "revenue_inr"]
    reps = [r.revenue_inr for r in catalog.ordered_report("reps", deals, t.snapshots).collect()]
    present = [r for r in reps if r is not None]
    assert present == sorted(present, reverse=True) and reps[:len(present)] == present
    with pytest.raises(ValueError, match="bookings_fiscal"):
        catalog.ordered_report("nope", deals, t.snapshots)

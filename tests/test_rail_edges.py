"""Waybill and leg operators on small made-up records and legs."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from wayline.operators import legs as L
from wayline.operators import waybills as W
from wayline.plans.rail import fixed_width_to_tsv, run_load_waybills, write_flow_reports

FIELDS = {f.name: f for f in W.WAYBILL_LAYOUT}


def record(**values):
    """A made-up 900-character record; unspecified numbers are zeros, text is 'X'."""
    parts = []
    for f in W.WAYBILL_LAYOUT:
        if f.name in values:
            v = str(values[f.name])
        elif f.nullable:
            v = ""
        else:
            v = "0" if f.kind != "s" else "X"
        parts.append(v.rjust(f.width, "0") if f.kind != "s" and v else v.ljust(f.width))
    text = "".join(parts)
    assert len(text) == W.RECORD_LENGTH
    return text


def frame(spark, recs):
    return spark.createDataFrame([(i + 1, "wb.txt", r) for i, r in enumerate(recs)],
                                 "record_id bigint, file_name string, record string")


def test_layout_reproduces_published_positions():
    assert len(W.WAYBILL_LAYOUT) == 238 and len(W.KEY_FIELDS) == 37
    assert FIELDS["orig_rr_alpha"].start == 318 and FIELDS["junc_state_1"].start == 542
    assert FIELDS["expanded_total_revenue"].spark_type == "bigint"


def test_record_checks_and_types(spark):
    good = record(orig_rr_alpha="CPUS", expanded_total_revenue="9999999999", rr_dist_1="12.5",
                  car_initials="É\tX", bridge_1_rr="")
    recs = [
        good,
        good[:899],
        record(serial_num="12a456"),
        good[:0] + " " * 6 + good[6:],
        good + "trailing bytes are ignored",
    ]
    checked = {r.record_id: r for r in W.check_records(frame(spark, recs)).collect()}
    assert checked[1].reasons == [] and checked[5].reasons == []
    assert checked[2].reasons == ["short_record"]
    assert checked[3].reasons == ["serial_num:not_number"]
    assert checked[4].reasons == ["serial_num:missing"]
    row = checked[1]
    assert row.expanded_total_revenue == 9999999999 and row.rr_dist_1 == 12.5
    assert row.car_initials == "É\tX" and row.bridge_1_rr is None and row.tofc_initial is None
    assert row.waybill_identifier is None and row.car_owners_mark is None


@settings(max_examples=10, deadline=None)
@given(st.integers(0, 999999), st.integers(0, 9999999999), st.text(alphabet="ABCXYZ", min_size=1, max_size=4))
def test_fixed_width_round_trip(spark, serial, revenue, rr):
    rec = record(serial_num=serial, expanded_total_revenue=revenue, orig_rr_alpha=rr)
    row = W.check_records(frame(spark, [rec])).first()
    assert (row.serial_num, row.expanded_total_revenue, row.orig_rr_alpha) == (serial, revenue, rr)


def test_key_fields_reject_tabs_and_short_records(spark):
    recs = [record(), record(orig_splc="12\t456"), record()[:100]]
    rows = {r.record_id: r.rejected for r in W.key_field_rows(frame(spark, recs)).collect()}
    assert rows == {1: False, 2: True, 3: True}


def test_remap_is_idempotent_and_audited(spark):
    recs = [record(orig_rr_alpha="CPUS", intrchng_rr_1_alpha="CNUS", term_rr_alpha="KCSM"),
            record(orig_rr_alpha="CPUS", term_rr_alpha="cpus")]
    accepted = W.accepted_records(W.check_records(frame(spark, recs)))
    once = W.remap_carriers(accepted)
    twice = W.remap_carriers(once)
    cols = ["record_id"] + W.CARRIER_COLUMNS
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))
    first = once.filter("record_id = 1").first()
    assert (first.orig_rr_alpha, first.intrchng_rr_1_alpha, first.term_rr_alpha) == ("CPRS", "CN", "KCS")
    audit = {(r.column_name, r.old_code): (r.new_code, r.rows) for r in W.remap_audit(accepted).collect()}
    assert audit == {("orig_rr_alpha", "CPUS"): ("CPRS", 2), ("intrchng_rr_1_alpha", "CNUS"): ("CN", 1),
                     ("term_rr_alpha", "KCSM"): ("KCS", 1)}


def test_load_job_writes_table_rejects_and_audit(spark, scratch_dir):
    recs = [record(orig_rr_alpha="CPUS", serial_num=1), record(orig_rr_alpha="BNSF", serial_num=2), record()[:10]]
    run_load_waybills(frame(spark, recs), "loaded_waybills", scratch_dir)
    table = spark.table("loaded_waybills")
    assert sorted((r.serial_num, r.orig_rr_alpha) for r in table.collect()) == [(1, "CPRS"), (2, "BNSF")]
    assert [r.reasons for r in spark.read.json(f"{scratch_dir}/records").collect()] == [["short_record"]]
    audit = spark.read.json(f"{scratch_dir}/remap_audit").first()
    assert (audit.column_name, audit.old_code, audit.new_code, audit.rows) == ("orig_rr_alpha", "CPUS", "CPRS", 1)


def test_flow_totals_options(spark):
    recs = [record(orig_rr_alpha=rr, orig_splc="111111", dest_splc="222222", expanded_tons=tons, expanded_carloads=cars)
            for rr, tons, cars in (("AA", 10, 1), ("AA", 20, 2), ("BB", 40, 4))]
    loaded = W.accepted_records(W.check_records(frame(spark, recs)))

    def totals(**options):
        return {r.railroad: (r.total, r.waybills) for r in W.flow_totals(loaded, **options).collect()}

    assert totals() == {"AA": (30, 2), "BB": (40, 1)}
    assert totals(measure="expanded_carloads") == {"AA": (3, 2), "BB": (4, 1)}
    assert totals(railroads=["BB"]) == {"BB": (40, 1)}
    assert totals(predicate="expanded_tons > 10") == {"AA": (20, 1), "BB": (40, 1)}


def test_junction_override_and_dates(spark):
    recs = [record(intrchng_1_rule_260="PTL", junc_state_1="SK", intrchng_2_rule_260="PTL",
                   junc_state_2="IL", waybill_date="02302015", acct_period="122014",
                   deregulation_date="00000000"),
            record(waybill_date="12312014", acct_period="022015", deregulation_date="19870315")]
    accepted = W.accepted_records(W.check_records(frame(spark, recs)))
    r = W.override_junction_rules(accepted).filter("record_id = 1").first()
    assert (r.intrchng_1_rule_260, r.intrchng_2_rule_260, r.intrchng_3_rule_260) == ("NPTL", "PTL", None)
    dates = {d.record_id: d for d in W.waybill_dates(accepted).collect()}
    assert dates[1].waybill_date is None and str(dates[1].acct_period) == "2014-12-01"
    assert dates[1].deregulation_date is None
    assert (str(dates[2].waybill_date), str(dates[2].deregulation_date)) == ("2014-12-31", "1987-03-15")


def legs_frame(spark):
    rows = [
        (1, "AA", "o1", "d1", 10, 100.0, 0.0),      # no flow
        (2, "AA", "o1", "d2", 5, 100.0, 115.0),     # exactly the tolerance: passes
        (3, "AA", "o1", "d3", 7, 100.0, 115.5),     # mismatch
        (4, "AA", "o1", "d4", None, None, 300.0),   # no waybill miles: never mismatch
        (5, "BB", "o2", "d1", 3, 0.0, None),        # NULL flow: no flow
        (6, "ZZ", "o3", "d1", 9, 50.0, 0.0),        # not on the roster
        (7, "BB", "o2", "d5", 3, 100.0, 80.0),      # mismatch, ties 3*20 = 60
    ]
    legs = spark.createDataFrame(rows, "leg_id bigint, railroad string, orig_splc_or_rule260 string, "
                                 "dest_splc_or_rule260 string, freq bigint, wb_median_miles double, "
                                 "flow_dist_miles double")
    roster = spark.createDataFrame([(1, "AA", 0), (2, "BB", 0), (3, "CC", 0)],
                                   "position int, railroad string, freq bigint")
    return legs, roster


def test_flags_overview_worst_and_roster(spark):
    legs, roster = legs_frame(spark)
    flags = {r.leg_id: r.flag for r in L.flag_legs(legs, roster).collect()}
    assert flags == {1: "no_flow", 3: "mismatch", 5: "no_flow", 7: "mismatch"}
    pct = {r.leg_id: r.flag for r in L.flag_legs(legs, roster, mode="percent").collect()}
    assert pct == {1: "no_flow", 3: "mismatch", 5: "no_flow", 7: "mismatch"}
    over = {r.railroad: r for r in L.flow_overview(legs, roster).collect()}
    assert (over["AA"].legs, over["AA"].freq, over["AA"].no_flow_freq) == (4, 22, 10)
    assert abs(over["AA"].pct_mismatch_freq - 100 * 7 / 22) < 1e-12
    assert (over["CC"].legs, over["CC"].pct_no_flow_legs) == (0, 0.0)
    worst = [(r.flag, r.rank, r.leg_id) for r in L.worst_legs(L.flag_legs(legs, roster), n=1).collect()]
    assert sorted(worst) == [("mismatch", 1, 3), ("no_flow", 1, 1)]
    lookup = sorted((r.position, r.leg_id) for r in L.legs_for_roster(legs, roster).collect())
    assert lookup == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 5), (2, 7), (3, None)]


def _read_parts(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts).splitlines()


def test_report_files(spark, scratch_dir):
    legs, roster = legs_frame(spark)
    write_flow_reports(legs, roster, f"{scratch_dir}/overview", f"{scratch_dir}/flagged")
    lines = _read_parts(f"{scratch_dir}/overview")
    assert lines[0].startswith("Statistics,Overall") and lines[1].startswith("Railroad,Number of Legs")
    assert [ln.split(",")[0] for ln in lines[2:]] == ["AA", "BB", "CC"]
    flagged = _read_parts(f"{scratch_dir}/flagged")
    assert flagged[0] == ",".join(L.FLAGGED_HEADER) and len(flagged) == 5
    n = fixed_width_to_tsv(frame(spark, [record(), record(orig_splc="1\t3"), record()]), f"{scratch_dir}/tsv")
    tsv = _read_parts(f"{scratch_dir}/tsv")
    assert n == 2 and tsv[0].split("\t") == W.KEY_FIELDS and len(tsv) == 3

"""Crash and state-code loading on small made-up lines."""

from wayline.operators import crashes as C
from wayline.plans.crashes import run_load_crashes

NAMES = [f.name for f in C.CRASH_SPEC]


def crash_line(**values):
    """A made-up crash line; unspecified numbers are 1, text is 'X'."""
    out = []
    for f in C.CRASH_SPEC:
        if f.name in values:
            out.append(str(values[f.name]))
        elif f.kind == "decimal":
            out.append("41.500000")
        elif f.kind == "text":
            out.append("X")
        else:
            out.append("1")
    return ",".join(out)


def frame(spark, lines):
    rows = [(i + 1, "accident.csv", i + 1, ln) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_spec_and_checks(spark):
    lines = [
        ",".join(NAMES),                                         # header, skipped
        crash_line(YEAR=2015, MONTH=2, DAY=28, HOUR=23, MINUTE=59, TWAY_ID2=""),
        crash_line(PEDS=256, MILEPT="", LATITUDE="1234.5", SCH_BUS="2"),
        crash_line(TWAY_ID="Y" * 31, HOUR="x1"),
        crash_line() + ",extra",
        crash_line(LATITUDE="-77.7777", LONGITUD="777.7777"),
    ]
    checked = {r.line_no: r for r in C.check_crash_lines(frame(spark, lines)).collect()}
    assert 1 not in checked
    assert checked[2].reasons == [] and checked[2].tway_id2 == ""
    assert checked[3].reasons == ["LATITUDE:range", "MILEPT:not_null", "PEDS:range", "SCH_BUS:type"]
    assert checked[4].reasons == ["HOUR:type", "TWAY_ID:length"]
    assert checked[5].reasons == ["field_count"]
    assert checked[6].reasons == [] and float(checked[6].longitud) == 777.7777
    assert str(checked[2].crash_datetime) == "2015-02-28 23:59:00"


def test_crash_datetime_guard(spark):
    cases = {
        (2015, 2, 30, 1, 1): None, (2015, 1, 1, 24, 0): None, (2015, 1, 1, 1, 60): None,
        (2016, 1, 1, 1, 1): None, (2015, 1, 1, 99, 99): None, (2015, 12, 31, 0, 0): "2015-12-31 00:00:00",
    }
    lines = [crash_line(YEAR=y, MONTH=m, DAY=d, HOUR=h, MINUTE=mi) for (y, m, d, h, mi) in cases]
    got = [r.crash_datetime for r in C.loaded_crashes(C.check_crash_lines(frame(spark, [""] + lines)))
           .orderBy("year", "month", "day", "hour", "minute").collect()]
    want = [cases[k] for k in sorted(cases)]
    assert [None if g is None else str(g) for g in got] == want


def test_state_codes_keep_blanks_and_duplicates(spark):
    lines = spark.createDataFrame(
        [(1, "1,Alabama"), (2, "56,Wyoming   "), (3, "43, Territory Pending "), (4, "43,Again"),
         (5, "x,Bad"), (6, "9,A name longer than twenty"), (7, "1,Two,Fields")],
        "line_no int, line string")
    checked = C.check_state_lines(lines)
    states = sorted((r.code, r.statename) for r in C.loaded_states(checked).collect())
    assert states == [(1, "Alabama"), (43, " Territory Pending "), (43, "Again"), (56, "Wyoming   ")]
    rejects = {r.line_no: r.reasons for r in C.state_rejects(checked).collect()}
    assert rejects == {5: ["CODE:type"], 6: ["STATENAME:length"], 7: ["field_count"]}
    crashes = C.loaded_crashes(C.check_crash_lines(frame(spark, ["h", crash_line(STATE=43),
                                                                  crash_line(STATE=99)])))
    named = sorted((r.state, r.statename or "") for r in C.with_state_name(crashes, C.loaded_states(checked)).collect())
    assert named == [(43, " Territory Pending "), (43, "Again"), (99, "")]
    counts = {r.state: r.statename for r in C.counts_by_state(crashes, C.loaded_states(checked)).collect()}
    assert counts == {43: " Territory Pending ", 99: None}


def test_load_job_replaces_tables(spark, scratch_dir):
    crash_lines = frame(spark, ["h", crash_line(), crash_line(PEDS=300)])
    state_lines = spark.createDataFrame([(1, "1,Alabama")], "line_no int, line string")
    for _ in range(2):
        run_load_crashes(spark, crash_lines, state_lines, "crash_table_test", "state_table_test",
                         f"{scratch_dir}/rejects")
    assert spark.table("crash_table_test").count() == 1
    assert spark.table("state_table_test").count() == 1
    assert spark.read.json(f"{scratch_dir}/rejects/crashes").count() == 1

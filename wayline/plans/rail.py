"""Queries and jobs over rail waybills and routed legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import legs as L
from wayline.operators import network as N
from wayline.operators import waybills as W
from wayline.operators.storage import stored
from wayline.sinks.files import write_json_lines, write_with_header_rows
from wayline.sinks.tables import replace_table
from wayline.tables import read_table


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.check_records(read_table(spark, data_dir, "waybill_records"))


def load_waybills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted waybill records: record_id, file_name and 238 typed fields."""
    return W.accepted_records(_checked(spark, data_dir))


def waybill_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.record_rejects(_checked(spark, data_dir))


def waybill_key_fields_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = W.key_field_rows(read_table(spark, data_dir, "waybill_records"))
    return rows.filter(~F.col("rejected")).drop("rejected")


def waybill_carrier_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.remap_carriers(load_waybills(spark, data_dir)).select("record_id", *W.CARRIER_COLUMNS)


def carrier_remap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.remap_audit(load_waybills(spark, data_dir))


def junction_rule_override(spark: SparkSession, data_dir: str) -> DataFrame:
    changed = W.override_junction_rules(load_waybills(spark, data_dir))
    return changed.select("record_id", *[f"intrchng_{i}_rule_260" for i in range(1, 8)])


def waybill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.waybill_dates(load_waybills(spark, data_dir))


def waybill_flow_totals(spark: SparkSession, data_dir: str, measure: str = "expanded_tons",
                        railroads: list[str] | None = None, predicate: str | None = None) -> DataFrame:
    cleaned = W.remap_carriers(load_waybills(spark, data_dir))
    return W.flow_totals(cleaned, measure, railroads, predicate)


def waybill_legs(spark: SparkSession, data_dir: str, railroads: list[str] | None = None,
                 predicate: str | None = None) -> DataFrame:
    """Legs by railroad, origin and destination, over an optional railroad list and SQL predicate on waybills."""
    cleaned = W.remap_carriers(load_waybills(spark, data_dir))
    moves = N.waybill_moves(cleaned.filter(F.expr(predicate)) if predicate else cleaned)
    return N.leg_totals(moves.filter(F.col("railroad").isin(list(railroads))) if railroads else moves)


def _network(spark, data_dir):
    return read_table(spark, data_dir, "rail_links"), read_table(spark, data_dir, "rail_stations")


def route_waybills_on_network(spark: SparkSession, data_dir: str, railroads: list[str] | None = None,
                              predicate: str | None = None) -> DataFrame:
    """The leg table with the distance that each leg takes on its railroad's network."""
    return N.route_legs(waybill_legs(spark, data_dir, railroads, predicate), *_network(spark, data_dir))


def rail_link_tonnage(spark: SparkSession, data_dir: str, railroads: list[str] | None = None,
                      predicate: str | None = None) -> DataFrame:
    """Legs and tons that each railroad carries over each link."""
    return N.link_loads(waybill_legs(spark, data_dir, railroads, predicate), *_network(spark, data_dir))


def rail_network_check(spark: SparkSession, data_dir: str, all_railroads: bool = False) -> DataFrame:
    """Separate parts of the network of every railroad on waybills, or of all railroads."""
    links, stations = _network(spark, data_dir)
    railroads = N.waybill_railroads(W.remap_carriers(load_waybills(spark, data_dir)))
    if all_railroads:
        railroads = railroads.union(links.select(F.explode("railroads")).dropna()).distinct()
    return N.network_islands(railroads, links, stations)


def _legs(spark, data_dir):
    return read_table(spark, data_dir, "route_legs"), read_table(spark, data_dir, "railroad_roster")


def flag_route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.flag_legs(*_legs(spark, data_dir))


def flag_route_legs_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.flag_legs(*_legs(spark, data_dir), mode="percent")


def flow_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.flow_overview(*_legs(spark, data_dir))


def worst_flagged_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.worst_legs(L.flag_legs(*_legs(spark, data_dir)))


def legs_for_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.legs_for_roster(*_legs(spark, data_dir))


# ---------------------------------------------------------------- jobs

def run_load_waybills(records: DataFrame, table: str, rejects_dir: str,
                      replace: bool = True) -> DataFrame:
    """Cut, type and clean waybill records into ``table``.

    Invalid records go to ``rejects_dir/records``; the carrier remap is
    applied in one projection and its audit written to
    ``rejects_dir/remap_audit``.  Records are checked once and stored for the
    three outputs.  Returns the audit.
    """
    checked = stored(W.check_records(records))
    accepted = W.accepted_records(checked)
    audit = W.remap_audit(accepted)
    replace_table(W.remap_carriers(accepted), table, replace=replace)
    write_json_lines(W.record_rejects(checked), f"{rejects_dir}/records")
    write_json_lines(audit, f"{rejects_dir}/remap_audit")
    return audit


def fixed_width_to_tsv(records: DataFrame, path: str, rejects_path: str | None = None) -> int:
    """Write the 37 key fields as a tab-delimited file with a header.

    Short records and records with a tab in a key field go to ``rejects_path``
    instead, as JSON lines with the reason.
    Returns the number of records written, counted while writing.
    """
    from pyspark.sql import Observation

    rows = W.key_field_rows(records)
    kept = rows.filter(~F.col("rejected")).select(*W.KEY_FIELDS)
    seen = Observation("tsv")
    counted = kept.observe(seen, F.count(F.lit(1)).alias("records"))
    write_with_header_rows(counted, [W.KEY_FIELDS], path, delimiter="\t", quoting=False)
    if rejects_path:
        short = F.length("record") < W.RECORD_LENGTH
        rejected = W.key_field_rows(records.withColumn(
            "record_id", F.struct("record_id", F.when(short, "short_record").otherwise("tab_in_field").alias("reason"))))
        write_json_lines(rejected.filter("rejected").select("record_id.*"), rejects_path)
    return int(seen.get["records"])


def write_flow_reports(legs: DataFrame, roster: DataFrame, overview_path: str, flagged_path: str,
                       tolerance: float = L.DEFAULT_TOLERANCE, mode: str = "miles") -> None:
    """Overview CSV (two header rows, roster order) and flagged-leg CSV."""
    overview = L.flow_overview(legs, roster, tolerance, mode)
    cols = ["railroad", "legs", "freq", "no_flow_legs", "pct_no_flow_legs", "no_flow_freq",
            "pct_no_flow_freq", "mismatch_legs", "pct_mismatch_legs", "mismatch_freq",
            "pct_mismatch_freq"]
    write_with_header_rows(overview.select("position", *cols), L.OVERVIEW_HEADER_ROWS,
                           overview_path, order_col="position")
    flagged = L.flag_legs(legs, roster, tolerance, mode).select(
        "railroad", "orig_splc_or_rule260", "dest_splc_or_rule260", "freq", "wb_median_miles",
        "flow_dist_miles")
    write_with_header_rows(flagged, [L.FLAGGED_HEADER], flagged_path)


def write_leg_table(waybills: DataFrame, table: str, replace: bool = True) -> None:
    """Store the legs of cleaned waybills as ``table``, the input of routing and distance reports."""
    replace_table(N.leg_totals(N.waybill_moves(waybills)), table, replace=replace)


# ---------------------------------------------------------------- reference SQL

def _sql_waybill_field(f: W.WaybillField) -> tuple[str, str | None]:
    v = f"trim(substring(record, {f.start}, {f.width}), ' ')"
    if f.kind == "s":
        return (f"CASE WHEN {v} = '' THEN NULL ELSE {v} END" if f.nullable else v), None
    pattern = "^[0-9]+$" if f.kind == "i" else r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
    sql_type = "DOUBLE" if f.kind == "f" else ("BIGINT" if f.width >= 10 else "INTEGER")
    ok = f"regexp_matches({v}, '{pattern}')"
    missing = "NULL" if f.nullable else f"'{f.name}:missing'"
    return (f"CASE WHEN {ok} THEN CAST({v} AS {sql_type}) END",
            f"CASE WHEN {v} = '' THEN {missing} WHEN NOT {ok} THEN '{f.name}:not_number' END")


def _sql_checked_waybills() -> str:
    typed, codes = [], []
    for f in W.WAYBILL_LAYOUT:
        t, c = _sql_waybill_field(f)
        typed.append(f"{t} AS {f.name}")
        if c:
            codes.append(c)
    reasons = (f"CASE WHEN length(record) < {W.RECORD_LENGTH} THEN ['short_record'] "
               f"ELSE list_sort(list_distinct([{', '.join(codes)}])) END")
    return f"SELECT record_id, file_name, {', '.join(typed)}, {reasons} AS reasons FROM waybill_records"


_SQL_ACCEPTED = f"accepted AS (SELECT * FROM ({_sql_checked_waybills()}) WHERE len(reasons) = 0)"


def _sql_remap(col: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in W.CARRIER_REMAP.items())
    return f"CASE {col} {whens} ELSE {col} END"


WAYBILL_REJECTS_SQL = (
    f"SELECT record_id, file_name, reasons FROM ({_sql_checked_waybills()}) WHERE len(reasons) > 0"
)

ACCEPTED_WAYBILLS_SQL = f"WITH {_SQL_ACCEPTED} SELECT * EXCLUDE (reasons) FROM accepted"

WAYBILL_KEY_FIELDS_SQL = (
    "SELECT record_id, "
    + ", ".join(f"trim(substring(record, {f.start}, {f.width}), ' ') AS {f.name}"
                for f in W.WAYBILL_LAYOUT if f.key)
    + f" FROM waybill_records WHERE length(record) >= {W.RECORD_LENGTH} AND NOT ("
    + " OR ".join(f"contains(substring(record, {f.start}, {f.width}), chr(9))"
                  for f in W.WAYBILL_LAYOUT if f.key)
    + ")"
)

CARRIER_REMAP_SQL = (
    f"WITH {_SQL_ACCEPTED} SELECT record_id, "
    + ", ".join(f"{_sql_remap(c)} AS {c}" for c in W.CARRIER_COLUMNS) + " FROM accepted"
)

CARRIER_REMAP_AUDIT_SQL = f"""
WITH {_SQL_ACCEPTED},
pairs AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS old_code FROM accepted"
                              for c in W.CARRIER_COLUMNS)})
SELECT column_name, old_code, {_sql_remap('old_code')} AS new_code, count(*) AS rows
FROM pairs WHERE old_code IN ({", ".join(f"'{k}'" for k in W.CARRIER_REMAP)})
GROUP BY column_name, old_code
"""

JUNCTION_RULES_SQL = (
    f"WITH {_SQL_ACCEPTED} SELECT record_id, "
    + ", ".join(f"CASE WHEN intrchng_{i}_rule_260 = 'PTL' AND junc_state_{i} = 'SK' THEN 'NPTL' "
                f"ELSE intrchng_{i}_rule_260 END AS intrchng_{i}_rule_260" for i in range(1, 8))
    + " FROM accepted"
)


def _sql_date(col: str, layout: str) -> str:
    def part(letter):
        start = layout.find(letter)
        return (f"CAST(substring({col}, {start + 1}, {layout.count(letter)}) AS INTEGER)"
                if start >= 0 else "1")
    fmt = f"printf('%04d-%02d-%02d', {part('Y')}, {part('M')}, {part('D')})"
    return (f"CASE WHEN regexp_matches({col}, '^[0-9]{{{len(layout)}}}$') "
            f"THEN CAST(try_strptime({fmt}, '%Y-%m-%d') AS DATE) END")


WAYBILL_DATES_SQL = (
    f"WITH {_SQL_ACCEPTED} SELECT record_id, {_sql_date('waybill_date', 'MMDDYYYY')} AS waybill_date, "
    f"{_sql_date('acct_period', 'MMYYYY')} AS acct_period, "
    f"{_sql_date('deregulation_date', 'YYYYMMDD')} AS deregulation_date FROM accepted"
)

WAYBILL_FLOW_TOTALS_SQL = f"""
WITH {_SQL_ACCEPTED}
SELECT {_sql_remap('orig_rr_alpha')} AS railroad, orig_splc, dest_splc,
       CAST(sum(expanded_tons) AS BIGINT) AS total, count(*) AS waybills
FROM accepted GROUP BY ALL
"""

_SQL_LEGS = """
legs AS (SELECT * FROM route_legs WHERE railroad IN (SELECT railroad FROM railroad_roster))"""


def _sql_flag(tol: str) -> str:
    return (f"CASE WHEN flow_dist_miles IS NULL OR flow_dist_miles = 0 THEN 'no_flow' "
            f"WHEN wb_median_miles IS NOT NULL AND wb_median_miles <> 0 AND "
            f"(flow_dist_miles < wb_median_miles - {tol} OR flow_dist_miles > wb_median_miles + {tol}) "
            f"THEN 'mismatch' END")


_LEG_COLS = ", ".join(L.LEG_COLUMNS)

FLAGGED_LEGS_SQL = f"""
WITH {_SQL_LEGS.strip()}
SELECT * FROM (SELECT {_LEG_COLS}, {_sql_flag('15.0')} AS flag FROM legs) WHERE flag IS NOT NULL
"""

FLAGGED_LEGS_PERCENT_SQL = f"""
WITH {_SQL_LEGS.strip()}
SELECT * FROM (SELECT {_LEG_COLS}, {_sql_flag('wb_median_miles * 15 / 100')} AS flag FROM legs)
WHERE flag IS NOT NULL
"""


def _sql_pct(part: str, total: str) -> str:
    return f"CASE WHEN {total} = 0 THEN 0.0 ELSE 100 * {part} / {total} END"


FLOW_OVERVIEW_SQL = f"""
WITH {_SQL_LEGS.strip()},
per_rr AS (
  SELECT railroad, count(*) AS legs, sum(freq) AS freq,
         count(*) FILTER (WHERE f = 'no_flow') AS no_flow_legs,
         sum(freq) FILTER (WHERE f = 'no_flow') AS no_flow_freq,
         count(*) FILTER (WHERE f = 'mismatch') AS mismatch_legs,
         sum(freq) FILTER (WHERE f = 'mismatch') AS mismatch_freq
  FROM (SELECT *, {_sql_flag('15.0')} AS f FROM legs) GROUP BY railroad
),
z AS (
  SELECT position, r.railroad,
    CAST(COALESCE(p.legs, 0) AS BIGINT) AS legs, CAST(COALESCE(p.freq, 0) AS BIGINT) AS freq,
    CAST(COALESCE(p.no_flow_legs, 0) AS BIGINT) AS no_flow_legs,
    CAST(COALESCE(p.no_flow_freq, 0) AS BIGINT) AS no_flow_freq,
    CAST(COALESCE(p.mismatch_legs, 0) AS BIGINT) AS mismatch_legs,
    CAST(COALESCE(p.mismatch_freq, 0) AS BIGINT) AS mismatch_freq
  FROM railroad_roster r LEFT JOIN per_rr p ON r.railroad = p.railroad
)
SELECT position, railroad, legs, freq, no_flow_legs, {_sql_pct('no_flow_legs', 'legs')} AS pct_no_flow_legs,
       no_flow_freq, {_sql_pct('no_flow_freq', 'freq')} AS pct_no_flow_freq,
       mismatch_legs, {_sql_pct('mismatch_legs', 'legs')} AS pct_mismatch_legs,
       mismatch_freq, {_sql_pct('mismatch_freq', 'freq')} AS pct_mismatch_freq
FROM z
"""

WORST_LEGS_SQL = f"""
WITH flagged AS ({FLAGGED_LEGS_SQL}),
scored AS (
  SELECT *, CASE WHEN flag = 'no_flow' THEN CAST(freq AS DOUBLE)
                 ELSE freq * abs(flow_dist_miles - wb_median_miles) END AS score
  FROM flagged
)
SELECT flag, rank, leg_id, railroad, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY flag ORDER BY score DESC NULLS LAST, leg_id) AS INTEGER) AS rank
  FROM scored
) WHERE rank <= 15
"""

ROSTER_LEGS_SQL = """
SELECT r.position, r.railroad, l.leg_id, l.orig_splc_or_rule260, l.dest_splc_or_rule260, l.freq,
       l.wb_median_miles, l.flow_dist_miles
FROM railroad_roster r LEFT JOIN route_legs l ON r.railroad = l.railroad
"""


def _sql_moves() -> str:
    """Moves of each waybill: the junction that starts one, and the next non-blank one."""
    def code(i):
        return f"nullif(trim(intrchng_{i}_rule_260), '')"

    def following(i):
        return f"coalesce({', '.join([code(k) for k in range(i + 1, 8)] + ['NULL'])})"

    first = following(0)
    parts = [f"SELECT {_sql_remap('orig_rr_alpha')}, orig_splc, coalesce({first}, dest_splc), "
             f"CASE WHEN {first} IS NULL THEN total_distance ELSE rr_dist_1 END, expanded_tons, expanded_carloads FROM accepted"]
    parts += [f"SELECT {_sql_remap(f'intrchng_rr_{i}_alpha')}, {code(i)}, {following(i)}, rr_dist_{i + 1}, "
              f"expanded_tons, expanded_carloads FROM accepted" for i in range(1, 7)]
    last = f"coalesce({', '.join(code(i) for i in range(7, 0, -1))})"
    parts.append(f"SELECT {_sql_remap('term_rr_alpha')}, {last}, dest_splc, term_rr_dist, expanded_tons, expanded_carloads FROM accepted")
    return " UNION ALL ".join(parts)


WAYBILL_LEGS_SQL = f"""
WITH {_SQL_ACCEPTED}, moves(railroad, orig, dest, miles, tons, carloads) AS ({_sql_moves()})
SELECT railroad, orig AS orig_splc_or_rule260, dest AS dest_splc_or_rule260, count(*) AS freq,
       CAST(coalesce(sum(tons), 0) AS BIGINT) AS tons, CAST(coalesce(sum(carloads), 0) AS BIGINT) AS carloads,
       CAST(median(miles) AS DOUBLE) AS wb_median_miles
FROM moves WHERE trim(railroad) <> '' AND trim(orig) <> '' AND trim(dest) <> '' GROUP BY ALL
"""

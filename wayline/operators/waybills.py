"""Fixed-width rail waybill records: layout, cutting, checking and clean-up.

A record is 900 single-byte characters holding 238 contiguous fields.  The
layout below lists the fields in record order as ``name width type [null]
[key]``; start positions follow from the widths.  A line ``[a-b] f1 | f2``
repeats its fields for i = a..b (``{i}`` is replaced), interleaving them, and
``[states]`` repeats over the state flag codes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.timefuncs import date_from_digits

# State flag codes, in record order (one 1-byte flag each).
STATE_FLAG_CODES = (
    "al ar az ca co ct de dc fl ga id il in ia ks ky la me md ma mi mn ms mo mt ne nv nh nj "
    "nm ny nc nd oh ok or pa ri sc sd tn tx ut vt va wa wv wi wy cd mx other_state"
).split()

# Field layout of a waybill record, in order: name, width, type (i integer,
# f float, s text), 'null' when nullable, 'key' for the key fields.
WAYBILL_LAYOUT_TEXT = """
serial_num 6 i key
waybill_num 6 i key
waybill_date 8 s
acct_period 6 s
num_carload 4 i key
car_initials 4 s
car_number 6 i key
tofc_service_code 3 s null key
num_tofc_units 4 i key
tofc_initial 4 s null
tofc_number 6 i
stcc_w49 7 s key
billed_weight 9 i
actual_weight 9 i
freight_revenue 9 i
transit_charges 9 i
misc_charges 9 i
inter_intra_state_code 1 i
transit_code 1 i
all_rail_intermodal_code 1 i
type_move 1 i
type_move_via_water 1 i
sub_truck_for_rail 1 i
shortline_miles 4 i key
rebill_code 1 i
stratum_id 1 i
subsample_code 1 i
intermodal_equip_flag 1 i
calculated_rate_flg 1 i
waybill_identifier 25 s null
reporting_rr 3 i key
orig_fsac 5 s key
orig_rr 3 i key
[1-6] intrchng_{i}_rule_260 5 s null key | bridge_{i}_rr 3 i null
intrchng_7_rule_260 5 s null key
term_rr 3 i key
term_fsac 5 s key
population_count 8 i
stratum_count 6 i
reporting_period_len 1 i
car_owners_mark 4 s null
car_lessees_mark 4 s null
car_capacity 5 i
nominal_car_capacity 3 i
tare_wgt_of_car 4 i
outside_length 5 i
outside_width 4 i
outside_height 4 i
extreme_outside_height 4 i
type_wheel 1 s
num_axles 1 s
draft_gear 2 i
articulated_units 1 i
pool_code_num 7 i
aar_equip_type 4 s
mech_designation 4 s
licensing_state_tofc 2 s null
max_weight_on_rail 3 i
orig_splc 6 s key
dest_splc 6 s key
stcc_without_haz_codes 7 s key
orig_rr_alpha 4 s key
[1-6] intrchng_rr_{i}_alpha 4 s null key
term_rr_alpha 4 s key
junc_freq 1 i
theoretical_exp_factor 3 i
routing_error_flag 1 s
stb_car_type 2 i
[1-3] error_code{i} 2 i
car_ownership 1 s
aar_tofc_unit_type 4 s null
deregulation_date 8 s null
deregulation_flag 1 s
service_type 1 s
expanded_carloads 6 i key
billed_weight_in_tons 7 i
expanded_tons 8 i key
expanded_tofc_count 6 i
expanded_total_revenue 10 i
orig_rr_split_revenue 10 i
[1-6] intrchng_rr_split_revenue_{i} 10 i null
term_rr_split_revenue 10 i
[1-7] rr_dist_{i} 5 f
term_rr_dist 5 f
total_distance 5 f
orig_state 2 s key
[1-7] junc_state_{i} 2 s null
term_state 2 s key
orig_bea_area 3 i
term_bea_area 3 i
orig_fips 5 i key
term_fips 5 i key
orig_freight_area 2 i
term_freight_area 2 i
orig_freight_territory 1 i
term_freight_territory 1 i
orig_smsa 4 i
term_smsa 4 i
orig_net3_num 5 i
[1-7] jct_net3_num_{i} 5 i null
term_net3_num 5 i null
[states] {s}_flag 1 i
international_harmonized_code 12 s
standard_industrial_classific 4 s
international_sic 4 s
dominion_of_canada_code 3 s
cs_54_group_code 2 s
orig_freight_stn_type 4 s
dest_freight_stn_type 4 s
orig_freight_stn_rating_zip 9 s
dest_freight_stn_rating_zip 9 s
orig_rate_base_splc 9 s null
dest_rate_base_splc 9 s null
orig_switch_limit_splc 9 s null
dest_switch_limit_splc 9 s null
orig_customs_flag 1 s
dest_customs_flag 1 s
orig_grain_flag 1 s
dest_grain_flag 1 s
orig_auto_ramp_facility_code 1 s
dest_auto_ramp_facility_code 1 s
orig_intermodal_flag 1 s
dest_intermodal_flag 1 s
transborder_flag 1 i
orig_rr_country 2 s
[1-6] intrchng_rr_country_{i} 2 s null
term_rr_country 2 s
fuel_surcharge 9 i
blank 13 s null
orig_census_region 4 s null
term_census_region 4 s null
exact_expansion_factor 7 f
total_variable_cost 8 i
[1-3] rr_{i}_variable_cost 8 i
[4-8] rr_{i}_variable_cost 7 i
"""

RECORD_LENGTH = 900

# Published start positions (1-based) that the layout must reproduce.
LAYOUT_ANCHORS = {
    "serial_num": 1, "orig_rr_alpha": 318, "term_rr_alpha": 346, "expanded_carloads": 378,
    "expanded_tons": 391, "junc_state_1": 542, "international_harmonized_code": 685,
    "rr_8_variable_cost": 894,
}


@dataclass(frozen=True)
class WaybillField:
    name: str
    start: int      # 1-based
    width: int
    kind: str       # i, f, s
    nullable: bool
    key: bool

    @property
    def spark_type(self) -> str:
        if self.kind == "s":
            return "string"
        if self.kind == "f":
            return "double"
        return "bigint" if self.width >= 10 else "int"


def _expand(line: str) -> list[str]:
    m = re.match(r"^\[(\d+)-(\d+)\]\s+(.*)$", line)
    if m:
        parts = [p.strip() for p in m.group(3).split("|")]
        return [p.replace("{i}", str(i)) for i in range(int(m.group(1)), int(m.group(2)) + 1)
                for p in parts]
    m = re.match(r"^\[states\]\s+(.*)$", line)
    if m:
        return [m.group(1).replace("{s}", s) for s in STATE_FLAG_CODES]
    return [line]


def parse_layout(text: str = WAYBILL_LAYOUT_TEXT) -> list[WaybillField]:
    """Fields with start positions; checks contiguity, length and anchors."""
    fields, start = [], 1
    for raw in (ln.strip() for ln in text.strip().splitlines()):
        for entry in _expand(raw):
            parts = entry.split()
            name, width, kind = parts[0], int(parts[1]), parts[2]
            fields.append(WaybillField(name, start, width, kind, "null" in parts[3:],
                                       "key" in parts[3:]))
            start += width
    if start - 1 != RECORD_LENGTH:
        raise ValueError(f"layout covers {start - 1} characters, expected {RECORD_LENGTH}")
    by_name = {f.name: f for f in fields}
    for name, pos in LAYOUT_ANCHORS.items():
        if by_name[name].start != pos:
            raise ValueError(f"{name} starts at {by_name[name].start}, expected {pos}")
    return fields


WAYBILL_LAYOUT = parse_layout()
KEY_FIELDS = [f.name for f in WAYBILL_LAYOUT if f.key]

# Neighbouring fields that are cut from the record in one piece.
PIECE_FIELDS = 16

# Carrier columns normalised by the remap, and the retired codes it replaces.
CARRIER_COLUMNS = ["orig_rr_alpha"] + [f"intrchng_rr_{i}_alpha" for i in range(1, 7)] + ["term_rr_alpha"]
CARRIER_REMAP = {"CPUS": "CPRS", "CNUS": "CN", "KCSM": "KCS"}

# Interchange rule code renamed where the junction lies in the given state.
JUNCTION_RULE = ("PTL", "NPTL", "SK")


# ---------------------------------------------------------------- cutting

def cut_field(record: Column, field: WaybillField) -> Column:
    """Raw slice of one field (character positions, one character per byte)."""
    return F.substring(record, field.start, field.width)


def strip_blanks(value: Column) -> Column:
    return F.btrim(value, F.lit(" "))


# Number shapes after stripping: digits only; digits with an optional point.
_INTEGER_TEXT = r"^[0-9]+\z"
_FLOAT_TEXT = r"^([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _q(name: str) -> str:
    return f"`{name}`"


def _typed_sql(field: WaybillField) -> str:
    v = _q(f"_v_{field.name}")
    if field.kind == "s":
        value = f"CASE WHEN {v} = '' THEN CAST(NULL AS STRING) ELSE {v} END" if field.nullable else v
    else:
        value = f"try_cast({v} AS {field.spark_type})"
    return f"{value} AS {_q(field.name)}"


def _reasons_sql() -> str:
    """Violation codes of all numeric fields from one array lambda, so the
    expression stays small however many fields the layout has."""
    items = ", ".join(
        f"named_struct('name', '{f.name}', 'is_int', {str(f.kind == 'i').lower()}, "
        f"'nullable', {str(f.nullable).lower()}, 'v', {_q('_v_' + f.name)})"
        for f in WAYBILL_LAYOUT if f.kind != "s")
    code = ("CASE WHEN e.v = '' THEN (CASE WHEN NOT e.nullable THEN concat(e.name, ':missing') END) "
            f"WHEN NOT (CASE WHEN e.is_int THEN e.v RLIKE r'{_INTEGER_TEXT}' "
            f"ELSE e.v RLIKE r'{_FLOAT_TEXT}' END) THEN concat(e.name, ':not_number') END")
    return (f"CASE WHEN _short THEN array('short_record') ELSE "
            f"sort_array(array_distinct(array_compact(transform(array({items}), e -> {code})))) END "
            "AS reasons")


def check_records(records: DataFrame, record_col: str = "record",
                  keep: tuple[str, ...] = ("record_id", "file_name")) -> DataFrame:
    """Cut and type every field, listing violations.

    Text: blank is NULL when nullable, '' otherwise; other characters are
    kept.  Integers are digits only (bigint at width 10); floats are digits
    with an optional decimal point.  A blank number is NULL when nullable,
    else '<field>:missing'; any other bad number is '<field>:not_number'.
    A record shorter than 900 characters gets ['short_record'] alone.
    Fields are cut once into columns; typed values are casts of those
    columns (rows with violations are set apart, so a cast never sees a bad
    number in an accepted row).  The wide projections are written as SQL
    expression text, which builds the 238-column plan in a few calls.
    """
    keep = [c for c in keep if c in records.columns]
    rec = _q(record_col)
    # Cutting text counts characters from its start, so the record is first cut into pieces of a few fields.
    groups = [WAYBILL_LAYOUT[i:i + PIECE_FIELDS] for i in range(0, len(WAYBILL_LAYOUT), PIECE_FIELDS)]
    pieces = ", ".join(f"substring({rec}, {g[0].start}, {g[-1].start + g[-1].width - g[0].start}) AS p{k}"
                       for k, g in enumerate(groups))
    bound = records.selectExpr(
        *[_q(c) for c in keep], f"length({rec}) < {RECORD_LENGTH} AS _short", f"explode(array(struct({pieces}))) AS _cut")
    cut = bound.selectExpr(
        *[_q(c) for c in keep], "_short",
        *[f"btrim(substring(_cut.p{k}, {f.start - g[0].start + 1}, {f.width}), ' ') AS {_q('_v_' + f.name)}"
          for k, g in enumerate(groups) for f in g])
    return cut.selectExpr(*[_q(c) for c in keep], *[_typed_sql(f) for f in WAYBILL_LAYOUT],
                          _reasons_sql())


def accepted_records(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") == 0).drop("reasons")


def record_rejects(checked: DataFrame) -> DataFrame:
    keep = [c for c in ("record_id", "file_name") if c in checked.columns]
    return checked.filter(F.size("reasons") > 0).select(*keep, "reasons")


def key_field_rows(records: DataFrame, record_col: str = "record") -> DataFrame:
    """The 37 key fields as stripped text, without type checks.

    Adds ``rejected``: true for records shorter than 900 characters or with
    a tab in a key field, which would corrupt a tab-delimited file.
    """
    rec = F.col(record_col)
    keys = [f for f in WAYBILL_LAYOUT if f.key]
    tab = F.lit(False)
    for f in keys:
        tab = tab | cut_field(rec, f).contains("\t")
    keep = [c for c in ("record_id",) if c in records.columns]
    return records.select(*keep, *[strip_blanks(cut_field(rec, f)).alias(f.name) for f in keys],
                          ((F.length(rec) < RECORD_LENGTH) | tab).alias("rejected"))


# ---------------------------------------------------------------- clean-up

def _remap(col: Column, mapping: dict) -> Column:
    items = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*items), col), col)


def remap_carriers(waybills: DataFrame, mapping: dict = CARRIER_REMAP,
                   columns: list[str] = CARRIER_COLUMNS) -> DataFrame:
    """Replace retired carrier codes (whole, case-sensitive values) in one
    projection; applying it twice changes nothing."""
    return waybills.withColumns({c: _remap(F.col(c), mapping) for c in columns})


def remap_audit(waybills: DataFrame, mapping: dict = CARRIER_REMAP,
                columns: list[str] = CARRIER_COLUMNS) -> DataFrame:
    """Rows changed per (column, old code), before the remap; zero counts omitted."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_code"))
                               for c in columns]))
    items = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return (waybills.select(pairs).filter(F.col("old_code").isin(list(mapping)))
            .groupBy("column_name", "old_code").agg(F.count(F.lit(1)).alias("rows"))
            .select("column_name", "old_code",
                    F.element_at(F.create_map(*items), F.col("old_code")).alias("new_code"), "rows"))


def override_junction_rules(waybills: DataFrame, rule=JUNCTION_RULE) -> DataFrame:
    """For i in 1..7: intrchng_i_rule_260 becomes the new code where it equals
    the old code and junc_state_i equals the state."""
    old, new, state = rule
    return waybills.withColumns({
        f"intrchng_{i}_rule_260": F.when(
            (F.col(f"intrchng_{i}_rule_260") == old) & (F.col(f"junc_state_{i}") == state), F.lit(new)
        ).otherwise(F.col(f"intrchng_{i}_rule_260"))
        for i in range(1, 8)
    })


def waybill_dates(waybills: DataFrame) -> DataFrame:
    """Waybill date (MMDDYYYY), accounting period (MMYYYY, first of month)
    and deregulation date (YYYYMMDD) as dates; bad values give NULL."""
    return waybills.select(
        "record_id",
        date_from_digits(F.col("waybill_date"), "MMDDYYYY").alias("waybill_date"),
        date_from_digits(F.col("acct_period"), "MMYYYY").alias("acct_period"),
        date_from_digits(F.col("deregulation_date"), "YYYYMMDD").alias("deregulation_date"),
    )


def flow_totals(waybills: DataFrame, measure: str = "expanded_tons",
                railroads: list[str] | None = None, predicate: str | None = None) -> DataFrame:
    """Sum ``measure`` by origin railroad and origin and destination SPLC,
    over an optional railroad list and SQL predicate."""
    selected = waybills
    if railroads:
        selected = selected.filter(F.col("orig_rr_alpha").isin(list(railroads)))
    if predicate:
        selected = selected.filter(F.expr(predicate))
    return (selected.groupBy(F.col("orig_rr_alpha").alias("railroad"), "orig_splc", "dest_splc")
            .agg(F.sum(measure).cast("bigint").alias("total"), F.count(F.lit(1)).alias("waybills")))

"""Rail queries against their DuckDB statements at sf0.01 and on the odd tables."""

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from wayline.plans import rail as P

CASES = [
    (P.load_waybills, P.ACCEPTED_WAYBILLS_SQL),
    (P.waybill_record_rejects, P.WAYBILL_REJECTS_SQL),
    (P.waybill_key_fields_tsv, P.WAYBILL_KEY_FIELDS_SQL),
    (P.waybill_carrier_remap, P.CARRIER_REMAP_SQL),
    (P.carrier_remap_audit, P.CARRIER_REMAP_AUDIT_SQL),
    (P.junction_rule_override, P.JUNCTION_RULES_SQL),
    (P.waybill_dates, P.WAYBILL_DATES_SQL),
    (P.waybill_flow_totals, P.WAYBILL_FLOW_TOTALS_SQL),
    (P.waybill_legs, P.WAYBILL_LEGS_SQL),
    (P.flag_route_legs, P.FLAGGED_LEGS_SQL),
    (P.flag_route_legs_percent, P.FLAGGED_LEGS_PERCENT_SQL),
    (P.flow_quality_report, P.FLOW_OVERVIEW_SQL),
    (P.worst_flagged_legs, P.WORST_LEGS_SQL),
    (P.legs_for_roster, P.ROSTER_LEGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_rail_query_matches_sql(spark, folder, query, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, data_dir), sql, data_dir)

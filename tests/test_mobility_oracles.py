import pytest

from footfall.plans import mobility as P
from tests.oracle import assert_same

CASES = [
    (P.sighting_rejects, P.SIGHTING_REJECTS_SQL, ["reason"]),
    (P.subscriber_stays, P.SUBSCRIBER_STAYS_SQL, ["imsi", "ts"]),
    (P.cell_dwell_report, P.CELL_DWELL_SQL, ["imsi", "cell", "slot"]),
    (P.subscriber_anchor_cells, P.ANCHOR_CELLS_SQL, ["imsi", "slot"]),
    (P.cell_slot_occupancy, P.CELL_OCCUPANCY_SQL, ["cell", "slot"]),
    (P.cell_records_ingest, P.CELL_RECORDS_INGEST_SQL, None),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_mobility_matches_sql(spark, sf001, query, sql, keys):
    assert_same(query(spark, sf001), sql, sf001, keys=keys)

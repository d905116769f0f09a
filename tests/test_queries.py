"""Every query with result SQL equals DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import DIGITS, assert_same
from tidegate.plans import changes, exports, sensors

QUERIES = [
    (changes, "cdc_table_filter"),
    (changes, "cdc_decode"),
    (changes, "cdc_decode_deletes"),
    (changes, "cdc_decode_wrapped"),
    (changes, "cdc_decode_decimals"),
    (changes, "cdc_decode_timestamps"),
    (changes, "cdc_corrupt_quarantine"),
    (changes, "slip_replica_merge"),
    (changes, "slip_history"),
    (changes, "change_log_audit"),
    (changes, "net_rtp_by_key"),
    (changes, "cdc_field_drift"),
    (changes, "block_review"),
    (changes, "wins_beyond_chance"),
    (changes, "exposure_peaks"),
    (changes, "rtp_final_state"),
    (changes, "slip_change_latency"),
    (exports, "ordered_export"),
    (sensors, "timed_gate"),
    (sensors, "timed_gate_arrival_clock"),
    (sensors, "gate_deadlines"),
    (sensors, "gate_open_intervals"),
    (sensors, "event_time_watermark"),
    (sensors, "late_reading_quarantine"),
    (sensors, "format_records"),
    (sensors, "sensor_window_averages"),
    (sensors, "gate_coverage"),
    (sensors, "gate_session_report"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_query_equals_result_sql(spark, module, name, scale):
    d = data_dir(scale)
    assert_same(getattr(module, name)(spark, d), getattr(module, name.upper() + "_SQL"), d, DIGITS.get(name, 17))

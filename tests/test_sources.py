"""Landed CSV parsing, month-partitioned loads and exports."""

from __future__ import annotations

import tempfile

from tarmac.operators.timezones import TZCORR_COLUMNS
from tarmac.sources import export


def _fields(date="2018-05-03", origin="ABC", city='"Town, ST"'):
    vals = ["2018", "2", "5", "3", "4", f'"{date}"', '"AA"', "19805", '"N1"', "12", "10001",
            "1000101", "30001", f'"{origin}"', city, '"ST"'] + ["1"] * 36
    return vals


def test_json_export_round_trip(spark, small_dir):
    from tarmac.plans.inputs import utc_flights
    tz = utc_flights(spark, small_dir)
    path = tempfile.mkdtemp(prefix="json-") + "/j"
    export.write_jsonl(tz, path, rows_per_file=300)
    counts = export.file_row_counts(spark, path).collect()
    assert max(r["num_rows"] for r in counts) <= 300
    assert sum(r["num_rows"] for r in counts) == tz.count()
    back = export.read_jsonl(spark, path, tz.schema)
    assert back.select(*TZCORR_COLUMNS).exceptAll(tz).count() == 0
    assert tz.exceptAll(back.select(*TZCORR_COLUMNS)).count() == 0

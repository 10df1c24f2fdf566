"""Only texts that are one JSON object as a whole become events or name an alert's window."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from churnlens.operators.lifecycle import stored_alert_window_start
from tests.helpers import event

OBJECT = json.dumps(event(event_id="e"))
# Made up for this test: a valid object with something after or inside it that JSON does not allow.
BROKEN = [f"{OBJECT}]", f"{OBJECT}] [", f"{OBJECT}] junk", f"{OBJECT} junk", f"{OBJECT},{OBJECT}", f"[{OBJECT}]",
          f'{OBJECT},{{"_seal":"x"}}', f'{OBJECT},{{"_seal":"x"}}]', OBJECT[:-1], OBJECT[:-1] + ', "x": NaN}', "{}}", ""]


@pytest.mark.parametrize("after", ["", " ", "]", " junk", ', "x"'])
def test_only_strict_details_name_a_window(spark, after):
    texts = ['{"window_start": "2026-10-05T00:00:00Z", "n": 1}' + after,
             '{"window_start": "2026-10-05T00:00:00Z", "n": NaN}', "{'window_start': '2026-10-05T00:00:00Z'}", None]
    rows = spark.createDataFrame([(t,) for t in texts], "details string")
    found = [r[0] is not None for r in rows.select(stored_alert_window_start(F.col("details"))).collect()]
    assert found == [not after.strip(), False, False, False]

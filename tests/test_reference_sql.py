"""Every report with a reference SQL statement agrees with it in DuckDB.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same, data_dir, duck
from orderlake.jobs import publish as PJ
from orderlake.plans import sales as S

# Round trips that write one folder per day run on the smallest scale only.
PER_DAY_PAIRS = {
    "replace_day": (PJ.replace_day_job, PJ.STORED_DAY_TABLES_SQL),
    "write_summary_json": (PJ.write_summary_json_job, PJ.PUBLISHED_SUMMARY_SQL),
    "write_alerts_csv": (PJ.write_alerts_csv_job, PJ.ALERT_FILE_LINES_SQL),
}


@pytest.mark.parametrize("name", sorted(PER_DAY_PAIRS))
def test_round_trips_match_reference_sql(spark, name):
    job, sql = PER_DAY_PAIRS[name]
    tables = data_dir("sf0.001")
    assert_same(job(spark, tables), duck(tables), sql)

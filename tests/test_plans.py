"""Physical plans: no Python in any job, snapshot filters pushed to the scans."""

from __future__ import annotations

import pytest

from critgrid.plans import history, quality, scores
from tests.conftest import data_dir
from tests.test_against_sql import CASES

SOURCE = data_dir("sf0.001")
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [fn for fn, _ in CASES], ids=[fn.__name__ for fn, _ in CASES])
def test_no_python_in_plans(spark, capsys, job):
    text = plan_text(job(spark, SOURCE), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_snapshot_filters_reach_every_scan(spark, capsys):
    text = plan_text(scores.criticality_score_latest(spark, SOURCE), capsys)
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "ReadSchema" in block]
    assert len(scans) >= 5
    for block in scans:
        assert "EqualTo(file_year," in block or "EqualTo(execution_date," in block, block
        assert "asset_dx" not in block and "source_file" not in block, block


def test_scans_read_only_needed_columns(spark, capsys):
    text = plan_text(history.monthly_customer_totals(spark, SOURCE), capsys)
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("asset_dx" not in line and "landed_at" not in line for line in read)
    text = plan_text(quality.rating_range_violations(spark, SOURCE), capsys)
    assert "serial_num" not in [line for line in text.splitlines() if line.startswith("ReadSchema")][0]

"""Tests for the command-line interface."""

from __future__ import annotations

import inspect
import json

import pytest

from forecourt import cli
from tests.support import values


def test_passes_options_to_job_and_writes_result(spark, sample, tmp_path):
    sample.vehicle(1)
    sample.vehicle(2, "500")
    output_path = str(tmp_path / "found")
    search_json = json.dumps({"max_price": "1e3"})
    argv = [
        "search_vehicles",
        "--source",
        sample.save(),
        "--search",
        search_json,
        "--output",
        output_path,
    ]
    assert cli.main(argv, spark) == 0
    assert values(spark.read.parquet(output_path), "vehicle_id") == [2]


def test_prints_result_when_output_is_omitted(spark, sample, capsys):
    sample.vehicle(1)
    cli.main(
        ["inventory_aging", "--source", sample.save(), "--today", "2025-06-15"], spark
    )
    assert "31-90" in capsys.readouterr().out


def test_rejected_load_exits_nonzero_and_reports_violation(spark, sample, capsys):
    sample.staged("stores")
    assert cli.main(["bulk_load", "--source", sample.save()], spark) == 1
    assert "stores.fk_store_manager: 1" in capsys.readouterr().err


def test_every_job_is_documented():
    assert all(inspect.getdoc(job) for job in cli.jobs().values())
    assert "rebuild_database" in cli._argument_options().format_help()

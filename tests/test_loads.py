"""Tests for reloads, readers and extracts. All passwords and corrupt lines are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt import open_tables
from forecourt.plans import dashboard, loads, quality
from forecourt.sources.tables import SchemaMismatch
from tests.sample import PASSWORD
from tests.support import (
    read_all_files_as_text,
    assert_same_rows,
    collect_by_key,
    collect_tuples,
    values,
)


def test_rebuild_casts_types_links_managers_and_writes_valid_source(
    spark, sample, target
):
    sample.staged_database()
    sample.staged("stores", id=7)
    sample.staged("vehicles", id="2e0", body_style="VAN", store_id=7)
    report = loads.rebuild_database(spark, sample.save(), target.root)
    assert_same_rows(
        collect_tuples(report),
        [("inventory", 7, "van", 1), ("monthly_sales", 1, "SUV", 1)],
    )

    rebuilt = open_tables(spark, target.root, verify=True)
    load_time = datetime(2025, 5, 20, 23, 59, 59, tzinfo=UTC)
    assert collect_tuples(rebuilt.user_info.select("store_id", "created_stamp")) == [
        (1, load_time)
    ]
    assert values(rebuilt.vehicle_sales, "purchase_date") == [date(2025, 5, 19)]
    assert values(dashboard.available_vehicles(spark, target.root), "vehicle_id") == [2]


@pytest.mark.parametrize("job", [loads.rebuild_database, quality.quality_report])
def test_no_password_is_written_even_for_rejected_lines(
    spark, sample, tmp_path, monkeypatch, job
):
    sample.staged_database()
    sample.staged("user_info")
    sample.staged("user_info", id="junk")
    sample.staged("user_info", id=2, email="2@example.test", store_id=404)
    sample.line("USER_INFO", ["1", PASSWORD])
    output_dir = tmp_path / "written"
    monkeypatch.setattr("forecourt.workspace.shared_folder", lambda _: str(output_dir))
    job(spark, sample.save())
    assert "user_info" in read_all_files_as_text(output_dir)
    assert PASSWORD not in read_all_files_as_text(output_dir)


def test_rejected_load_reports_violations_and_preserves_existing_tables(
    spark, sample, target
):
    sample.staged_database()
    loads.bulk_load(spark, sample.save(), target.root)
    sample.staged("vehicles", id=2)
    sample.staged("vehicles", id=3, model_year=1899, store_id=404)
    with pytest.raises(loads.LoadRefused) as exc_info:
        loads.bulk_load(spark, sample.save(), target.root)
    expected_violations = {
        ("vehicles", "chk_year"): 1,
        ("vehicles", "fk_vehicle_store"): 1,
    }
    assert exc_info.value.violations == expected_violations
    assert values(open_tables(spark, target.root).vehicles, "vehicle_id") == [1]


def test_range_checks_are_inclusive_and_apply_after_rounding(spark, sample):
    for year in (1900, "2100.4", None, "junk"):
        sample.staged("vehicles", model_year=year, mileage="-0.4", price="0.005")
    expected = {
        sample.staged("vehicles", model_year=1899, seating_capacity=1): "chk_year",
        sample.staged("vehicles", model_year="2100.5", seating_capacity=15): "chk_year",
        sample.staged("vehicles", seating_capacity=0): "chk_seats",
        sample.staged("vehicles", seating_capacity=16): "chk_seats",
        sample.staged("vehicles", mileage="-0.5"): "chk_mileage",
        sample.staged("vehicle_sales", price="0.004"): "chk_sale_price",
    }
    assert (
        collect_by_key(
            quality.check_ranges(spark, sample.save()), "line_no", "rule_name"
        )
        == expected
    )


def test_ids_continue_from_max_id_unless_first_id_is_given(spark, sample):
    sample.vehicle(2**33)
    tables = ["vehicles", "stores", "vehicle_sales", "zip_codes", "vehicles", "stores"]
    for table in tables:
        sample.line(table, None)
    ids_df = loads.assign_ids(spark, sample.save(), first_ids={"stores": 50})
    assert collect_by_key(ids_df, "line_no", "new_id") == {
        1: 2**33 + 1,
        5: 2**33 + 2,
        2: 50,
        6: 51,
        3: 1,
    }


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, sample):
    source = sample.save()
    pq.write_table(pa.table({"store_id": ["1"]}), sample.folder / "stores.parquet")
    with pytest.raises(
        SchemaMismatch, match="stores: store_id is string.*store_name is missing"
    ):
        loads.load_tables(spark, source)


def write_change_files(tmp_path, *requests) -> str:
    folder = tmp_path / "changes"
    folder.mkdir()
    lines = (
        request if isinstance(request, str) else json.dumps(request)
        for request in requests
    )
    (folder / "batch.json").write_text("\n".join(lines))
    return str(folder)


def test_corrupt_change_requests_are_quarantined_with_raw_text(spark, tmp_path, target):
    add = {"seq": 1, "payload": '{"Brand": " Avro", "Year": 2020, "MPG": ""}'}
    delete = {"seq": 3, "route": "admin_delete", "path_id": 12}
    truncated_payload = {"seq": 2, "payload": '{"Bra'}
    truncated_line = '{"seq": 4, "p'
    folder = write_change_files(
        tmp_path, add, add, truncated_payload, truncated_line, delete
    )

    batch = loads.read_change_files(spark, folder, target.root)
    assert collect_by_key(batch, "seq", "is_corrupt", "brand", "model_year", "mpg") == {
        1: (False, " Avro", "2020", ""),
        2: (True, None, None, None),
    }
    quarantine = target.current().read("corrupt_requests")
    assert collect_by_key(quarantine, "seq", "raw_text") == {
        2: '{"Bra',
        None: '{"seq": 4, "p',
    }
    deletes = loads.read_change_files(spark, folder, kind="admin_delete")
    assert collect_by_key(deletes, "seq", "path_id")[3] == "12"


def test_registration_files_do_not_leak_passwords(spark, tmp_path, target):
    body = json.dumps({"email": "bo@example.test", "password": PASSWORD})
    folder = write_change_files(
        tmp_path, {"seq": 1, "payload": body}, {"seq": 2, "payload": body[:-1]}
    )
    batch = loads.read_change_files(spark, folder, target.root, kind="register")
    assert collect_by_key(batch, "seq", "email") == {1: "bo@example.test", 2: None}
    assert PASSWORD not in str(collect_tuples(batch)) + read_all_files_as_text(
        target.root
    )


@pytest.mark.parametrize("kind", ["admin_add", "admin_delete", "register"])
def test_corrupt_registration_is_redacted_for_every_request_kind(
    spark, tmp_path, target, kind
):
    body = json.dumps({"password": PASSWORD, "email": "bo@example.test"})
    line = json.dumps({"seq": 1, "payload": body, "route": "register"})
    corrupt = [
        line[:-30],
        line[line.index("word") :],
        line[:-30].replace("pass", r"\u0070ass"),
    ]
    folder = write_change_files(tmp_path, *corrupt, {"seq": 2, "payload": body[:-1]})
    loads.read_change_files(spark, folder, target.root, kind)
    assert set(values(target.current().read("corrupt_requests"), "raw_text")) == {None}

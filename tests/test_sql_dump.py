"""Tests for loading SQL dumps. All users, passwords and malformed statements are synthetic."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from forecourt import open_tables
from forecourt.plans import loads
from forecourt.session import settings
from forecourt.sources.sql_statements import DumpRefused, read_statements
from tests.sample import PASSWORD
from tests.support import (
    read_all_files_as_text,
    collect_by_key,
    plans_run,
    collect_tuples,
    values,
)

DUMP = rf"""
-- The owner's dump; made by hand.
/*!40101 SET NAMES utf8mb4 */;
DROP TABLE IF EXISTS `odd;name`;
CREATE TABLE Store (StoreName VARCHAR(9) COMMENT "it's; fine", Kind ENUM('a;', 'b'));
/* Not run; it's off: INSERT INTO VehicleFeature VALUES (99, 'no', NULL); */
INSERT INTO VehicleFeature (FeatureName, FeatureID) -- names first; don't ask
VALUES ('a;b'', (c); -- d /* e */ # f', 1),
       ('NULL', 2), /* between rows */ ('', 3),
       ('two;
INSERT INTO VehicleFeature VALUES (98, ''no'', NULL);
lines\\', 4), (' é\'\n\\n"', 5);
insert into `shop`.`userinfo` values
  (8589934592,'Bo','Reed',null,'bo@example.test','{PASSWORD}',1,'Buyer',NULL,
   '2025-01-02 03:04:05.5');
INSERT INTO Transactions VALUES (1, 2, 3, -19999.5, '2025-05-01', NULL) # no semicolon
"""

REJECTED_STATEMENTS = {
    "update": ("UPDATE UserInfo SET StoreID = 1", "neither a plain insert"),
    "table": ("INSERT INTO Trucks VALUES (1)", "unknown table"),
    "column": (
        "INSERT INTO Store (StoreID, Colour) VALUES (1, 'red')",
        "unknown or repeated",
    ),
    "function": (
        "INSERT INTO VehicleFeature VALUES (1, 'a', NOW())",
        "rows of literals",
    ),
    "width": (f"INSERT INTO UserInfo (Email, Phone) VALUES ('{PASSWORD}')", "too few"),
    "type": (
        "INSERT INTO VehicleFeature VALUES ('one', 'a', NULL)",
        "no valid FeatureID",
    ),
    "null": (
        f"INSERT INTO UserInfo (UserID, Password) VALUES (1, '{PASSWORD}')",
        "FirstName",
    ),
    "key": (
        "INSERT INTO VehicleFeatMap VALUES (1, 2, NULL), (01, 2, NULL)",
        "repeats a key",
    ),
}


@pytest.fixture
def dump(tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "good.sql").write_text(DUMP)
    return tmp_path / "dump"


def test_load_preserves_all_values_except_passwords(spark, dump, target):
    loads.load_sql_dump(spark, str(dump), target.root)
    tables = open_tables(spark, target.root, verify=True)
    assert collect_by_key(tables.vehicle_features, "feature_id", "feature_name") == {
        1: "a;b', (c); -- d /* e */ # f",
        2: "NULL",
        3: "",
        4: "two;\nINSERT INTO VehicleFeature VALUES (98, 'no', NULL);\nlines\\",
        5: " é'\n\\n\"",
    }
    created_at = datetime(2025, 1, 2, 3, 4, 5, 500_000, UTC)
    user = (2**33, "Bo", "Reed", None, "bo@example.test", 1, "Buyer", None, created_at)
    assert collect_tuples(tables.user_info) == [user]
    assert collect_tuples(tables.vehicle_sales) == [
        (1, 2, 3, Decimal("-19999.5"), date(2025, 5, 1), None)
    ]
    assert tables.stores.isEmpty() and PASSWORD not in read_all_files_as_text(
        target.root
    )


def test_parsed_rows_are_written_without_sorting(spark, dump, target):
    with plans_run(spark) as plans:
        loads.load_dump(str(dump), target)
    (parse_plan,) = [
        plan for plan in plans if "MapInArrow" in plan and "WriteFiles" in plan
    ]
    assert "Sort" not in parse_plan


def test_duplicate_key_check_scales_partitions_with_key_count(
    spark, dump, target, monkeypatch
):
    monkeypatch.setattr("forecourt.sources.sql_dump._KEYS_PER_TASK", 10, raising=False)
    for name, vehicle_ids in {"low": range(100), "high": range(99, 225)}.items():
        values_sql = ", ".join(f"(1, {vehicle_id}, NULL)" for vehicle_id in vehicle_ids)
        (dump / f"{name}.sql").write_text(
            f"INSERT INTO VehicleFeatMap VALUES {values_sql};"
        )
    error_pattern = (
        r"/high\.sql: [^;]*repeats a key; [^;]*/low\.sql: [^;]*repeats a key$"
    )
    with plans_run(spark) as plans, pytest.raises(DumpRefused, match=error_pattern):
        loads.load_dump(str(dump), target)
    partition_counts = re.findall(
        r"hashpartitioning\(feature_id#\w+, vehicle_id#\w+, (\d+)\)", "".join(plans)
    )
    assert set(partition_counts) == {"23"}


def test_statements_do_not_depend_on_file_split_boundaries(spark, dump):
    expected = sorted(values(read_statements(spark, str(dump)), "sql"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 23}):
        assert sorted(values(read_statements(spark, str(dump)), "sql")) == expected
    assert len(expected) == 6


def test_invalid_statement_fails_load_and_reports_file_name(
    spark, dump, target, monkeypatch
):
    monkeypatch.setattr("forecourt.sources.sql_dump._FAULTS_NAMED", 99)
    for name, (statement, _) in REJECTED_STATEMENTS.items():
        (dump / f"{name}.sql").write_text(f"{statement};")
    with pytest.raises(DumpRefused) as exc_info:
        loads.load_sql_dump(spark, str(dump), target.root)
    for name, (_, reason) in REJECTED_STATEMENTS.items():
        exc_info.match(rf"/{name}\.sql: [^;]*{reason}")
    assert "good.sql" not in str(exc_info.value) and PASSWORD not in str(exc_info.value)
    assert target.current().version == 0


def test_file_truncated_inside_string_literal_is_rejected(spark, dump):
    (dump / "cut.sql").write_text(DUMP[: DUMP.index(PASSWORD) + 4])
    with pytest.raises(DumpRefused, match=r"cut\.sql: a ' is never closed"):
        loads.load_sql_dump(spark, str(dump))

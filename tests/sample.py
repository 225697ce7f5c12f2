"""Build small dealership test datasets row by row.

All names, emails and passwords in the tests are synthetic.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schema import DDL

TODAY = date(2025, 5, 20)
BASE_TIMESTAMP = datetime(2025, 5, 1, 12, tzinfo=UTC)
# A dummy password that meets the policy. Tests search output files for it to detect leaks.
PASSWORD = "Made-up-9word"

VEHICLE_FORM = {
    "Brand": "Avro",
    "Model": "Lark",
    "Year": "2020",
    "Mileage": "1000",
    "Price": "20000",
    "VehicleCondition": "one owner",
    "BodyStyle": "SUV",
    "FuelType": "gas",
    "Drivetrain": "AWD",
    "Transmission": "CVT",
    "StoreID": "1",
}

# One valid staged row per table. Together they form a consistent database in which every ID is 1.
STAGED_ROWS = {
    "zip_codes": {"zip_code": "00142", "city": "Lowtown", "state_code": "AA"},
    "addresses": {
        "id": 1,
        "no": "1",
        "street": "Elm St",
        "apartment": None,
        "zip_code": "00142",
    },
    "user_info": {
        "id": 1,
        "first_name": "Ada",
        "last_name": "Moss",
        "phone": None,
        "email": "ada@example.test",
        "address_id": 1,
        "user_role": "Manager",
        "store_id": None,
        "password": PASSWORD,
    },
    "stores": {"id": 1, "store_name": "Main", "address_id": 1, "manager_id": 1},
    "vehicles": {
        "id": 1,
        "brand": "Avro",
        "model": "Lark",
        "model_year": 2020,
        "mileage": 1000,
        "price": 20000,
        "exterior_color": None,
        "interior_color": None,
        "seating_capacity": None,
        "vehicle_condition": "one owner",
        "body_style": "SUV",
        "fuel_type": "gas",
        "drivetrain": "AWD",
        "transmission": "CVT",
        "mpg": None,
        "range_miles": None,
        "store_id": 1,
    },
    "vehicle_features": {"id": 1, "feature_name": "fog lamps"},
    "vehicle_feat_map": {"feature_id": 1, "vehicle_id": 1},
    "vehicle_sales": {
        "id": 1,
        "buyer_id": 1,
        "vehicle_id": 1,
        "price": 19000,
        "day": "today-1",
    },
}


def timestamp_at_minute(minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(DDL[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class SampleDataBuilder:
    """Build test tables from rows with valid defaults; keyword arguments override column values."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows: dict[str, list[dict]] = {table: [] for table in DDL}

    def save(self) -> str:
        """Write all twelve tables as Parquet and return the output directory."""
        for table, rows in self.rows.items():
            write_rows(self.folder / f"{table}.parquet", table, rows)
        return str(self.folder)

    def add(self, table: str, row: dict, overrides: dict) -> None:
        self.rows[table].append({"created_stamp": BASE_TIMESTAMP, **row, **overrides})

    def zip_code(self, code, **overrides):
        self.add(
            "zip_codes",
            {"zip_code": code, "city": "Lowtown", "state_code": "AA"},
            overrides,
        )

    def address(self, row_id, **overrides):
        row = {"street_no": "1", "street_name": "Elm St", "zip_code": "00142"}
        self.add("addresses", {"address_id": row_id, **row}, overrides)

    def user(self, row_id, role="Buyer", **overrides):
        row = {
            "first_name": "Ada",
            "last_name": "Moss",
            "email": f"user{row_id}@example.test",
        }
        self.add("user_info", {"user_id": row_id, "user_role": role, **row}, overrides)

    def store(self, row_id, **overrides):
        row = {"store_name": f"Store {row_id}", "address_id": 1, "manager_id": 1}
        self.add("stores", {"store_id": row_id, **row}, overrides)

    def vehicle(self, row_id, price="20000", **overrides):
        row = {**STAGED_ROWS["vehicles"], "vehicle_id": row_id, "price": Decimal(price)}
        self.add("vehicles", row, overrides)

    def feature(self, row_id, name, vehicle_ids=()):
        self.add("vehicle_features", {"feature_id": row_id, "feature_name": name}, {})
        for vehicle_id in vehicle_ids:
            self.link(row_id, vehicle_id)

    def link(self, feature_id, vehicle_id):
        self.add(
            "vehicle_feat_map", {"feature_id": feature_id, "vehicle_id": vehicle_id}, {}
        )

    def sale(self, vehicle_id, sale_date=TODAY, price="19000", **overrides):
        row = {
            "vehicle_id": vehicle_id,
            "purchase_date": sale_date,
            "sale_price": Decimal(price),
        }
        trans_id = len(self.rows["vehicle_sales"]) + 1
        self.add(
            "vehicle_sales", {"trans_id": trans_id, "buyer_id": 1, **row}, overrides
        )

    def sold_vehicles(self, count, sale_date=TODAY, buyer_id=1, **overrides):
        first_id = (
            max((row["vehicle_id"] for row in self.rows["vehicles"]), default=0) + 1
        )
        for vehicle_id in range(first_id, first_id + count):
            self.vehicle(vehicle_id, **overrides)
            self.sale(vehicle_id, sale_date, buyer_id=buyer_id)

    def head_office(self):
        """Add store 1 with its address, ZIP code and manager (user 1, an admin)."""
        self.zip_code("00142")
        self.address(1)
        self.user(1, "Admin")
        self.store(1)

    def line(self, table_name, cells) -> int:
        line_no = len(self.rows["load_rows"]) + 1
        self.rows["load_rows"].append(
            {"line_no": line_no, "table_name": table_name, "cells": cells}
        )
        return line_no

    def staged(self, table, **overrides) -> int:
        assert overrides.keys() <= STAGED_ROWS[table].keys()
        cells = {**STAGED_ROWS[table], **overrides}.values()
        return self.line(table, [None if cell is None else str(cell) for cell in cells])

    def staged_database(self):
        for table in STAGED_ROWS:
            self.staged(table)

    def log(self, table, row, overrides) -> int:
        seq = 10 * (len(self.rows[table]) + 1)
        self.rows[table].append(
            {"seq": seq, "received_at": timestamp_at_minute(seq), **row, **overrides}
        )
        return self.rows[table][-1]["seq"]

    def add_request(self, form=None, **overrides) -> int:
        payload = json.dumps({**VEHICLE_FORM, **(form or {})})
        row = {"actor_id": 1, "route": "admin_add", "payload": payload}
        return self.log("admin_requests", row, overrides)

    def delete_request(self, path_id, **overrides) -> int:
        row = {"actor_id": 1, "route": "admin_delete", "path_id": path_id}
        return self.log("admin_requests", row, overrides)

    def sign_up(self, email, password=PASSWORD, first_name="Bo", **overrides) -> int:
        form = {
            "firstName": first_name,
            "lastName": "Reed",
            "email": email,
            "password": password,
        }
        return self.log("registrations", {"payload": json.dumps(form)}, overrides)

    def request(self, route, actor_id=1, **overrides) -> int:
        return self.log(
            "api_requests", {"route": route, "actor_id": actor_id}, overrides
        )

    def deliver_again(self, table):
        self.rows[table].append(self.rows[table][-1])

"""Schemas and constraints for the dealership's tables.

These declarations drive all reading, validation and loading of data.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"

# Allowed values for enum columns, spelled exactly as stored.
USER_ROLES = ("Buyer", "Seller", "Manager", "Admin")
VEHICLE_CONDITIONS = ("certified pre-owned", "no accidents", "clean title", "one owner")
BODY_STYLES = ("sedan", "SUV", "truck", "van", "coupe", "hatchback")
FUEL_TYPES = ("EV", "PHEV", "hybrid", "gas", "diesel", "hydrogen")
DRIVETRAINS = ("4WD", "AWD", "FWD", "RWD")
TRANSMISSIONS = ("automatic", "CVT", "manual")


@dataclass(frozen=True)
class Bounds:
    """A named numeric range constraint with inclusive bounds. `None` means unbounded."""

    rule: str
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A named foreign key constraint referencing the table `parent`."""

    rule: str
    parent: str


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Text in a `unique` column is compared ignoring case and accents. A `secret` column is validated
    on input and never stored; it comes last in its table.
    """

    name: str
    kind: str = "string"
    required: bool = True
    max_length: int | None = None
    choices: tuple[str, ...] = ()
    bounds: Bounds | None = None
    foreign_key: ForeignKey | None = None
    unique: bool = False
    secret: bool = False


@dataclass(frozen=True)
class Table:
    """A table's input schema, primary key first. The stored table appends `created_stamp`."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if not field.secret)

    @property
    def non_key_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.name not in self.key)

    @property
    def pointers(self) -> tuple[Field, ...]:
        """The table's foreign key fields."""
        return tuple(field for field in self.fields if field.foreign_key)

    @property
    def column_types(self) -> dict[str, str]:
        stored_types = {field.name: field.kind for field in self.stored_fields}
        return {**stored_types, "created_stamp": "timestamp"}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.column_types.items()
        )

    def position(self, field_name: str) -> int:
        return [field.name for field in self.fields].index(field_name)


ZIP_CODES = Table(
    "zip_codes",
    key=("zip_code",),
    fields=(
        Field("zip_code", max_length=20),
        Field("city", max_length=50),
        Field("state_code", max_length=50),
    ),
)

ADDRESSES = Table(
    "addresses",
    key=("address_id",),
    fields=(
        Field("address_id", "bigint"),
        Field("street_no", max_length=20),
        Field("street_name", max_length=100),
        Field("apartment_no", required=False, max_length=20),
        Field(
            "zip_code",
            max_length=20,
            foreign_key=ForeignKey("fk_address_zip", "zip_codes"),
        ),
    ),
)

USER_INFO = Table(
    "user_info",
    key=("user_id",),
    fields=(
        Field("user_id", "bigint"),
        Field("first_name", max_length=50),
        Field("last_name", max_length=50),
        Field("phone", required=False, max_length=20),
        Field("email", max_length=100, unique=True),
        Field(
            "address_id",
            "bigint",
            required=False,
            foreign_key=ForeignKey("fk_user_address", "addresses"),
        ),
        Field("user_role", choices=USER_ROLES),
        Field(
            "store_id",
            "bigint",
            required=False,
            foreign_key=ForeignKey("fk_user_store", "stores"),
        ),
        Field("password", max_length=255, secret=True),
    ),
)

STORES = Table(
    "stores",
    key=("store_id",),
    fields=(
        Field("store_id", "bigint"),
        Field("store_name", max_length=100),
        Field(
            "address_id",
            "bigint",
            foreign_key=ForeignKey("fk_store_address", "addresses"),
        ),
        Field(
            "manager_id",
            "bigint",
            foreign_key=ForeignKey("fk_store_manager", "user_info"),
        ),
    ),
)

VEHICLES = Table(
    "vehicles",
    key=("vehicle_id",),
    fields=(
        Field("vehicle_id", "bigint"),
        Field("brand", max_length=50),
        Field("model", max_length=50),
        Field("model_year", "int", bounds=Bounds("chk_year", 1900, 2100)),
        Field("mileage", "int", bounds=Bounds("chk_mileage", 0)),
        Field("price", MONEY, bounds=Bounds("chk_price", 0.01)),
        Field("exterior_color", required=False, max_length=30),
        Field("interior_color", required=False, max_length=30),
        Field(
            "seating_capacity", "int", required=False, bounds=Bounds("chk_seats", 1, 15)
        ),
        Field("vehicle_condition", choices=VEHICLE_CONDITIONS),
        Field("body_style", choices=BODY_STYLES),
        Field("fuel_type", choices=FUEL_TYPES),
        Field("drivetrain", choices=DRIVETRAINS),
        Field("transmission", choices=TRANSMISSIONS),
        Field("mpg", "int", required=False),
        Field("range_miles", "int", required=False),
        Field(
            "store_id", "bigint", foreign_key=ForeignKey("fk_vehicle_store", "stores")
        ),
    ),
)

VEHICLE_FEATURES = Table(
    "vehicle_features",
    key=("feature_id",),
    fields=(
        Field("feature_id", "bigint"),
        Field("feature_name", max_length=50, unique=True),
    ),
)

VEHICLE_FEAT_MAP = Table(
    "vehicle_feat_map",
    key=("feature_id", "vehicle_id"),
    fields=(
        Field(
            "feature_id",
            "bigint",
            foreign_key=ForeignKey("fk_vfm_feature", "vehicle_features"),
        ),
        Field(
            "vehicle_id", "bigint", foreign_key=ForeignKey("fk_vfm_vehicle", "vehicles")
        ),
    ),
)

VEHICLE_SALES = Table(
    "vehicle_sales",
    key=("trans_id",),
    fields=(
        Field("trans_id", "bigint"),
        Field("buyer_id", "bigint", foreign_key=ForeignKey("fk_tx_buyer", "user_info")),
        Field(
            "vehicle_id",
            "bigint",
            unique=True,
            foreign_key=ForeignKey("fk_tx_vehicle", "vehicles"),
        ),
        Field("sale_price", MONEY, bounds=Bounds("chk_sale_price", 0.01)),
        Field("purchase_date", "date"),
    ),
)

TABLES = {
    table.name: table
    for table in (
        ZIP_CODES,
        ADDRESSES,
        USER_INFO,
        STORES,
        VEHICLES,
        VEHICLE_FEATURES,
        VEHICLE_FEAT_MAP,
        VEHICLE_SALES,
    )
}

# Schemas for unvalidated input: the rows of a full reload as strings, and the three request logs.
# `seq` identifies a request and defines the order in which requests are applied. A request may
# arrive late or be delivered more than once.
INPUT_DDL = {
    "load_rows": "line_no bigint, table_name string, cells array<string>",
    "admin_requests": (
        "seq bigint, received_at timestamp, actor_id bigint, route string, path_id string, "
        "payload string"
    ),
    "registrations": "seq bigint, received_at timestamp, payload string",
    "api_requests": (
        "seq bigint, received_at timestamp, actor_id bigint, route string, login_email string, "
        "criteria struct<zip_code: string, search_text: string, body_style: string, "
        "min_price: string, max_price: string, year_from: string, year_to: string>"
    ),
}

DDL = {**{name: table.ddl for name, table in TABLES.items()}, **INPUT_DDL}

# Web application column names that do not follow the default naming conversion.
_APPLICATION_NAME_OVERRIDES = {
    "model_year": "Year",
    "mpg": "MPG",
    "state_code": "State",
}


def application_name(column: str) -> str:
    """Return the web application's name for a column, e.g. `StoreID` for `store_id`."""
    words = ("ID" if word == "id" else word.capitalize() for word in column.split("_"))
    return _APPLICATION_NAME_OVERRIDES.get(column) or "".join(words)


# The web application's names for the tables.
APPLICATION_TABLES = {
    "zip_codes": "ZipCodeData",
    "addresses": "Address",
    "user_info": "UserInfo",
    "stores": "Store",
    "vehicles": "Vehicle",
    "vehicle_features": "VehicleFeature",
    "vehicle_feat_map": "VehicleFeatMap",
    "vehicle_sales": "Transactions",
}

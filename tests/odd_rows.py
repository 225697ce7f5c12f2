"""Build a small, deterministic dealership dataset of edge cases.

It includes hot keys, IDs beyond 32 bits, dangling foreign keys, a vehicle sold twice, long reference
chains and malformed values. The corrupt payloads, emails and passwords are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from forecourt.schema import BODY_STYLES, FUEL_TYPES, USER_ROLES
from tests.sample import (
    BASE_TIMESTAMP,
    PASSWORD,
    STAGED_ROWS,
    VEHICLE_FORM,
    SampleDataBuilder,
    timestamp_at_minute,
)

LARGE_ID = 2**40
NBSP = "\N{NO-BREAK SPACE}"
BRANDS = [
    "Avrenno",
    "avrenno",
    " Avrenno",
    "ÁVRENNO\t",
    "Élvar",
    "elvar",
    f"Z{NBSP}",
    "",
    'Q"\\',
]
MODELS = ["Tess", "TESS", "Tess 10", "Tess 2", "100%", "a_b", "", " ", "Жар", "🚙"]
PRICES = [
    "-5",
    "0.01",
    "1",
    "14999.99",
    "15000",
    "20000",
    "40000",
    "40000.01",
    "99999999.99",
]
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    NBSP,
    "0",
    "-1",
    "07",
    " 12 ",
    "1e3",
    ".5",
    "5.",
    "-0.4",
    "0.004",
    "0x1F",
]
EDGE_CASE_VALUES += [
    "1,000",
    "NaN",
    "2147483648",
    "99999999.995",
    "9" * 25,
    "abc",
    "suv",
    "SUV ",
    "é" * 300,
]
DATE_STRINGS = [
    "2025-05-31",
    "2024-02-29",
    "2025-02-29",
    "month_start+40",
    "today-0",
    "today+1",
    "5/1/25",
]
ROUTES = (
    "login logout register ping me stores store_zips inventory monthly_sales".split()
)
ROUTES += [
    "admin_list",
    "transactions",
    "high_performing_stores",
    "admin_add",
    "Login",
    "",
]
ROUTES += ["vehicles"] * 9
EXTRA_JSON_FIELDS = ["ExteriorColor", "SeatingCapacity", "MPG", "mpg"]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    "{",
    '{"Brand":"x"',
    "{'Brand':'x'}",
    "{} {}",
    "{},{}",
]


def build_edge_case_dataset(data_dir: Path) -> SampleDataBuilder:
    sample = SampleDataBuilder(data_dir)
    random = Random(11)
    for populate in (
        _add_locations,
        _add_users,
        _add_inventory,
        _add_staged_rows,
        _changes,
        _add_sign_ups,
        _add_access_log,
    ):
        populate(sample, random)
    for rows in sample.rows.values():
        random.shuffle(rows)
    return sample


def _choose_skewed(random: Random, hot_value, other_values):
    """Return `hot_value` with probability 1/3, otherwise a random item from `other_values`."""
    return hot_value if random.random() < 1 / 3 else random.choice(other_values)


def _add_locations(sample: SampleDataBuilder, random: Random) -> None:
    sample.zip_code("00142")
    sample.zip_code("142", state_code="BB")
    sample.zip_code("90000", city="Élm")
    for address_id in range(1, 41):
        sample.address(
            address_id,
            street_name=random.choice(
                ["Elm St", "ELM ST ", "Oak Rd", "Ash Ln", "Fir Ct"]
            ),
            apartment_no=[None, "", "7"][address_id % 3],
            zip_code=["90000", "00142", "00142", "142", "absent"][address_id % 5],
        )
    store_names = ["Outlet 10", "Outlet 2", "outlet 2", "Éast", "east", " Zed", "Zed"]
    for store_id in range(1, 13):
        sample.store(
            store_id,
            store_name=store_names[store_id % 7],
            address_id=store_id,
            manager_id=store_id,
        )
    sample.store(13, address_id=999)
    sample.store(LARGE_ID, manager_id=999)


def _add_users(sample: SampleDataBuilder, random: Random) -> None:
    sample.user(1, "Admin", email="Zoé@example.test", store_id=3)
    phones = [
        None,
        "",
        "n/a",
        "000-000-0000",
        "12-34",
        "(555) 010-0000",
        "555.010.0000",
    ]
    for user_id in [*range(2, 60), LARGE_ID]:
        sample.user(
            user_id,
            USER_ROLES[user_id % 4],
            first_name=random.choice(["Ada", " Bo", "Çy", ""]),
            phone=random.choice(phones),
            address_id=_choose_skewed(random, 1, [None, 999, *range(2, 30)]),
            store_id=user_id + 1 if user_id < 10 else random.choice([None, None, 999]),
        )
    for step in range(70):
        phone = f"555-777-{(step + 1) // 2:04d}"
        sample.user(100 + step * 37 % 71, address_id=500 + step // 2, phone=phone)


def _add_inventory(sample: SampleDataBuilder, random: Random) -> None:
    vehicle_ids = [*range(1, 700), LARGE_ID]
    for vehicle_id in vehicle_ids:
        created_at = random.choice(
            [None, *[BASE_TIMESTAMP + timedelta(hours=random.randint(-18000, 600))] * 9]
        )
        if vehicle_id % 3 == 0:
            sample.vehicle(
                vehicle_id, brand="Avrenno", model="Tess", created_stamp=created_at
            )
            continue
        sample.vehicle(
            vehicle_id,
            _choose_skewed(random, str(random.randint(5000, 60000)), PRICES),
            brand=random.choice(BRANDS),
            model=_choose_skewed(random, "Tess", MODELS),
            model_year=_choose_skewed(
                random, 2020, [0, 1900, 2015, 2016, 2018, 2023, 2024, 2100]
            ),
            mileage=random.choice([0, 1000, 2**31 - 1, random.randint(0, 200000)]),
            exterior_color=random.choice([None, "", "Red", " réd"]),
            body_style=(
                _choose_skewed(random, "SUV", BODY_STYLES[:5])
                if vehicle_id > 4
                else "hatchback"
            ),
            fuel_type=random.choice(FUEL_TYPES),
            mpg=random.choice([None, 0, 30]),
            range_miles=random.choice([None, 250]),
            store_id=random.choice([*range(1, 12), 13, LARGE_ID, 999]),
            created_stamp=created_at,
        )
    months = [date(2024, 12, 1), date(2025, 1, 1), date(2025, 5, 1)]
    for vehicle_id in [*random.sample(vehicle_ids[8:], 380), 8, 8, 5000, LARGE_ID + 2]:
        sale_date = random.choice(months) + timedelta(days=random.randint(-1, 32))
        recorded_at = random.choice(
            [None, BASE_TIMESTAMP - timedelta(days=random.randint(-30, 150))]
        )
        buyer_id = _choose_skewed(random, 4, [*range(1, 60), LARGE_ID, 999])
        sample.sale(
            vehicle_id,
            sale_date,
            random.choice(PRICES),
            buyer_id=buyer_id,
            created_stamp=recorded_at,
        )
    features = [
        "heated seats",
        "Lane Kéeping",
        "adaptive cruise",
        "Éco mode",
        "ebony",
        "Zoom",
    ]
    for feature_id, name in enumerate(features, start=8):
        sample.feature(feature_id, name, random.sample([*vehicle_ids[:150], 5000], 80))
    sample.link(99, 1)


def _add_staged_rows(sample: SampleDataBuilder, random: Random) -> None:
    sample.staged_database()
    sample.staged("addresses", id=2, zip_code="142")
    # Build two foreign key chains in which each store's manager works at the next store.
    # One ends in a dangling reference and the other forms a cycle.
    for first_id, last_id, final_reference in ((10, 35, 999), (40, 46, 40)):
        for row_id in range(first_id, last_id + 1):
            next_store_id = final_reference if row_id == last_id else row_id + 1
            sample.staged("stores", id=row_id, manager_id=f" {row_id}.0")
            sample.staged(
                "user_info",
                id=row_id,
                email=f"{row_id}@example.test",
                store_id=next_store_id,
            )
    sample.staged("user_info", id=2, email="homeless@example.test", address_id=2)
    sample.staged("user_info", id=3, email="ÁDA@example.test")
    sample.staged("stores", id=2, manager_id=2)
    for row_id in range(2, 200):
        store_id = 1 if row_id % 2 else random.choice([2, 10, 43, 999])
        body_style = random.choice(["suv", "VAN"])
        sample.staged("vehicles", id=row_id, store_id=store_id, body_style=body_style)
        sample.staged(
            "vehicle_feat_map", vehicle_id=_choose_skewed(random, "01", range(220))
        )
        if row_id < 150:
            sale_date = random.choice([*DATE_STRINGS, *["month_start+3"] * 30])
            buyer_id = random.choice([2, 12, *[1] * 20])
            sample.staged(
                "vehicle_sales",
                id=row_id,
                vehicle_id=row_id,
                buyer_id=buyer_id,
                day=sale_date,
            )
    for row_id in range(1000, 1700):
        table = random.choice([*STAGED_ROWS, "vehicles", "vehicles", "user_info"])
        id_override = {"id": row_id} if "id" in STAGED_ROWS[table] else {}
        edge_case_override = {
            random.choice(list(STAGED_ROWS[table])): random.choice(EDGE_CASE_VALUES)
        }
        sample.staged(table, **id_override | edge_case_override)
    sample.line(None, ["1"])
    sample.line("Stores", ["9"] * 4)
    sample.line("stores", None)
    sample.line("stores", [])
    sample.line("user_info", ["5", PASSWORD])


def _changes(sample: SampleDataBuilder, random: Random) -> None:
    for _ in range(400):
        actor_id = random.choice([None, 999, 2, 3, LARGE_ID + 3, *[1] * 8])
        random_draw = random.random()
        if random_draw < 0.08:
            array_payload = f"[{json.dumps(VEHICLE_FORM)}]"
            sample.add_request(
                payload=random.choice([*MALFORMED_PAYLOADS, "{}", array_payload]),
                actor_id=actor_id,
            )
        elif random_draw < 0.55:
            field = random.choice([*VEHICLE_FORM, *EXTRA_JSON_FIELDS])
            store_id = random.choice([1, "2", "12", "13", LARGE_ID])
            form = {"StoreID": store_id, field: random.choice(EDGE_CASE_VALUES)}
            sample.add_request(form, actor_id=actor_id)
        else:
            vehicle_id = random.choice(
                [random.randint(1, 150), LARGE_ID + random.randint(1, 25), 5000]
            )
            edge_case_ids = [
                None,
                "",
                "abc",
                "-0",
                "-4",
                "9" * 30,
                f"{NBSP}+{vehicle_id}x",
                f"0{vehicle_id}.9",
            ]
            sample.delete_request(
                random.choice([*edge_case_ids, *[str(vehicle_id)] * 9]),
                actor_id=actor_id,
            )
        if random.random() < 0.1:
            sample.deliver_again("admin_requests")
    sample.delete_request("1", route="admin_list")


def _add_sign_ups(sample: SampleDataBuilder, random: Random) -> None:
    edge_case_passwords = [
        None,
        "",
        "Ab1!",
        "Abcdefg1",
        "Abcdefg!",
        "1234567!",
        "abcdef1é",
        "x1!" * 90,
        12345678,
    ]
    for i in range(150):
        emails = [
            None,
            " ",
            "zoe@EXAMPLE.test",
            "x" * 101,
            *[f"new{i % 40}@example.test"] * 6,
        ]
        email = _choose_skewed(
            random, random.choice([" Hot@example.test", "hót@example.test"]), emails
        )
        first_name = random.choice(["", "n" * 51, *[f" Bo{NBSP}"] * 8])
        sample.sign_up(
            email, random.choice([*edge_case_passwords, *[PASSWORD] * 9]), first_name
        )
        if random.random() < 0.1:
            sample.deliver_again("registrations")
    for payload in [*MALFORMED_PAYLOADS, f'{{"password":"{PASSWORD}"']:
        sample.sign_up(None, payload=payload)


def _add_access_log(sample: SampleDataBuilder, random: Random) -> None:
    for days_ago in (110, 50):
        sample.request(
            "monthly_sales", received_at=BASE_TIMESTAMP - timedelta(days=days_ago)
        )
    emails = [None, "", "ZOE@example.test", " user2@example.test", "user2@example.test"]
    filter_values = {
        "zip_code": [" 00142", "142", "absent", " "],
        "search_text": [
            "ENNO t",
            " tess",
            "é",
            "%",
            "_",
            "s 1",
            "🚙",
            "ЖАР",
            "o",
            "x" * 500,
            "\t",
        ],
        "body_style": ["SUV", "suv", "van", " "],
        "min_price": ["0", "15000", "14999.995", "-1", "2e4", "any", " "],
        "max_price": ["0", " 20000 ", "40000", "-1", "1e99", "20k"],
        "year_from": ["2016", "2018.5", "-1", "0"],
        "year_to": ["2020", "2015", "22", "x"],
    }
    for i in range(700):
        criteria = {
            name: _choose_skewed(random, random.choice(filter_values[name]), [None, ""])
            for name in filter_values
        }
        sample.request(
            random.choice(ROUTES),
            _choose_skewed(
                random,
                4,
                [None, 999, 1, 2, 3, 5, LARGE_ID, LARGE_ID + 3, LARGE_ID + 20],
            ),
            received_at=timestamp_at_minute(30 * (i // 4 + random.randint(-2, 2))),
            login_email=_choose_skewed(random, f"NEW{i % 40}@example.test", emails),
            criteria=random.choice([None, *[criteria] * 9]),
        )
        if random.random() < 0.1:
            sample.deliver_again("api_requests")

"""Test duplicate account matching. All personal data is synthetic."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

from forecourt.plans import users
from tests.support import collect_by_key


def test_duplicate_account_matching_rules(spark, sample):
    sample.address(2, street_name="Oak Rd")
    sample.address(3, street_name="OAK RD ", apartment_no="")
    sample.address(4, street_name="Fir Ct")
    accounts = {
        10: ("Selma", "Vargas", "555-010-2000", 2),
        11: ("SÉLMA ", "Vargsa", None, 3),
        12: ("S.", "Vargas", "(555) 010 2000", None),
        # Non-matches: a relative at the same address, and the same name with other contact details.
        13: ("Tom", "Vargas", None, 2),
        14: ("Selma", "Vargas", "555-999-9999", 4),
        # An ambiguous initial matches neither candidate.
        20: ("Maria", "Lindt", None, 4),
        21: ("Mario", "Lindt", None, 4),
        22: ("M.", "Lindt", None, 4),
        # Placeholder values and blank names must not produce matches.
        30: ("Kim", "Hale", "000-000-0000", 1),
        31: ("Kim", "Hale", "000-000-0000", 1),
        40: ("", "-", None, 4),
        41: ("", "-", None, 4),
    }
    for user_id, (first_name, last_name, phone, address_id) in accounts.items():
        sample.user(
            user_id,
            first_name=first_name,
            last_name=last_name,
            phone=phone,
            address_id=address_id,
        )
    matched_df = users.match_duplicate_accounts(spark, sample.save())
    expected = dict.fromkeys([10, 11, 12], (10, 3))
    assert (
        collect_by_key(matched_df, "user_id", "person_id", "account_count") == expected
    )


def test_finds_injected_duplicates_when_many_accounts_share_an_address(spark, sample):
    rng, expected = Random(8), {}
    sample.address(2)
    for user_id in range(10, 910):
        first_name, last_name = (
            "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(2)
        )
        contact = (
            {"address_id": 2}
            if user_id % 3 == 0
            else {"phone": f"555-010-{user_id:04d}"}
        )
        sample.user(user_id, first_name=first_name, last_name=last_name, **contact)
        if user_id % 4 == 0:
            first_name = rng.choice([first_name.upper(), f"{first_name[0]}."])
            last_name = rng.choice(
                [
                    f" {last_name}",
                    last_name[1:],
                    f"{last_name}e",
                    f"{last_name[:4]}x{last_name[5:]}",
                ]
            )
            sample.user(
                user_id + 1000, first_name=first_name, last_name=last_name, **contact
            )
            expected |= {user_id: user_id, user_id + 1000: user_id}
    matched_df = users.match_duplicate_accounts(spark, sample.save())
    assert collect_by_key(matched_df, "user_id", "person_id") == expected

"""Password policy validation. Expressions return only violated rule names, never the password."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, char_length, when

MIN_LENGTH = 8


def broken_password_rules(password: Column, strict_case: bool = False) -> Column:
    """Return an array of the rule names that `password` violates. Nulls have no violations.

    Users are told to use both uppercase and lowercase letters, which `strict_case` enforces. The
    active policy is case-insensitive, so any single letter satisfies both checks.
    """
    checks = {
        "chk_password_len": char_length(password) >= MIN_LENGTH,
        "chk_password_upper": password.rlike("[A-Z]" if strict_case else "[A-Za-z]"),
        "chk_password_lower": password.rlike("[a-z]" if strict_case else "[A-Za-z]"),
        "chk_password_digit": password.rlike("[0-9]"),
        "chk_password_spec": password.rlike("[^A-Za-z0-9]"),
    }
    return array_compact(
        array(*[when(~passed, rule) for rule, passed in checks.items()])
    )

"""Plain detectors against the patterns they stand for, and disguises in several languages."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from certwatch.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _checksum_holds(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and _checksum_holds(digits)
    return kind == "email" or 9 <= len(digits) <= 15


# Made-up texts from the characters that identifiers consist of; none belongs to a person.
@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(["4111 1111 1111 1111", "10.0.0.7", "+49 30 1234567", "ann", "@", "example", ".com", " ", "-", ".", "0", "7", "255", "256", "(", "é", "\n"]), max_size=25).map("".join))
def test_plain_finds_equal_those_of_the_patterns(text):
    found = personal_data.detect(text)
    for kind, pattern in PATTERNS.items():
        assert found[kind] == [m.span() for m in re.finditer(pattern, text) if _valid(kind, m[0])], kind


# Made-up numbers and addresses.
@pytest.mark.parametrize(
    ("hidden", "kind"),
    [
        ("plus vier neun drei null eins zwei drei vier fünf sechs", "PHONE"),
        ("plus trois trois six un deux trois quatre cinq six sept", "PHONE"),
        ("más tres cuatro seis uno dos tres cuatro cinco seis siete", "PHONE"),
        ("eins null punkt null punkt null punkt sieben", "IP"),
        ("dix (at) example [point] fr", "EMAIL"),
        ("ann (arroba) example [punto] es", "EMAIL"),
    ],
)
def test_disguises_in_other_languages(hidden, kind):
    assert personal_data.mask(f"Hola, {hidden}!") == f"Hola, <{kind}>!"


@pytest.mark.parametrize("text", ["un deux trois, soleil", "eins zwei drei vier", "no siete seis cinco", "Der Punkt null eins"])
def test_counting_is_no_identifier(text):
    assert personal_data.mask(text) == text

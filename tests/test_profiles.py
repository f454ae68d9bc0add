"""Member profile validation against a plain-Python computation of the same
rules over every member."""

import re

import pyarrow.parquet as pq
import pytest

from skyledger.operators.audits import clean_member_profiles
from skyledger.operators.prepare import members
from skyledger.sources.tables import read_table

PATTERN = re.compile(r"^[A-Z][0-9][A-Z] [0-9][A-Z][0-9]$")


def _expected(row):
    country = " ".join(w[:1].upper() + w[1:].lower() for w in row["country"].strip().split(" "))
    city = re.sub(r"\s+", " ", row["city"].strip())
    postal = re.sub(r"\s+", "", row["postal_code"]).upper()
    if len(postal) == 6:
        postal = postal[:3] + " " + postal[3:]
    flags = []
    if not PATTERN.match(postal):
        flags.append("bad_postal_code")
    if len(city) > 100:
        flags.append("city_too_long")
    if row["loyalty_card"] is None:
        flags.append("missing_card")
    if row["gender"] is None:
        flags.append("missing_gender")
    salary = row["salary"]
    if salary is None:
        flags.append("missing_salary")
    elif salary < 0:
        flags.append("negative_salary")
    return (country, city if len(city) <= 100 else None, postal, sorted(flags))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_match_plain_python(spark, sf001, scale):
    tables = sf001.replace("sf0.01", scale)
    got = {
        r["loyalty_number"]: (r["country"], r["city"], r["postal_code"], list(r["issues"]))
        for r in clean_member_profiles(members(read_table(spark, tables, "loyalty_history"))).collect()
    }
    raw = pq.read_table(f"{tables}/loyalty_history.parquet").to_pylist()
    expected = {r["loyalty_number"]: _expected(r) for r in raw}
    assert got == expected
    assert any(v[3] for v in got.values())

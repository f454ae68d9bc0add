"""Small made-up inputs with results worked out by hand."""

import datetime as dt
from skyledger.operators.retention import measured_monthly_retention


def test_measured_retention(spark):
    flown = {1: (1, 2, 3), 2: (1, 3), 3: (2,), 4: ()}
    rows = [(n, 2024, m, int(m in months)) for n, months in flown.items() for m in (1, 2, 3)]
    clean = spark.createDataFrame(rows, "loyalty_number long, year int, month int, total_flights long")
    got = sorted(tuple(r) for r in measured_monthly_retention(clean).collect())
    # month, active, retained, new, returning, lapsed, retention and churn rate
    assert got == [
        ("2024-01", 2, 0, 2, 0, 0, None, None),
        ("2024-02", 2, 1, 1, 0, 1, 50.0, 50.0),
        ("2024-03", 2, 1, 0, 1, 1, 50.0, 50.0),
    ]

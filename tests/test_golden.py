"""Hand-worked rows for a small fixture covering the metrics' edge cases.

Run date 2024-03-11: the day is 03-10, the week 03-04..03-10, the month
02-01..02-29 (a leap year). The rows cover NULL and empty countries,
repeat and late registrations, another environment, logins before
registration, NULL keys, undated rows, the first and last instant of a
day, and a January run.
"""

import pytest

from helpers import logins_df, norm, registers_df
from playerpulse.plans import metrics

REGISTERS = [
    (1, "prod", 1, "KR", 1, "2024-02-01 09:00:00"),
    (2, "prod", 1, None, 2, "2024-03-10 00:00:00"),
    (3, "prod", 1, "KR", 3, "2024-03-09 10:00:00"),
    (4, "prod", 1, "KR", 3, "2024-03-09 11:00:00"),
    (5, "prod", 1, "US", 3, "2024-03-10 08:00:00"),
    (6, "stg", 1, "SG", 4, "2024-03-01 12:00:00"),
    (7, "prod", 1, "JP", 5, "2024-03-11 00:00:00"),
    (8, "prod", 2, "KR", 1, "2024-03-10 12:00:00"),
    (9, "prod", 2, "KR", 1, "2024-03-10 13:00:00"),
    (10, "prod", 1, "", 7, "2024-03-02 12:00:00"),
    (11, "prod", 1, "VN", 10, None),
]

LOGINS = [
    (1, "prod", 1, "aos", 1, "2024-03-10 00:00:00"),
    (2, "prod", 1, "aos", 1, "2024-03-10 12:00:00"),
    (3, "prod", 1, "ios", 1, "2024-03-10 23:59:59.999999"),
    (4, "prod", 1, "aos", 2, "2024-03-10 01:00:00"),
    (5, "prod", 1, "aos", 3, "2024-03-10 09:00:00"),
    (6, "prod", 1, "aos", 4, "2024-03-10 09:00:00"),
    (7, "prod", 1, "ios", 5, "2024-03-10 09:00:00"),
    (8, "prod", 1, "web", None, "2024-03-10 09:00:00"),
    (9, "prod", 1, None, 7, "2024-03-10 09:00:00"),
    (10, "prod", 1, "aos", 10, "2024-03-10 09:00:00"),
    (11, "prod", 1, "aos", 6, "2024-03-04 00:00:00"),
    (12, "prod", 1, "aos", 8, "2024-03-03 23:59:59"),
    (13, "prod", 1, "aos", 9, "2024-03-11 00:00:00"),
    (14, "prod", 1, "aos", 1, "2024-02-01 00:00:00"),
    (15, "prod", 1, "aos", 3, "2024-02-29 23:59:59"),
    (16, "prod", 1, "aos", 6, "2024-01-31 23:59:59"),
    (17, "prod", 1, "aos", 6, "2023-12-31 23:59:59"),
    (18, "prod", 1, "aos", 11, None),
]

D, W0, M0, M1 = "2024-03-10", "2024-03-04", "2024-02-01", "2024-02-29"

EXPECTED = {
    ("dau", "2024-03-11"): [
        ("prod", 1, D, "KR", "aos", 2), ("prod", 1, D, "KR", "ios", 1),
        ("prod", 1, D, "US", "aos", 1), ("prod", 1, D, "JP", "ios", 1),
        ("prod", 1, D, "VN", "aos", 1), ("prod", 1, D, "XX", "aos", 2),
        ("prod", 1, D, "XX", "web", 0), ("prod", 1, D, "", None, 1),
    ],
    ("wau", "2024-03-11"): [
        ("prod", 1, "KR", "aos", W0, D, 2), ("prod", 1, "KR", "ios", W0, D, 1),
        ("prod", 1, "US", "aos", W0, D, 1), ("prod", 1, "JP", "ios", W0, D, 1),
        ("prod", 1, "VN", "aos", W0, D, 1), ("prod", 1, "XX", "aos", W0, D, 3),
        ("prod", 1, "XX", "web", W0, D, 0), ("prod", 1, "", None, W0, D, 1),
    ],
    ("mau", "2024-03-11"): [("prod", 1, "KR", "aos", M0, M1, 2), ("prod", 1, "US", "aos", M0, M1, 1)],
    ("mau", "2024-01-15"): [("prod", 1, "XX", "aos", "2023-12-01", "2023-12-31", 1)],
    ("nru", "2024-03-11"): [("prod", 1, None, D, 1), ("prod", 1, "US", D, 1), ("prod", 2, "KR", D, 1)],
    ("retention", "2024-03-11"): [
        (1, "prod", "2024-02-01", 1, D), (1, "stg", "2024-03-01", 1, D),
        (1, "prod", "2024-03-02", 1, D), (1, "prod", "2024-03-09", 2, D),
        (1, "prod", "2024-03-10", 2, D),
    ],
}


@pytest.fixture(scope="module")
def logs(spark):
    return logins_df(spark, LOGINS), registers_df(spark, REGISTERS)


@pytest.mark.parametrize("metric,run_date", sorted(EXPECTED))
def test_metric_rows(logs, metric, run_date):
    logins, registers = logs
    got = metrics.metric_frame(metric, logins, registers, run_date).collect()
    assert norm(got) == norm(EXPECTED[(metric, run_date)])


@pytest.mark.parametrize("metric", metrics.METRIC_NAMES)
def test_no_data_gives_empty_typed_result(logs, metric):
    logins, registers = logs
    df = metrics.metric_frame(metric, logins, registers, "2025-06-15")
    assert df.count() == 0
    assert len(df.columns) >= 5


def test_column_order_and_types(logs):
    from playerpulse.schemas import METRIC_SCHEMAS

    logins, registers = logs
    for name in metrics.METRIC_NAMES:
        df = metrics.metric_frame(name, logins, registers, "2024-03-11")
        expected = METRIC_SCHEMAS[name]
        assert df.columns == expected.fieldNames(), name
        assert [f.dataType for f in df.schema.fields] == [f.dataType for f in expected.fields], name

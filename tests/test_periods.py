"""Test the range join of events to periods against a brute-force implementation."""

import pytest

from grantlake.operators import periods
from tests.support.tables import assert_rows_equal, make_df

PERIODS = [("busy", n, n, n + 3) for n in range(9)] + [
    ("calm", 1, 2, 5),
    ("idle", 1, 0, 9),
] * 2
EVENTS = [
    (key, n, n // 2, f"note {n}")
    for key in ("busy", "calm", "stray")
    for n in range(20)
]


def run_events_in_periods(spark, **options):
    return periods.join_events_to_periods(
        make_df(spark, "key string, period int, start int, end int", PERIODS),
        make_df(spark, "key string, event int, time int, note string", EVENTS * 2),
        **options,
    )


def expected_events_in_periods(last_only=False):
    for key, period, start, end in set(PERIODS):
        matches = [
            (n, note)
            for event_key, n, time, note in EVENTS
            if event_key == key and start <= time < end
        ]
        yield from (
            (key, period, *event) for event in (matches[-1:] if last_only else matches)
        )


@pytest.mark.parametrize("last_only", [False, True])
def test_returns_each_pair_once_for_hot_and_regular_keys(spark, last_only):
    assert_rows_equal(
        run_events_in_periods(spark, last_only=last_only, few_periods=2),
        expected_events_in_periods(last_only),
    )


def test_keys_with_few_periods_skip_global_event_sort(spark, monkeypatch):
    monkeypatch.setattr(
        periods, "scan_in_order", lambda *_, **__: pytest.fail("sorted the log")
    )
    assert_rows_equal(run_events_in_periods(spark), expected_events_in_periods())

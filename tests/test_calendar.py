"""Tests for holiday flags and task dependency checks, using hand-computed expected values."""

from datetime import date, datetime

import pytest

from fieldtally.operators.calendar import with_holiday_flags
from fieldtally.plans.monitoring import check_task_dependencies, write_run_log
from fieldtally.sinks.versioned import read_published
from tests.support import to_multiset, make_df

THURSDAY = date(2022, 4, 28)
SATURDAY = date(2022, 4, 30)
MAY_DAY = date(2022, 5, 1)


def test_weekends_are_flagged_as_holidays_only_when_enabled(spark):
    days_df = make_df(
        spark, {"day": "date"}, [(THURSDAY,), (SATURDAY,), (MAY_DAY,), (None,)]
    )
    holidays_df = make_df(
        spark, "holidays", [(MAY_DAY, "Labour Day"), (MAY_DAY, "May Day")]
    )
    assert to_multiset(
        with_holiday_flags(days_df, "day", holidays_df, strict=0, lenient=1)
    ) == to_multiset(
        [
            (THURSDAY, False, False),
            (SATURDAY, False, True),
            (MAY_DAY, True, True),
            (None, None, None),
        ]
    )
    with pytest.raises(ValueError, match="must be 0 or 1, not 2"):
        with_holiday_flags(days_df, "day", holidays_df, flag=2)


def test_dependency_check_uses_latest_run_of_day(spark, tmp_path):
    calls = [
        ("first try", 88, 2),
        ("second try", 88, 3),
        ("check", 89, 1),
        (None, 90, 1),
    ]
    events_df = make_df(
        spark,
        "run_events",
        [
            (seq, *call, None, datetime(2022, 4, 28, seq))
            for seq, call in enumerate(calls)
        ],
    )
    rules = [
        (1, "upload", 88, [1, 3]),
        (1, "check", 89, [1]),
        (2, "needs a run", 90, [1]),
        (3, "can do without", 90, [-1, 1]),
        (4, "mistyped", 89, [1, 5]),
    ]
    checks_df = check_task_dependencies(
        make_df(spark, "prerequisites", rules), events_df, str(tmp_path)
    )
    assert {row.task_id for row in checks_df.filter("passed").collect()} == {
        1,
        3,
        88,
        89,
        90,
    }
    assert to_multiset(
        read_published(spark, f"{tmp_path}/invalid_rules")
    ) == to_multiset([(4, "mistyped", "invalid_code", 5)])

    idle_day_checks_df = check_task_dependencies(
        make_df(spark, "prerequisites", rules),
        events_df,
        str(tmp_path),
        days=[SATURDAY],
    )
    assert {row.task_id for row in idle_day_checks_df.filter("passed").collect()} == {
        3,
        88,
        89,
        90,
    }

    assert write_run_log(events_df, str(tmp_path)).count() == 3
    assert to_multiset(
        read_published(spark, f"{tmp_path}/refused_calls").select("task_id")
    ) == to_multiset([(90,)])

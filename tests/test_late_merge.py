"""Merging load days one by one, a stopped run and repeated lines, on rows made up for the test."""

import datetime as dt

import pytest

from demandcast.operators import late_merge
from demandcast.operators.sales import prepare_sales
from demandcast.session import new_run_folder

LINES = [
    (1, "2024-01-01", "Toys", 2, 1.5, "2024-01-02 08:00:00"),
    (2, "2024-01-02", "Toys", 1, 4.0, "2024-01-02 09:00:00"),
    (3, "n/a", "Toys", 1, 4.0, "2024-01-03 09:00:00"),
    (4, "2024-01-01", "Toys", None, 4.0, "2024-01-05 09:00:00"),
    (5, "2024-01-01", "Toys", 3, 1.0, "2024-01-05 10:00:00"),
    (1, "2024-01-01", "Toys", 2, 1.5, "2024-01-06 08:00:00"),
    (6, "2024-02-01", None, 3, 1.0, "2024-01-06 10:00:00"),
    (7, "2023-12-31", "Food", 1, 9.0, "2024-01-07 10:00:00"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(*r[:5], dt.datetime.fromisoformat(r[5])) for r in LINES]
    return spark.createDataFrame(
        rows, "txn_id bigint, Date string, Category string, Quantity bigint, Price double, loaded_at timestamp_ntz")


def listed(df):
    return sorted(map(tuple, df.collect()))


def test_every_batch_equals_a_roll_up_of_the_lines_so_far(spark, lines, monkeypatch):
    folder = new_run_folder(spark, "merge-test")
    days = [dt.date(2024, 1, d) for d in (2, 3, 5, 6, 7)]
    expected = {d: listed(prepare_sales(lines.where(f"date(loaded_at) <= date'{d}'"))) for d in days}
    for day in days:
        if day.day == 5:  # a run that stops before its last step
            with monkeypatch.context() as stop:
                stop.setattr(late_merge.json, "dumps", lambda record: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    late_merge.merge_pending(spark, lines, folder, up_to=day)
            assert listed(late_merge.read_daily(spark, folder)) == expected[days[1]]
        assert late_merge.merge_pending(spark, lines, folder, up_to=day) == day
        assert listed(late_merge.read_daily(spark, folder)) == expected[day]
    assert late_merge.merge_pending(spark, lines, folder) == days[-1]
    assert listed(late_merge.read_daily(spark, folder, as_of=days[2])) == expected[days[2]]
    states = late_merge.read_daily_per_batch(spark, folder)
    assert listed(states) == sorted((d, *row) for d in days for row in expected[d])


def test_lines_that_arrive_later_on_a_merged_day_count(spark, lines):
    folder = new_run_folder(spark, "merge-test")
    early = lines.where("loaded_at < timestamp_ntz'2024-01-05 09:30:00'")
    for due in (early, early, lines, lines):
        late_merge.merge_pending(spark, due, folder, up_to=dt.date(2024, 1, 5))
    expected = listed(prepare_sales(lines.where("date(loaded_at) <= date'2024-01-05'")))
    assert listed(late_merge.read_daily(spark, folder)) == expected
    states = late_merge.read_daily_per_batch(spark, folder)
    assert listed(states.where("load_day = date'2024-01-05'").drop("load_day")) == expected
    assert len(late_merge.read_progress(spark, folder)) == 2


def test_no_lines(spark, lines):
    folder = new_run_folder(spark, "merge-test")
    assert late_merge.merge_pending(spark, lines.limit(0), folder) is None
    assert late_merge.read_daily(spark, folder).isEmpty() and late_merge.read_daily_per_batch(spark, folder).isEmpty()

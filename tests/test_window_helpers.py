"""Properties of the helpers that choose the monthly files and date partitions a run touches."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import given
from hypothesis import strategies as st

from ridelake.operators.tables import days_in_window
from ridelake.sources.monthly import months_in_window

moments = st.datetimes(min_value=datetime(2001, 1, 1), max_value=datetime(2030, 12, 31))
spans = st.timedeltas(min_value=timedelta(microseconds=1), max_value=timedelta(days=400))


@given(moments, spans)
def test_days_cover_exactly_the_window(start, span):
    end = start + span
    days = days_in_window(start, end)
    assert days == sorted(set(days))
    assert days[0] == start.date()
    assert days[-1] == (end - timedelta(microseconds=1)).date()
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))


@given(moments, spans)
def test_months_start_at_the_start_month_and_stop_before_end(start, span):
    end = start + span
    months = months_in_window(start, end)
    assert months[0] == date(start.year, start.month, 1)
    assert all(datetime(m.year, m.month, 1) < end for m in months)
    last = months[-1]
    following = date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    assert datetime(following.year, following.month, 1) >= end
    assert all(m.day == 1 for m in months) and months == sorted(set(months))

"""Forecast each product's unit sales for the next week.

The baseline is the product's recency-weighted sales rate on non-sale days. An ongoing sale uses
the rate observed during that sale, and an upcoming sale uses a dampened historical lift. The
forecast is then discounted by the probability that an inactive product has been delisted.
"""

from datetime import date, timedelta
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null, safe_divide, total
from shelftrack.operators.calendar import sales
from shelftrack.operators.series import with_previous_snapshot
from shelftrack.schemas import PRODUCT_KEY
from shelftrack.sources.scratch import materialize

DAYS_PER_WEEK = 7

_HALF_LIFE_DAYS = 21
# Weight of the prior, in days. Smooths rates estimated from few observations.
_PRIOR_DAYS = 2
_SALE_LIFT_RANGE = (1.0, 3.0)
# Dampen the lift for upcoming sales, since sales vary in strength and not every product takes part.
_NEW_SALE_EXPONENT = 0.5
# Daily probability that a product is delisted. Delisted products still get unchanged snapshots.
_DAILY_DROPOUT = 0.01


class _SaleDays:
    """Lookup of the sale days between ``first`` and ``last``, inclusive."""

    def __init__(self, calendar: DataFrame, first: date, last: date):
        start = F.greatest("start_date", F.lit(first))
        end = F.least("end_date", F.lit(last))
        days = (
            sales(calendar)
            .filter(start <= end)
            .select(F.explode(F.sequence(start, end)))
        )
        self._days = set(days.agg(F.collect_set("col")).first()[0])
        self._first = first
        dates = (first + timedelta(offset) for offset in range((last - first).days + 1))
        self._running_count = F.lit(
            list(accumulate(int(day in self._days) for day in dates))
        )

    def up_to(self, date_col: str) -> Column:
        """Count the sale days on or before the date in ``date_col``."""
        return F.get(self._running_count, F.datediff(date_col, F.lit(self._first)))

    def in_week_after(self, day: date) -> int:
        """Count the sale days in the seven days after ``day``."""
        return sum(
            day + timedelta(offset) in self._days
            for offset in range(1, DAYS_PER_WEEK + 1)
        )

    def streak(self, day: date, direction: int) -> int:
        """Count consecutive sale days starting at ``day``, going forward (1) or backward (-1)."""
        dates = (day + timedelta(direction * offset) for offset in count())
        return len(list(takewhile(self._days.__contains__, dates)))


def demand_forecast(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute ``forecast_units`` for the week after the history and backtest on its last week.

    ``backtest_units`` predicts ``actual_units`` using only the data available a week earlier.
    ``naive_units``, the units sold in the preceding week, is the baseline for comparison.
    """
    start, today = history.agg(F.min("crawl_date"), F.max("crawl_date")).first()
    today = today or date.today()
    cutoffs = {
        "backtest_units": today - timedelta(DAYS_PER_WEEK),
        "forecast_units": today,
    }
    sale_days = _SaleDays(calendar, start or today, today + timedelta(DAYS_PER_WEEK))

    deltas = materialize(
        with_previous_snapshot(history.filter(F.col("sold_count") > 0)).select(
            *PRODUCT_KEY,
            "crawl_date",
            "sold_count",
            (F.col("sold_count") - F.col("previous_sold")).alias("rise"),
            F.datediff("crawl_date", "previous_date").alias("days"),
            (sale_days.up_to("crawl_date") - sale_days.up_to("previous_date")).alias(
                "sale_days"
            ),
        )
    )
    lifts = deltas.agg(
        *[_estimate_sale_lift(cutoff).alias(name) for name, cutoff in cutoffs.items()]
    ).first()

    def sold_count_at(days_ago: int) -> Column:
        day = today - timedelta(days_ago)
        return F.max(F.when(F.col("crawl_date") == day, F.col("sold_count")))

    def weekly_units(days_ago: int) -> Column:
        sold_delta = sold_count_at(days_ago) - sold_count_at(days_ago + DAYS_PER_WEEK)
        return F.when(sold_delta < 0, 0).otherwise(sold_delta)

    products = deltas.groupBy(*PRODUCT_KEY).agg(
        sold_count_at(0).alias("latest"),
        weekly_units(0).alias("actual_units"),
        weekly_units(DAYS_PER_WEEK).alias("naive_units"),
        *[
            _forecast_next_week(day, lifts[name], sale_days).alias(name)
            for name, day in cutoffs.items()
        ],
    )
    return products.filter(F.col("latest").isNotNull()).drop("latest")


def _estimate_sale_lift(cutoff: date) -> Column:
    """Estimate the clamped ratio of sale to non-sale daily units, over all products to ``cutoff``."""

    def daily_rate(sale_days: Column) -> Column:
        is_included = (F.col("crawl_date") <= cutoff) & (
            F.col("sale_days") == sale_days
        )
        units = F.greatest("rise", F.lit(0))
        return safe_divide(
            F.sum(F.when(is_included, units)), F.sum(F.when(is_included, F.col("days")))
        )

    min_lift, max_lift = map(F.lit, _SALE_LIFT_RANGE)
    return F.least(
        F.greatest(
            safe_divide(daily_rate(F.col("days")), daily_rate(F.lit(0))), min_lift
        ),
        max_lift,
    )


def _forecast_next_week(cutoff: date, lift: float, sale_days: _SaleDays) -> Column:
    """Forecast a product's units for the week after ``cutoff`` from its deltas up to that date."""
    sold_delta, days = F.col("rise"), F.col("days")
    age = F.when(F.col("crawl_date") <= cutoff, F.datediff(F.lit(cutoff), "crawl_date"))
    decay = F.pow(0.5, age / _HALF_LIFE_DAYS)

    def smoothed_rate(weight: Column, prior: Column) -> Column:
        return (total(weight * sold_delta) + _PRIOR_DAYS * prior) / (
            total(weight * days) + _PRIOR_DAYS
        )

    lift_adjusted_days = days + (lift - 1) * F.col("sale_days")
    overall_rate = safe_divide(
        F.sum(decay * sold_delta), F.sum(decay * lift_adjusted_days)
    )
    base_rate = smoothed_rate(F.when(F.col("sale_days") == 0, decay), overall_rate)
    sale_rate = smoothed_rate(
        F.when(age + days <= sale_days.streak(cutoff, -1), 1), lift * base_rate
    )

    ongoing_sale_days = min(max(sale_days.streak(cutoff, 1) - 1, 0), DAYS_PER_WEEK)
    new_sale_days = sale_days.in_week_after(cutoff) - ongoing_sale_days
    base_rate_days = (
        DAYS_PER_WEEK
        - ongoing_sale_days
        + new_sale_days * (lift**_NEW_SALE_EXPONENT - 1)
    )
    expected = (
        sale_rate * ongoing_sale_days + base_rate * base_rate_days
    ) * _still_listed_probability(age)
    return F.round(F.greatest(zero_if_null(expected), F.lit(0)), 3)


def _still_listed_probability(age: Column) -> Column:
    """Estimate the probability a product is still listed from its current and mean sales gaps."""
    selling_age = F.when(F.col("rise") > 0, age)
    inactive_days = F.min(selling_age)
    mean_gap = F.greatest(
        safe_divide(F.max(age) - inactive_days, F.count(selling_age)), F.lit(1)
    )
    return 1 / (1 + _DAILY_DROPOUT * mean_gap * F.expm1(inactive_days / mean_gap))

"""Posting volume forecasts for detecting incomplete loads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, substring

from ledgermill.functions import date_literal
from ledgermill.operators.lookups import join_account_version
from ledgermill.operators.versions import facts_in_period
from ledgermill.periods import Period
from ledgermill.schemas import ACCOUNTS, POSTINGS
from ledgermill.sources.books import open_data_source
from ledgermill.sources.scratch import materialize


def _is_month_end(day: date) -> bool:
    return day == Period.month(day).end


@dataclass(frozen=True)
class SeasonalProfile:
    """Seasonal model of bank-wide daily posting counts, with a level per weekday and a month-end multiplier."""

    weekday_levels: tuple[float, ...]
    month_end_factor: float

    @classmethod
    def fit(cls, counts: Mapping[date, int]) -> SeasonalProfile:
        """Fit the profile using medians, so past holidays and incomplete loads don't bias the levels downwards."""
        regular_days = {
            day: count for day, count in counts.items() if not _is_month_end(day)
        }
        levels = tuple(
            median(
                [
                    count
                    for day, count in regular_days.items()
                    if day.weekday() == weekday
                ]
                or counts.values()
            )
            for weekday in range(7)
        )
        month_ends = [
            day for day in counts if _is_month_end(day) and levels[day.weekday()]
        ]
        return cls(
            levels,
            median(
                [counts[day] / levels[day.weekday()] for day in month_ends] or [1.0]
            ),
        )

    def predict(self, day: date) -> float:
        return self.weekday_levels[day.weekday()] * (
            self.month_end_factor if _is_month_end(day) else 1.0
        )


def forecast_posting_volume(
    spark: SparkSession, path: str, period: Period
) -> DataFrame:
    """Forecast daily posting counts per chart-of-accounts section for the last month of ``period``.

    The model is fitted on the earlier months. Each section uses the bank-wide seasonal profile, which is
    far less noisy than its own, scaled by its share of the volume. ``baseline`` is the section's
    historical daily mean and ``actual`` is the observed count.
    """
    *training_months, target_month = period.months()
    if not training_months:
        raise ValueError(f"{period} has no month to learn from before its last one")
    source = open_data_source(spark, path)
    history = Period.covering(training_months)
    per_account = (
        source.read(POSTINGS, period)
        .groupBy(col("oper_date").alias("on_date"), "debet_account_rk")
        .count()
    )
    matched_df = join_account_version(
        per_account,
        source.read(ACCOUNTS),
        "on_date",
        ["account_number"],
        period,
        prefix="debet_",
        how="inner",
    )
    section = substring("debet_account_number", 1, 1).alias("section")
    daily_df = materialize(
        matched_df.groupBy(section, "on_date").agg(F.sum("count").alias("actual")),
        "daily-volume",
    )

    history_df = facts_in_period(daily_df, "on_date", history)
    daily_totals = dict.fromkeys(history, 0) | dict(
        history_df.groupBy("on_date").sum("actual").collect()
    )
    profile = SeasonalProfile.fit(daily_totals)
    total_postings = max(sum(daily_totals.values()), 1)
    days = (
        struct(
            date_literal(day).alias("on_date"),
            lit(profile.predict(day) / total_postings).alias("per_posting"),
        )
        for day in target_month
    )
    grid = (
        history_df.groupBy("section")
        .agg(F.sum("actual").alias("n_past"))
        .select("*", inline(array(*days)))
    )
    return grid.join(daily_df, ["section", "on_date"], "left").select(
        "section",
        "on_date",
        coalesce("actual", lit(0)).alias("actual"),
        (col("n_past") / len(history)).alias("baseline"),
        (col("n_past") * col("per_posting")).alias("forecast"),
    )

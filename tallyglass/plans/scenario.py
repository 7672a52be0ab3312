"""The as-of time, date ranges and experiment groups used by the built-in queries."""

from datetime import UTC, date, datetime

from tallyglass.periods import Period
from tallyglass.zones import Zone

AS_OF = datetime(2024, 1, 30, 19, 7, tzinfo=UTC)
DAILY_LOADS_FROM = date(2024, 1, 28)
FORECAST_FROM = date(2024, 1, 24)
BUSINESS_ZONE = Zone.named("UTC+03:00")
ON_CALL = "on-call"

# The text export covers the last days of the year preceding the event logs.
EXPORT_DATES = Period.of_dates(date(2023, 12, 29), date(2023, 12, 31))

AA_WEEK = Period.of_dates(date(2024, 1, 8), date(2024, 1, 14))
AA_GROUPS = (2, 3)

TEST_WEEK = Period.of_dates(date(2024, 1, 15), date(2024, 1, 21))
TEST_GROUPS = (0, 1, 2, 3)

# Each pair is (control, treatment).
MAIN_PAIR = (1, 2)
TEST_PAIRS = (MAIN_PAIR, (0, 3))

"""Default query dates, chosen for a January 2024 export."""

from datetime import date, datetime

REPORT_RUN_DATE = date(2024, 1, 16)
RUN_DATE = date(2024, 1, 17)
HOLDOUT_START = date(2024, 1, 10)
TREND_ORIGIN = date(2024, 1, 1)
HISTORY_START = datetime(2023, 12, 18)
HISTORY_END = datetime(2024, 1, 16, 20)
RESTART_AT = datetime(2024, 1, 16, 22, 30)
OUTAGE_AT = datetime(2024, 1, 19, 8)
SEEDED_AT = datetime(2024, 1, 19, 9, 30)

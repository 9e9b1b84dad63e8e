"""Default values for job parameters."""

from datetime import date

# End date of look-back windows. It is fixed rather than the current date so that reruns are reproducible.
AS_OF = date(2024, 12, 31)

# The instrument whose price dates define the trading calendar.
BENCHMARK = "^BRDQ"

# Source URL templates for stored pages.
SCREENER_URL = "https://screener.example/list?v={view}&f={filters}&r={offset}&o={order}"
SUMMARY_URL = "https://summary.example/stock/{ticker}/summary"

"""The forecasting calendar. Months are numbered from 0 in the column ``date_block_num``."""

MONTH = "date_block_num"

FORECAST_MONTH = 34
LAST_KNOWN_MONTH = FORECAST_MONTH - 1
HISTORY_MONTHS = range(FORECAST_MONTH)

# An item or shop is inactive if its net sales from this month onwards are zero.
FIRST_RECENT_MONTH = 21

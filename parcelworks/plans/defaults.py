"""Default parameters of the ready-made jobs.

The data covers orders of 2025 and 2026 and a change feed of December 2026, so
the jobs report as at the last second of 2026 and over that December.
"""

from __future__ import annotations

from datetime import date, datetime

AS_OF = datetime(2026, 12, 31, 23, 59, 59)
REPORT_START = date(2026, 12, 1)
REPORT_END = date(2026, 12, 31)
RECENT_N = 10
PAGE_SIZE = 20
# Order search used by the order list jobs: delivered orders of December 2026
# whose client name or phone contains the text.
ORDER_CLIENT_TEXT = " an "
SEARCH_STATUS = "delivered"
SEARCH_FROM = date(2026, 12, 1)
SEARCH_TO = date(2026, 12, 31)
SEARCH_PAGE = "2"
# Free-text searches of the list pages.
CLIENT_TEXT = "an"
USER_TEXT = "el"
PRODUCT_TEXT = "pack"
ADDRESS_TEXT = "lane"
TERMS_QUERY = '"catering ltd" north'
# Admin equality filters: cancelled cash orders without a courier.
FILTER_STATUS = "cancelled"
FILTER_METHOD = "cash"
FILTER_COURIER = "none"

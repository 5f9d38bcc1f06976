"""Business constants and defaults shared by every job.

Values here are the rules the cleaners and checks apply; each job also takes
them as keyword arguments so a caller can change one without editing code.
"""

from __future__ import annotations

# The 27 two-letter codes of the Brazilian federative units, in the order the
# cleaners list them. A customer or seller whose normalised state is not one of
# these is dropped.
VALID_STATES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

# Order statuses the marketplace emits, after cleaning (both spellings of
# cancelled occur in the landings).
KNOWN_STATUSES = (
    "delivered", "shipped", "canceled", "cancelled", "unavailable", "invoiced",
    "processing", "created", "approved",
)

# Status values the cancelled-but-paid check matches by default, and the wider
# set that also accepts the American spelling.
CANCELLED_STATUSES = ("cancelled",)
CANCELLED_ANY_SPELLING = ("cancelled", "canceled")

DELIVERED_STATUS = "delivered"

# Amounts due and paid may differ by up to this much before an order counts as
# mis-paid. Compared exactly in cents.
PAYMENT_TOLERANCE = 0.01

# A customer with more than one order whose last order is older than this many
# days (against the reporting date) is inactive.
INACTIVE_DAYS = 90

# Reporting date and run timestamp used when a caller gives none. Pinning them
# keeps a rerun of a registered job byte-for-byte reproducible; a scheduled
# production run passes its own date and timestamp.
DEFAULT_AS_OF = "2024-03-01"
DEFAULT_RUN_TS = "2024-03-01 00:00:00"

# Text layout of every timestamp in the raw landings (no zone).
RAW_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Storage zones: raw landings, cleaned tables and marts, and exception tables
# plus quality reports.
RAW_ZONE = "raw"
CLEAN_ZONE = "clean"
ISSUES_ZONE = "inconsistencies"

# Header text that lands as a data row in the positional tables.
ORDERS_HEADER_ID = "order_id"
TRANSLATION_HEADER_KEY = "product_category_name"

"""Default job parameters for the current reporting cycle."""

from datetime import date, datetime

COLLECTION_ACCOUNT = 799_000_000_000_017
COLLECTION_OWNER = "HUB0000000"
SHARED_LOGIN = 9_000_417

CYCLE_START = date(2023, 12, 1)
QUARTER_START = date(2024, 1, 1)
CYCLE_END = date(2024, 3, 31)

# UTC timestamp printed in footers. It is passed in rather than read from the system clock, so
# reruns produce byte-identical output.
GENERATED_AT = datetime(2024, 4, 1)

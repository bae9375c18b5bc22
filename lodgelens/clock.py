"""The default run timestamp written to output rows."""

from datetime import datetime, timezone

# Jobs never read the system clock, so reruns and resumed runs write identical rows. The CLI
# passes the current time; callers that omit the timestamp get this default.
DEFAULT_RUN_AT = datetime(2026, 1, 1, tzinfo=timezone.utc)

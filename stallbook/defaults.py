"""Default reporting period and run time for jobs.

Jobs never read the system clock, so the same input and arguments always produce the same output.
"""

from datetime import datetime

YEAR = 2026
MONTH = 8
RUN_TIME = datetime(2026, 10, 1)
# Default run time for jobs that update the data loaded at ``RUN_TIME``.
UPDATE_TIME = datetime(2026, 10, 2)

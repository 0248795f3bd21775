"""Calendar of the feed-ranking experiment the study replays.

The logs span two weeks: a pre-period and the week the experiment ran.  The
daily jobs of the study are run as of the first day after the experiment, so
"yesterday" is the experiment's last day.
"""

import datetime as dt

# The two weeks of logs: pre-period 2024-09-20..26, experiment 2024-09-27..10-03.
PRE_PERIOD = (dt.date(2024, 9, 20), dt.date(2024, 9, 26))
EXPERIMENT_WEEK = (dt.date(2024, 9, 27), dt.date(2024, 10, 3))
LOG_SPAN = (PRE_PERIOD[0], EXPERIMENT_WEEK[1])
# Run date of the daily jobs in the study: the day after the experiment ended.
READOUT_DATE = dt.date(2024, 10, 4)

# Arms compared in the readouts: control 1 against test 2; control 0 against test 3.
CONTROL, TEST = 1, 2
LINEARIZATION_PAIRS = ((0, 3), (1, 2))
# The last day of which the collector delivered events after the logs end.
DELIVERED_UNTIL = dt.date(2024, 10, 5)

"""Default parameters of the ready-to-run jobs.

Run ids, users and clocks are arguments so that a rerun repeats its output;
these are the values used when a caller gives none.
"""

import datetime as dt

RUN_ID = "RN_COUPON_RUN"            # run label written on ledger and failure rows
JOB_HISTORY_ID = "JH_COUPON_JOB"    # this job's id in the reservation ledger
USER = "coupon_batch"               # user written on ledger and reservation rows
LOAD_ID = "LOAD_0001"               # load id written on ledger rows
NOW = dt.datetime(2024, 7, 1, 0, 0, 0)   # fixed clock for reservations and stamps
CAMPAIGN_SOURCE = 1234              # campaign source written on ledger rows
LOG_SOURCE = 23                     # log source written on ledger rows

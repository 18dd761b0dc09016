"""Every result as a function of a session and a folder of feed tables.

These are for exploring and checking. A query that stands for a job runs that job, into a scratch warehouse that
lasts as long as the application; to keep the tables, call the job with a warehouse of your own.
"""

from datetime import datetime

# The run time of all queries, fixed so that their results can be repeated.
RUN_TIME = datetime(2025, 1, 1)

# Queries of incremental jobs replay history as two runs, the first of which is at this time.
EARLIER_RUN_TIME = datetime(2023, 1, 1)

"""shiftcost: workforce cost analytics on Spark.

Turns an employee register and raw clock-in/clock-out punches into labour-cost
reports: shift facts with imputed gaps, and the cost of an hour of work per
branch by calendar month, month to date and trailing 30 days, as a full
refresh, a daily increment, a set-based backfill or a streaming job.
"""

__version__ = "0.1.0"

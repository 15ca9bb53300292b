"""Notice and report-contact jobs over a table folder.

Failure and exclusion notices are composed for the failures of the
follow-up coupon run (every run when no run id is given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignflow.jobs import coupons
from campaignflow.plans import notices as N
from campaignflow.sources.tables import Tables


def coupon_failure_notices(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """One notice per failed communication, to the job's last updating user."""
    t = Tables(spark, folder)
    failures = coupons.follow_up_outputs(spark, folder, run_id=run_id)["failures"]
    return N.failure_notices(failures, N.runs_of_steps(t.campaign_runs, t.follow_up_runs), N.user_directory(t.users))


def coupon_exclusion_notices(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """One notice per excluded communication and step, to the communication's last updating user."""
    t = Tables(spark, folder)
    failures = coupons.follow_up_outputs(spark, folder, run_id=run_id)["failures"]
    return N.exclusion_notices(failures, N.runs_of_steps(t.campaign_runs, t.follow_up_runs), t.campaign_packages,
                             N.user_directory(t.users))


def report_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the e-mail and full name of the user who last updated it."""
    t = Tables(spark, folder)
    return N.report_contact(t.campaign_runs, N.user_directory(t.users))

"""Notices about a coupon run, and the contact named on delivery reports.

A notice is one row (to, cc, subject, body) per failed communication.  The
body lists one line per failure, in order of incentive, so a rerun composes the same text.
Users are resolved through an optional directory (user_id, email,
first_name, last_name), case-blind; without one, the user's name is the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USER_COLUMNS = "user_id string, email string, first_name string, last_name string"


def user_directory(users: DataFrame) -> DataFrame:
    """One entry per user name, up to case: of several users with the name, the one with the smallest id."""
    entry = F.struct("user_id", "email", "first_name", "last_name")
    return (users.groupBy(F.lower(F.trim("user_name")).alias("name")).agg(F.min(entry).alias("_u"))
            .select(F.col("name").alias("user_id"), "_u.email", "_u.first_name", "_u.last_name"))


def runs_of_steps(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Job rows of follow-up runs: those that processed a communication at the time of its
    step (run_id, communication_id, process_at), under the follow-up run's id."""
    keys = steps.select("run_id", "communication_id", "process_at").distinct()
    return runs.drop("run_id").join(keys, ["communication_id", "process_at"]).select(*runs.columns)


def latest_user(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``: the update user of the latest row (by process time, then
    job history id) that names one."""
    w = Window.partitionBy(*key).orderBy(F.desc("process_at"), F.desc("job_history_id"), F.asc("update_user"))
    return (rows.where(F.col("update_user").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select(*key, "update_user"))


def _address(users: DataFrame | None, frame: DataFrame) -> DataFrame:
    if users is None:
        return frame.withColumn("to", F.col("update_user"))
    u = users.select(F.lower("user_id").alias("_user"), "email")
    return (frame.join(u, F.lower(F.trim("update_user")) == F.col("_user"), "left")
            .withColumn("to", F.coalesce("email", "update_user")).drop("email", "_user"))


def failure_line() -> Column:
    return (F.when(F.col("failure_type") == 1,
                   F.format_string("Incentive %s is reserved by communication %s in run %s.",
                                   F.col("incentive").cast("string"), F.col("blocking_communication_id"),
                                   F.col("blocking_run_id")))
            .otherwise(F.format_string("Incentive %s has %s free codes for %s leads.",
                                       F.col("incentive").cast("string"), F.col("n_codes").cast("string"),
                                       F.col("n_leads").cast("string"))))


def _bodies(failures: DataFrame, key: list[str]) -> DataFrame:
    return (failures.select(*key, F.struct("incentive", failure_line().alias("text")).alias("_line")).distinct()
            .groupBy(*key).agg(F.array_join(F.array_sort(F.collect_list("_line"))["text"], "\n").alias("_lines")))


def failure_notices(failures: DataFrame, runs: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One notice per failed (run, communication), addressed to the last user
    who updated the job behind that run."""
    key = ["run_id", "communication_id"]
    job_of = runs.select("run_id", "communication_id", "job_id").distinct()
    job_user = latest_user(runs, ["job_id"])
    who = job_of.join(job_user, "job_id").select(*key, "update_user")
    notices = _bodies(failures, key).join(who, key, "left")
    return _address(users, notices).select(
        "to", F.lit(None).cast("string").alias("cc"),
        F.format_string("Coupon run %s: communication %s was not served", "run_id", "communication_id")
        .alias("subject"),
        F.concat_ws("\n", F.lit("No coupon codes were assigned for this communication."), F.col("_lines"))
        .alias("body"),
        *key).distinct()


def exclusion_notices(failures: DataFrame, runs: DataFrame, packages: DataFrame,
                      users: DataFrame | None = None) -> DataFrame:
    """One notice per communication excluded from a follow-up run, naming the
    step, addressed to the last user who updated the communication.  Only runs
    with a job row are noticed."""
    key = ["run_id", "communication_id", "step_id"]
    with_job = failures.join(runs.select("run_id", "communication_id").distinct(),
                             ["run_id", "communication_id"], "left_semi")
    names = (packages.select("communication_id", "step_id", "step_name")
             .groupBy("communication_id", "step_id").agg(F.min("step_name").alias("step_name")))
    who = latest_user(runs, ["communication_id"])
    notices = (_bodies(with_job, key).join(names, ["communication_id", "step_id"], "left")
               .join(who, "communication_id", "left"))
    return _address(users, notices).select(
        "to", F.lit(None).cast("string").alias("cc"),
        F.format_string("Communication %s excluded from step %s in run %s", "communication_id",
                        F.coalesce("step_name", "step_id"), "run_id").alias("subject"),
        F.concat_ws("\n", F.format_string("Step %s of this communication was rolled back.",
                                          F.coalesce("step_name", "step_id")), F.col("_lines")).alias("body"),
        *key).distinct()


def report_contact(runs: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per run: e-mail and full name of the latest known user to update it.
    Missing name parts read 'Name' and 'Surname'."""
    who = latest_user(runs, ["run_id"])
    if users is None:
        users = who.sparkSession.createDataFrame([], USER_COLUMNS)
    u = users.select(F.lower("user_id").alias("_user"), "email", "first_name", "last_name")
    return (who.join(u, F.lower(F.trim("update_user")) == F.col("_user"), "left")
            .select("run_id", F.col("update_user").alias("user_id"), "email",
                    F.concat_ws(" ", F.coalesce("first_name", F.lit("Name")),
                                F.coalesce("last_name", F.lit("Surname"))).alias("full_name")))

"""Delivery package settings, labels, send times and control documents.

Each collateral's delivery settings live in a key/value text store keyed by
the collateral's content reference (``content_ref, name, value``).  The
settings are pivoted once per content reference (one aggregation) and joined
to collaterals with a left join, so a missing setting falls back to its
default instead of losing the collateral.  Packages are (communication,
collateral, template, run); every step below is a per-package column
expression or a join on the package key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignflow.functions.text import strip_xml_bad
from campaignflow.functions.time import ntz
from campaignflow.sources.sinks import NO_VALUE, PACKAGE_KEY

# Setting names read from the text store, and the value used when one is missing.
SETTING_DEFAULTS = {
    "template_type": "1",          # 1 clone a group, 2 clone and only upload, 3 new group
    "time_zone": "GMT",
    "source_group": None,
    "address_suffix": None,
    "delete_clause": None,
    "config_template": None,
    "prepared_message": None,
    "fixed_send_date": None,       # yyyy-MM-dd; used when after today in the zone
    "delay_days": "0",
    "send_hour": "00",
    "send_minute": "00",
}
TEXT_SETTINGS_COLUMNS = "content_ref string, name string, value string"
DEFAULT_REFERENCE = "No Tag"


def collateral_settings(collaterals: DataFrame, text_settings: DataFrame) -> DataFrame:
    """One row per collateral with every delivery setting (defaults applied)
    and its channel: 'mobile' for type 2, otherwise 'email'."""
    names = list(SETTING_DEFAULTS)
    pivot = (text_settings.select("content_ref", F.lower(F.trim("name")).alias("name"), "value")
             .where(F.col("name").isin(*names))
             .groupBy("content_ref")
             .agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names]))
    joined = collaterals.select("collateral_id", "content_ref", "name", "type").join(pivot, "content_ref", "left")
    values = [F.coalesce(F.nullif(F.trim(F.col(n)), F.lit("")), F.lit(d)).alias(n) if d is not None
              else F.nullif(F.trim(F.col(n)), F.lit("")).alias(n) for n, d in SETTING_DEFAULTS.items()]
    return joined.select(
        "collateral_id", F.col("name").alias("collateral_name"),
        F.when(F.col("type") == 2, "mobile").otherwise("email").alias("channel"), *values)


def _zone_offset(local: Column, zone: Column) -> Column:
    """'+hh:mm' offset of ``zone`` at the local wall-clock time ``local``."""
    utc = F.to_utc_timestamp(local.cast("timestamp"), zone)
    minutes = ((F.unix_timestamp(local.cast("timestamp")) - F.unix_timestamp(utc)) / 60).cast("int")
    sign = F.when(minutes < 0, "-").otherwise("+")
    m = F.abs(minutes)
    return F.concat(sign, F.lpad((m / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((m % 60).cast("string"), 2, "0"))


def send_date(settings: DataFrame, now: dt.datetime) -> DataFrame:
    """Per collateral: the local send time and its ISO text with offset.

    The fixed date is used when it lies after today in the collateral's zone;
    otherwise today plus the delay days.  Hours and minutes that a day does not
    have count as 00, and a zone that is neither an offset nor a known name as GMT.
    """
    known = F.array(*map(F.lit, sorted(available_timezones())))
    offset = F.col("time_zone").rlike(r"^[+-](0[0-9]|1[0-7]):[0-5][0-9]$")
    zone = F.when(offset | F.array_contains(known, F.col("time_zone")), F.col("time_zone")).otherwise("GMT")
    today = F.to_date(F.from_utc_timestamp(ntz(now).cast("timestamp"), zone))
    fixed = F.try_to_date(F.col("fixed_send_date"), "yyyy-MM-dd")
    day = F.when(fixed > today, fixed).otherwise(
        F.date_add(today, F.coalesce(F.col("delay_days").try_cast("int"), F.lit(0))))
    hour, minute = (F.when(number.between(0, most), number).otherwise(0) for number, most in (
        (F.col("send_hour").try_cast("int"), 23), (F.col("send_minute").try_cast("int"), 59)))
    local = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0))
    return settings.select(
        "collateral_id", zone.alias("time_zone"), (fixed > today).alias("fixed_date_used"),
        (day > today).alias("is_later"), local.alias("send_at_local"),
        F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), _zone_offset(local, zone)).alias("send_at"))


def package_labels(packages: DataFrame, settings: DataFrame, schema_id: int,
                   reference: str | None = None) -> DataFrame:
    """Request id, group name, description and sender address per package.

    ``packages`` carries communication_id, collateral_id, template_id and
    run_id (the template may be NULL for packages planned before extraction).
    """
    ref = F.lit(reference or DEFAULT_REFERENCE)
    s = settings.select("collateral_id", "collateral_name", "channel", "source_group", "address_suffix")
    j = packages.join(s, "collateral_id", "left")
    name = strip_xml_bad(F.coalesce(F.col("collateral_name"), F.col("collateral_id")))
    return j.select(
        "communication_id", "collateral_id", "template_id", "run_id",
        F.concat_ws("_", F.lit(str(schema_id)), "communication_id", "collateral_id",
                    F.coalesce("template_id", F.lit("NA")), F.coalesce("run_id", F.lit("NA"))).alias("request_id"),
        F.concat(name, F.lit(" - "), F.coalesce("run_id", F.lit("NA"))).alias("group_name"),
        F.concat_ws(" / ", F.concat(F.lit("Communication "), F.col("communication_id")), name, ref)
        .alias("description"),
        F.when(F.col("source_group").isNotNull() & F.col("address_suffix").isNotNull(),
               F.concat(F.lower(F.regexp_replace("source_group", r"[^A-Za-z0-9._-]", "")), F.lit("@"),
                        F.lower(F.trim("address_suffix")))).alias("sender_address"),
        "channel")


CONTACT_COLUMNS = "run_id string, email string, full_name string"


def member_folder() -> Column:
    """Where a package's member list lies under the delivery's folder."""
    parts = [F.concat(F.lit(f"{k}="), F.coalesce(F.col(k), F.lit(NO_VALUE))) for k in PACKAGE_KEY]
    return F.concat_ws("/", F.lit("members"), *parts)


def control_documents(packages: DataFrame, labels: DataFrame, settings: DataFrame,
                      send: DataFrame, contacts: DataFrame | None = None) -> DataFrame:
    """One control document per package, of one of four kinds.

    Template type 3 starts a new group and sends now; type 2 clones the
    configured group and only uploads; otherwise a clone sends later when its
    send date is after today, by a fixed date or delay days, else now.  The document is XML with the
    package's labels, settings and recipient count, and names the folder of its member list.  Reports on
    the run go to its contact in ``contacts`` (run_id, email, full_name), where one is known.
    """
    s = settings.select("collateral_id", "template_type", "config_template", "prepared_message", "delete_clause")
    # A package may lack a part of its key, when the name of its extract could not be read.
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in PACKAGE_KEY]
    named = labels.drop("channel").withColumnsRenamed({k: f"_{k}" for k in PACKAGE_KEY})
    if contacts is None:
        contacts = packages.sparkSession.createDataFrame([], CONTACT_COLUMNS)
    j = (packages.join(named, reduce(Column.__and__, same), "left")
         .join(s, "collateral_id", "left")
         .join(contacts.select("run_id", "email", "full_name"), "run_id", "left")
         .join(send.select("collateral_id", "is_later", "send_at"), "collateral_id", "left"))
    kind = (F.when(F.col("template_type") == "3", "new_group_send_now")
            .when(F.col("template_type") == "2", "clone_upload")
            .when(F.coalesce("is_later", F.lit(False)), "clone_send_later")
            .otherwise("clone_send_now"))
    body = F.struct(
        F.col("request_id").alias("requestId"), F.col("group_name").alias("groupName"),
        F.col("description"), F.col("sender_address").alias("sender"),
        F.col("config_template").alias("template"), F.col("prepared_message").alias("message"),
        F.when(kind != "clone_upload", F.col("send_at")).alias("sendAt"),
        F.col("email").alias("reportAddress"), F.when(F.col("email").isNotNull(), F.col("full_name")).alias("reportName"),
        F.col("delete_clause").alias("deleteClause"), F.col("n_recipients").alias("recipients"),
        member_folder().alias("members"))
    return j.select("communication_id", "collateral_id", "template_id", "run_id", kind.alias("kind"),
                    F.to_xml(body, {"rowTag": "control"}).alias("document"))

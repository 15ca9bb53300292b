"""Delivery settings, send dates and control documents on small rows built here."""

from __future__ import annotations

import datetime as dt

from campaignflow.plans import packaging as P

NOW = dt.datetime(2024, 7, 1, 22, 30)   # already 2 July in Berlin, still 1 July in New York


def settings(spark):
    collaterals = spark.createDataFrame([("C1", "R1", "Offer one", 1), ("C2", "R2", "Offer two", 2),
                                         ("C3", "R3", "Offer three", None)],
                                        "collateral_id string, content_ref string, name string, type int")
    text = spark.createDataFrame([
        ("R1", "time_zone", "Europe/Berlin"), ("R1", "Delay_Days", "2"), ("R1", "send_hour", "9"),
        ("R2", "time_zone", "America/New_York"), ("R2", "fixed_send_date", "2024-07-02"),
        ("R2", "template_type", "2"),
        ("R3", "fixed_send_date", "2024-07-01"), ("R3", "send_minute", " "),
    ], P.TEXT_SETTINGS_COLUMNS)
    return P.collateral_settings(collaterals, text)


def test_settings_defaults_and_channel(spark):
    got = {r["collateral_id"]: r for r in settings(spark).collect()}
    assert got["C2"]["channel"] == "mobile" and got["C1"]["channel"] == "email"
    assert got["C3"]["time_zone"] == "GMT" and got["C3"]["template_type"] == "1"
    assert got["C3"]["send_minute"] == "00" and got["C1"]["delay_days"] == "2"


def test_send_date_uses_the_zones_today(spark):
    got = {r["collateral_id"]: r["send_at"] for r in P.send_date(settings(spark), NOW).collect()}
    assert got["C1"] == "2024-07-04T09:00:00+02:00"     # Berlin: 2 July + 2 days
    assert got["C2"] == "2024-07-02T00:00:00-04:00"     # fixed date after New York's 1 July
    assert got["C3"] == "2024-07-01T00:00:00+00:00"     # fixed date not after today: today + 0


def test_control_document_kinds(spark):
    s = settings(spark)
    packages = spark.createDataFrame([("M1", "C1", "T1", "N1", 5), ("M1", "C2", "T1", "N1", 3), ("M1", "C3", "T1", "N1", 1)],
                                     "communication_id string, collateral_id string, template_id string, "
                                     "run_id string, n_recipients long")
    labels = P.package_labels(packages.drop("n_recipients"), s, 4)
    docs = {r["collateral_id"]: r for r in P.control_documents(packages, labels, s, P.send_date(s, NOW)).collect()}
    assert docs["C1"]["kind"] == "clone_send_later"     # two delay days
    assert docs["C3"]["kind"] == "clone_send_now" and docs["C2"]["kind"] == "clone_upload"
    assert "<requestId>4_M1_C1_T1_N1</requestId>" in docs["C1"]["document"]
    assert "<sendAt>" not in docs["C2"]["document"]
    assert "<members>members/communication_id=M1/collateral_id=C1/template_id=T1/run_id=N1</members>" in docs["C1"]["document"]


def test_send_date_with_impossible_hour_and_zone(spark):
    collaterals = spark.createDataFrame([("C1", "R1", "One", 1), ("C2", "R2", "Two", 1)],
                                        "collateral_id string, content_ref string, name string, type int")
    text = spark.createDataFrame([("R1", "send_hour", "25"), ("R1", "send_minute", "60"), ("R2", "time_zone", "Mars/Base")],
                                 P.TEXT_SETTINGS_COLUMNS)
    rows = P.send_date(P.collateral_settings(collaterals, text), NOW).collect()
    assert [r["send_at"] for r in rows] == ["2024-07-01T00:00:00+00:00"] * 2


def test_control_documents_of_unreadable_names_and_with_a_report_contact(spark):
    s = settings(spark)
    packages = spark.createDataFrame([("M1", "C1", None, None, 5), ("M1", "C3", "T1", "N1", 1)],
                                     "communication_id string, collateral_id string, template_id string, "
                                     "run_id string, n_recipients long")
    labels = P.package_labels(packages.drop("n_recipients"), s, 4)
    contacts = spark.createDataFrame([("N1", "ann@example.com", "Ann Stone")], P.CONTACT_COLUMNS)
    docs = {r["collateral_id"]: r["document"] for r in P.control_documents(packages, labels, s, P.send_date(s, NOW), contacts).collect()}
    assert "<requestId>4_M1_C1_NA_NA</requestId>" in docs["C1"] and "report" not in docs["C1"]
    assert "<reportAddress>ann@example.com</reportAddress>" in docs["C3"] and "<reportName>Ann Stone</reportName>" in docs["C3"]

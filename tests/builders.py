"""Small hand-built tables for rule tests (all values are made up for the tests)."""

import datetime as dt

from vigil.sources.schemas import ACCESS_LOGS, AUTH_LOGS, CUSTOMER_PROFILES, HR_ROSTER, LEDGER_ENTRIES

T0 = dt.datetime(2024, 10, 1, 12, 0, 0)


def at(seconds=0, minutes=0, hours=0, days=0):
    return T0 + dt.timedelta(seconds=seconds, minutes=minutes, hours=hours, days=days)


def login(login_id, ts, user="USR-1", ip="10.0.0.1", lat=3.139, lon=101.6869, status="Success"):
    return (login_id, ts, ts, user, ip, lat, lon, "Malaysia", "Kuala Lumpur", "agent", status)


def auth_df(spark, rows):
    return spark.createDataFrame(rows, AUTH_LOGS)


def access(access_id, ts, employee="EMP-1", action="Download", nbytes=15_000_000, system="Customer_CRM"):
    return (access_id, ts, ts, employee, system, action, nbytes)


def access_df(spark, rows):
    return spark.createDataFrame(rows, ACCESS_LOGS)


def roster_df(spark, rows):
    return spark.createDataFrame(rows, HR_ROSTER)


def employee(eid="EMP-1", start=9, end=17, role="Financial Analyst", dept="Finance"):
    return (eid, "Test Person", dept, role, start, end, "Elevated")


def ledger_df(spark, rows):
    return spark.createDataFrame(rows, LEDGER_ENTRIES)


def profiles_df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_PROFILES)

"""Member history over files loaded in turn; the enrolment segments are made up for the tests."""

import os
import tempfile

from payerlake.plans import membership


def enrolment(*members):
    sets = [f"ST*834*{n}~\nNM1*IL*1*DOE*JO****34*{who}~\nREF*ZZ*{network}~\nSE*4*{n}~" for n, (who, network) in enumerate(members)]
    return "\n".join(["ISA*00~", *sets, "IEA*1~"]) + "\n"


def test_returning_members_and_networks(spark):
    info = '{"network": "alpha"}'
    rows = [("1", info, 0), (" 1 ", info, 0), ("1", info, 1), ("1", info, 3), ("1", "[]", 3), ("", None, 3), ("2", "{}", 2)]
    found = membership.membership_periods(spark.createDataFrame(rows, "subscriber_id string, additional_info string, version int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("1", "alpha", 0, 1, False), ("1", "alpha", 3, 3, True), ("1", None, 3, 3, True), ("", None, 3, 3, True),
        ("2", None, 2, 2, False)], key=str)

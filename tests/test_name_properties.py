"""Generated object names: Spark's archive rules agree with a plain regular-expression check."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logdock.functions import naming as N
from logdock.sources.listing import archive_filter

# The archive convention as a Python pattern (search from the start, '.' stops at '\n').
ARCHIVE = re.compile(r"h19([0-9]+)/AllLogs-H19\1-NDS-WKS-SN\1-([0-9]{6})-.*\.zip")

serials = st.sampled_from(["2001", "7000", "2000", "7001", "02001", "4417", "123", "١٢٣٤", "44170"])
days = st.sampled_from(["240102", "240230", "24010", "2401021", "２４０１０２"])
suffixes = st.text(alphabet="ab .-/%[]é\n_Z", max_size=12)
tails = st.sampled_from([".zip", ".zip.bak", ".ZIP", ".zip.tmp", "", ".zipx"])


@st.composite
def names(draw):
    a, b, c = draw(serials), draw(serials), draw(serials)
    if draw(st.booleans()):
        b = c = a
    sep = draw(st.sampled_from(["-", ""]))
    return f"h19{a}/AllLogs-H19{b}-NDS-WKS-SN{c}-{draw(days)}{sep}{draw(suffixes)}{draw(tails)}"


def expected(name: str):
    m = ARCHIVE.match(name)
    if not m:
        return None, None, False
    sn = m.group(1)
    fleet = len(sn) == 4 and sn.isascii() and "2001" <= sn <= "7000"
    return sn, m.group(2), fleet


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names(), min_size=1, max_size=40))
def test_archive_rules_match_plain_regex(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "blob_name string").select(
        "blob_name",
        N.archive_serial("blob_name").alias("sn"),
        N.archive_day("blob_name").alias("day"),
        archive_filter("blob_name").alias("fleet"),
    )
    for row in df.collect():
        assert (row["sn"], row["day"], row["fleet"]) == expected(row["blob_name"]), row["blob_name"]

"""Incremental folding of enrolment segments: any arrival order gives the batch result."""

import random

from payerlake.plans.eligibility import eligibility_members
from payerlake.streaming.jobs import FRONTIER_SCHEMA, SEGMENT_SCHEMA, settle_segments
from tests.compare import spark_rows

# made-up enrolment segments: envelope lines, closed sets, a set cut off by the next ST,
# a set with no network, trailing lines after an SE
FILE_A = [
    "ISA*00~", "GS*BE~",
    "ST*834*0001~", "NM1*IL*1*DOE*JANE****34*111~", "REF*ZZ*PPO~", "SE*4*0001~",
    "ST*834*0002~", "NM1*IL*1*ROE*RAY****34*222~",
    "ST*834*0003~", "REF*ZZ*HMO~", "NM1*IL*1*POE*PAT****34*333~", "REF*ZZ*EPO~", "SE*5*0003~",
    "GE*3~", "ST*834*0004~", "NM1*IL*1*LOE*LEE****34*444~", "SE*3*0004~", "IEA*1~",
]
FILE_B = ["ST*834*0100~", "REF*ZZ*PPO~", "NM1*IL*1*KOE*KAY****34*555~", "SE*4*0100~",
          "ST*834*0101~", "REF*ZZ*HMO~"]


def _rows():
    return ([("a.x12", i + 1, s) for i, s in enumerate(FILE_A)]
            + [("b.x12", i + 1, s) for i, s in enumerate(FILE_B)])


def test_any_arrival_order_matches_batch(spark):
    rows = _rows()
    want = eligibility_members(spark.createDataFrame(rows, SEGMENT_SCHEMA))
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        batches = [shuffled[i:i + 5] for i in range(0, len(shuffled), 5)]
        pending = spark.createDataFrame([], SEGMENT_SCHEMA)
        frontier = spark.createDataFrame([], FRONTIER_SCHEMA)
        emitted_all = []
        for batch in batches:
            lines = spark.createDataFrame(batch, SEGMENT_SCHEMA).unionByName(pending)
            emitted, pending, frontier = settle_segments(lines, frontier)
            emitted_all += emitted.collect()
            pending = spark.createDataFrame(pending.collect(), SEGMENT_SCHEMA)
            frontier = spark.createDataFrame(frontier.collect(), FRONTIER_SCHEMA)
        got = eligibility_members(spark.createDataFrame(emitted_all, SEGMENT_SCHEMA))
        assert spark_rows(got, want.columns) == spark_rows(want, want.columns)
        # every emitted set is emitted once
        keys = [(r.file_name, r.line_no) for r in emitted_all]
        assert len(keys) == len(set(keys))
        # nothing of a finished file lingers except the open set at its end
        left = {(r.file_name, r.line_no) for r in pending.collect()}
        assert left == {("b.x12", 5), ("b.x12", 6)}


def test_gapless_reach_matches_brute_force(spark):
    from payerlake.operators.ordered import gapless_reach
    rng = random.Random(7)
    rows, want = [], {}
    for f, start in (("a", 0), ("b", 5), ("c", 3), ("d", 0)):
        present = set(range(start + 1, start + 40))
        present -= set(rng.sample(sorted(present), 4 if f != "d" else 0))
        present |= set(rng.sample(range(1, start + 1), min(start, 2)))  # settled lines still pending
        rows += [(f, p, start) for p in present]
        p = start
        while p + 1 in present:
            p += 1
        want[f] = p
    df = spark.createDataFrame(rows, "f string, p bigint, s bigint")
    for block in (1, 3, 8, 1000):
        got = {r.f: r.reach for r in gapless_reach(df, ["f"], "p", "s", block=block).collect()}
        assert got == want, block

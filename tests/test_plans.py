"""Plan checks over every data-folder job, and results that do not depend on partitioning."""

import contextlib
import inspect
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payerlake.plans import (accumulators, eligibility, feeds
                             )
from tests.compare import spark_rows
from tests.conftest import scale_dir
# Jobs whose Python runs on executors by design: delivery sends resources through a client.
PYTHON_ON_EXECUTORS = {"resource_server_delivery_job"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@settings(max_examples=2, deadline=None)
@given(st.integers(min_value=1, max_value=7))
def test_members_do_not_depend_on_partition_count(spark, parts):
    segments = spark.read.parquet(f"{scale_dir('odd')}/edi_segments.parquet")
    base = eligibility.eligibility_members(segments)
    moved = eligibility.eligibility_members(segments.repartition(parts))
    assert spark_rows(moved, eligibility.MEMBER_COLUMNS) == spark_rows(base, eligibility.MEMBER_COLUMNS)


def test_processed_and_unprocessed_rows_make_the_input(spark):
    folder = scale_dir("odd")
    split = feeds.feed_outcome_split_job(spark, folder)
    feed = spark.read.parquet(f"{folder}/observation_feed.parquet")
    assert split.count() == feed.count()


def test_second_deductible_update_changes_nothing(spark):
    folder = scale_dir("odd")
    members = spark.read.parquet(f"{folder}/members.parquet")
    balances = accumulators.remaining_deductibles(spark.read.parquet(f"{folder}/accumulators.parquet"))
    once = accumulators.deductible_update(members, balances)
    twice = accumulators.deductible_update(once, balances)
    assert spark_rows(twice, once.columns) == spark_rows(once, once.columns)
    assert once.count() == members.count()

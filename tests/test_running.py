"""Tests for running totals over groups that span multiple range partitions."""

from itertools import accumulate

from reelwise.operators.running import with_preceding_totals
from reelwise.runtime import create_local_table
from tests.support.sessions import settings


def test_running_totals_accumulate_across_range_partitions(spark):
    df = create_local_table(
        spark, [(int(n > 250), n) for n in range(300)], "part INT, n BIGINT"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = (
            with_preceding_totals(df, "part", ["n"], {"before": "n"})
            .orderBy("n")
            .collect()
        )
    expected = [
        *accumulate(range(250), initial=0),
        *accumulate(range(251, 299), initial=0),
    ]
    assert [row.before for row in totals] == expected

"""Merging path-read deliveries one at a time ends equal to cleaning everything at once."""

import itertools

from pathcast import schemas
from pathcast.operators import access
from pathcast.plans.deliveries import cleaned_table, merge_delivery

ROWS = [
    ("p", "t", "c", "a", 3, 0.5, "20260301"),
    (" p", "t", "c", "a ", 2, None, "20260301"),     # padded copy of the same key
    ("p", "t", "c", "a", 3, 0.5, "20260301"),         # exact copy
    ("p", "t", None, "b", 1, 0.25, "20260302"),       # null part
    ("p", "t", None, "b", 4, 0.75, "20260302"),
    ("p", "t", "c", "$.x", 7, 1.0, "20260302"),       # prefixed path
    ("p", "t", "c", "\tq", 1, None, "20260303"),      # tab is not trimmed
    ("p", "t", "c", "é", 2, None, "20260303"),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_deliveries_in_any_order_merge_to_the_clean_table(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, schemas.PATH_READS)
    want = rows(access.clean_path_reads(df))
    deliveries = [ROWS[0:3], ROWS[3:5], ROWS[5:8]]
    for n, order in enumerate(itertools.permutations(range(3))):
        table = f"{scratch_dir}/t{n}"
        for i in order:
            merge_delivery(spark, spark.createDataFrame(deliveries[i], schemas.PATH_READS), f"d{i}", table)
        # The same delivery merged again changes nothing.
        merge_delivery(spark, spark.createDataFrame(deliveries[order[0]], schemas.PATH_READS), f"d{order[0]}", table)
        assert rows(cleaned_table(spark, table)) == want


def test_untouched_days_keep_their_rows(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    merge_delivery(spark, spark.createDataFrame(ROWS[:3], schemas.PATH_READS), "a", table)
    merge_delivery(spark, spark.createDataFrame(ROWS[6:], schemas.PATH_READS), "b", table)
    got = rows(cleaned_table(spark, table))
    assert [r[-1] for r in got].count("20260301") == 1
    assert ("p", "t", "c", "a", 8, 0.5, "20260301") in got

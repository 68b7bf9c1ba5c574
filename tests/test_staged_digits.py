"""Fields that only look like numbers or dates.  The values are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from media_pulse.sources import staged


def test_a_trailing_line_break_is_not_part_of_a_number_or_day(spark):
    ids = spark.createDataFrame([("12",), ("12\n",), ("\n12",), (None,)], "raw string")
    assert [r.ok for r in ids.select(staged.valid_post_id(F.col("raw")).alias("ok")).collect()] == [True, False, False, False]
    days = spark.createDataFrame([("2026-3-1",), ("2026-3-1\n",)], "raw string")
    assert [r.ok for r in days.select(F.col("raw").rlike(staged.DAY_SHAPE).alias("ok")).collect()] == [True, False]

"""The command-line entry runs a step and writes its table."""

from __future__ import annotations

from media_pulse.__main__ import STEPS, main
from media_pulse.plans import collection


def test_cli_writes_the_step_output(spark, small, tmp_path):
    out = str(tmp_path / "days")
    main(["search_days", small, "--output", out])
    assert spark.read.parquet(out).count() == collection.report_days(spark, small).count()
    assert {"search_report_job", "train_sentiment_job", "stream_post_ingest"} <= set(STEPS)

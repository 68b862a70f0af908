"""The streaming location report: totals equal the batch report across a stop and restart."""

from __future__ import annotations

from support import bag, collect_bag

from adlens.operators.reports import report_location
from adlens.sources.tables import read_ad_events
from adlens.streaming.report_stream import current_report, stream_report_location


def test_restart_neither_drops_nor_double_counts(spark, sf_dir, tmp_path):
    log = read_ad_events(spark, sf_dir)
    source = tmp_path / "incoming"
    state = str(tmp_path / "state")
    parts = log.randomSplit([0.5, 0.3, 0.2], seed=3)
    parts[0].write.parquet(str(source / "a"))
    first = stream_report_location(spark, str(source), state, file_glob="*.parquet", max_files_per_trigger=1)
    assert collect_bag(first) == bag(report_location(parts[0]).collect())
    # Late batches arrive after the stop; the restarted stream resumes from its checkpoint.
    parts[1].write.parquet(str(source / "b"))
    parts[2].write.parquet(str(source / "c"))
    stream_report_location(spark, str(source), state, file_glob="*.parquet", max_files_per_trigger=1)
    stream_report_location(spark, str(source), state, file_glob="*.parquet")
    assert collect_bag(current_report(spark, state)) == bag(report_location(log).collect())


def test_stream_job_over_stored_table(spark, sf_dir, tmp_path):
    from adlens.plans import streams
    from adlens.plans.reports import report_location as batch_report
    expected = collect_bag(batch_report(spark, sf_dir))
    assert collect_bag(streams.stream_report_location(spark, sf_dir, str(tmp_path / "s1"))) == expected
    # The same table stored as a folder of part files.
    folder = tmp_path / "tables"
    read_ad_events(spark, sf_dir).repartition(3).write.parquet(str(folder / "ad_events.parquet"))
    assert collect_bag(streams.stream_report_location(spark, str(folder), str(tmp_path / "s2"))) == expected

"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

import time
from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kinolake.registry import all_queries, expected_sql
from kinolake.sources.catalogue import RAW_PATHS, Catalogue
from kinolake.sources.schemas import BIGINT, schema
from kinolake.sources.scratch import Scratch
from kinolake.streaming import queries
from kinolake.streaming.day_log import DAY, DayPartitionedLog
from kinolake.streaming.documents import LatestDocuments
from kinolake.streaming.feeds import rating_feed
from kinolake.streaming.job import StreamJob
from kinolake.streaming.ratings import LatestRatings
from tests.awkward_inputs import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    operator_outputs,
    rows_of,
    started_ahead,
    utc,
    write_rows,
)

STREAMS = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
FEEDS = ("rating_updates", "tmdb_files")


@pytest.fixture(scope="class")
def interrupted_runs(request, spark, tmp_path_factory):
    """Run each job on three micro-batches, failing the second between processing and commit."""
    tables = generate_edge_case_tables(seed=2)
    root = tmp_path_factory.mktemp("streams")
    original_handle = StreamJob._handle
    failed_job_dirs = set()

    def fail_once(job, batch_df, batch_id):
        original_handle(job, batch_df, batch_id)
        if batch_id == 1 and job.folder not in failed_job_dirs:
            failed_job_dirs.add(job.folder)
            raise ConnectionError("the cluster went away")

    def check_recovery(name):
        query, session = STREAMS[name], spark.newSession()
        input_dir = root / name / "inputs"
        output_dir = str(root / name / "output")

        def ingest_part(part):
            for feed in FEEDS:
                write_rows(
                    input_dir / f"{feed}.parquet/{part}.parquet",
                    feed,
                    tables[feed][part::3],
                )
            return query(session, str(input_dir), output_dir)

        for table in tables.keys() - FEEDS:
            write_rows(input_dir / f"{table}.parquet", table, tables[table])
        assert_matches_sql(ingest_part(0), expected_sql(query), str(input_dir))
        with pytest.raises(StreamingQueryException, match="went away"):
            ingest_part(1)
        assert_matches_sql(ingest_part(2), expected_sql(query), str(input_dir))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "_handle", fail_once)
        with started_ahead(request, check_recovery) as futures:
            yield futures


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one title's rating updates at minute offsets from 22:00 UTC."""
    update_ids = count()
    start = utc("2022-05-02 22:00")

    def write_updates(*minute_offsets):
        timestamps = [start + timedelta(minutes=offset) for offset in minute_offsets]
        rows = [
            (next(update_ids), "tt1", 7.0, m, ts, ts)
            for m, ts in zip(minute_offsets, timestamps)
        ]
        path = tmp_path / RAW_PATHS["rating_updates"] / f"{rows[0][0]}.parquet"
        write_rows(path, "rating_updates", rows)

    return write_updates


def test_late_update_merges_two_short_sessions_across_midnight(
    spark, tmp_path, deliver
):
    def collect_bursts():
        bursts_df = queries.stream_voting_bursts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return list(rows_of(bursts_df, "update_count", "vote_swing"))

    deliver(0, 60, 180, 240, 301)
    assert collect_bursts() == []
    deliver(120)
    assert collect_bursts() == [(5, 240)]


def test_running_stream_processes_backlog_in_micro_batches(spark, tmp_path, deliver):
    for minute_offset in (30, 10):
        deliver(minute_offset)
        time.sleep(0.01)
    job = LatestRatings(spark, str(tmp_path / "out"))
    stream = job.start(
        rating_feed(Catalogue(spark, str(tmp_path)), batch_bytes=1), "1 second"
    )
    try:
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert [progress.numInputRows for progress in stream.recentProgress][:2] == [1, 1]
    assert rows_of(job.read(), "tconst", "numvotes") == {("tt1", 30): 1}


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_rating_log,
        queries.stream_daily_rating_activity,
        queries.stream_voting_bursts,
    ],
)
def test_small_batch_avoids_full_scan_of_affected_day_partitions(
    spark, tmp_path, query
):
    def make_update(update_id):
        ts = utc("2022-05-02 10:00") + timedelta(
            days=update_id % 3, seconds=update_id % 3000
        )
        return (update_id, f"tt{update_id % 50}", 7.0, update_id, ts, ts)

    feed_dir = tmp_path / RAW_PATHS["rating_updates"]
    output_dir = str(tmp_path / "out")
    write_rows(
        tmp_path / "title_basics.parquet",
        "title_basics",
        [("tt1", "movie", "A", "A", 0)],
    )
    write_rows(
        feed_dir / "1.parquet",
        "rating_updates",
        [make_update(n) for n in range(30_000)],
    )
    query(spark, str(tmp_path), output_dir)
    write_rows(
        feed_dir / "2.parquet",
        "rating_updates",
        [make_update(n) for n in range(30_000, 30_006)],
    )
    with operator_outputs(spark, "Scan parquet") as rows_read:
        query(spark, str(tmp_path), output_dir)
    assert 0 < sum(rows_read) < 1500


def test_log_is_compacted_and_batch_replay_is_idempotent(spark, tmp_path):
    log = DayPartitionedLog(
        spark, str(tmp_path / "log"), schema(id=BIGINT), ["id"], compact_every=3
    )
    with Scratch(spark, "test") as scratch:
        for batch_id in (0, 1, 2, 3, 3):
            batch_df = spark.range(batch_id + 1).withColumn(
                DAY, F.lit(date(2022, 5, 2))
            )
            assert rows_of(log.land(batch_df, batch_id, scratch), "id") == {
                (batch_id,): 1
            }
    assert rows_of(log.table.read(), "id") == {(i,): 1 for i in range(4)}
    assert len(log.table.read().inputFiles()) == 1


def test_crawl_stream_ingests_valid_files_and_quarantines_invalid_files(
    spark, tmp_path
):
    # All files are synthetic, including the truncated and empty ones.
    crawl_dir = tmp_path / RAW_PATHS["tmdb_files"] / "2022-05-02"
    crawl_dir.mkdir(parents=True)
    for i, body in enumerate(
        ['{\n "id": 1\n}', '{"id": 2, "bud', '{"status_code": 404}', ""]
    ):
        (crawl_dir / f"{i}.json").write_text(body)

    documents_df = queries.stream_tmdb_files(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    quarantine_df = LatestDocuments(spark, str(tmp_path / "out")).read_quarantine()
    assert rows_of(documents_df, "id", "versions") == {(1, 1): 1}
    assert set(rows_of(quarantine_df, "body", "reject_reason")) == {
        ('{"id": 2, "bud', "unreadable"),
        ('{"status_code": 404}', "no_id"),
        ("", "unreadable"),
    }

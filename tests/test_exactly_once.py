"""Test that streaming jobs produce the same rows when each micro-batch is replayed."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from dimweave.jobs import incremental, ingestion, quality
from dimweave.streaming import runs
from tests.comparing import assert_matches_sql
from tests.job_statements import EXPECTED_SQL_BY_JOB


@pytest.mark.parametrize(
    "job",
    [
        ingestion.json_stream_ingest,
        incremental.stream_dedup,
        incremental.stream_enrich_purchases,
        incremental.stream_feed_monitor,
        quality.stream_quarantine,
    ],
)
def test_replay_after_lost_checkpoint_commit_adds_no_duplicates(
    spark, data_root, monkeypatch, job
):
    original_catch_up = runs._catch_up

    def catch_up_with_replay(writer, checkpoint_location):
        original_catch_up(writer, checkpoint_location)
        commits_dir = Path(urlparse(checkpoint_location).path) / "commits"
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        original_catch_up(writer, checkpoint_location)
        assert (commits_dir / str(last_batch_id)).exists()

    monkeypatch.setattr(runs, "_catch_up", catch_up_with_replay)
    data_dir = f"{data_root}/sf0.001"
    assert_matches_sql(job(spark, data_dir), EXPECTED_SQL_BY_JOB[job], data_dir)

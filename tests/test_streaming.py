"""Streams must end at the batch result, whatever the arrival order, and across crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starcast.operators import lsh
from starcast.plans.loading_sql import RATING_LINES
from starcast.plans.profiles_sql import ENTITY_MEANS
from starcast.session import session_settings
from starcast.sources.tables import read_table
from starcast.streaming import jobs, jobs_sql
from tests.support import assert_tables_equal, parametrize_jobs, run_sql

# For each job: the tables that it streams, and SQL for its final result.
EXACT_JOB_CASES = {
    jobs.stream_rating_means: (["ratings"], ENTITY_MEANS),
    jobs.stream_last_review_features: (["reviews"], jobs_sql.LATEST_REVIEWS),
    jobs.stream_monthly_review_stars: (["reviews"], jobs_sql.MONTHLY_STARS),
    jobs.stream_rating_file_upsert: (["rating_lines"], jobs_sql.LATEST_RATING_LINES),
    jobs.stream_error_monitor: (
        ["past_scores", "rating_requests"],
        jobs_sql.SCORER_METRICS,
    ),
    jobs.stream_cf_scoring: (["rating_requests"], jobs_sql.SCORED_REQUESTS),
}


def run_with_simulated_crash(spark, job, source_dir, streamed, folder: Path, **options):
    """Deliver the streamed tables shuffled, in halves, and lose the first batch's commit between.

    That is what a crash leaves if it strikes after the sink has written: the batch is replayed.
    """
    data_dir, output = folder / "data", folder / "out"
    data_dir.mkdir(parents=True)
    halves = {}
    for source in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(source)
        if source.stem in streamed:
            order = random.Random(3).sample(range(table.num_rows), table.num_rows)
            halves[data_dir / source.name] = [
                table.take(order[::2]),
                table.take(order[1::2]),
            ]
            (data_dir / source.name).mkdir()
        else:
            pq.write_table(table, data_dir / source.name)

    def deliver(half: int):
        for path, parts in halves.items():
            pq.write_table(parts[half], path / f"part-{half}.parquet")
        return job(spark, str(data_dir), str(output), **options)

    deliver(0)
    commits = list(output.glob("**/_checkpoint/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    return deliver(1)


@pytest.fixture(scope="module")
def final_results(for_every_job, messy_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")

    def run(session, job):
        streamed, _ = EXACT_JOB_CASES[job]
        return run_with_simulated_crash(
            session, job, messy_dir, streamed, folder / job.__name__
        ).toArrow()

    return for_every_job("final_results", run)


@parametrize_jobs(EXACT_JOB_CASES)
def test_the_final_result_equals_the_batch_result(final_results, messy_dir, job):
    _, sql = EXACT_JOB_CASES[job]
    assert_tables_equal(final_results[job].result(), run_sql(messy_dir, sql))


def test_refused_lines_are_set_aside(spark, messy_dir, tmp_path):
    jobs.stream_rating_file_upsert(spark, messy_dir, str(tmp_path))
    sql = f"FROM rating_lines SEMI JOIN (FROM ({RATING_LINES}) WHERE status != 'ok') USING (seq)"
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/refused").drop("status"),
        run_sql(messy_dir, sql),
    )


def test_months_are_in_utc_in_any_session(spark, messy_dir):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        months = jobs.stream_monthly_review_stars(spark, messy_dir)
        assert_tables_equal(months, run_sql(messy_dir, jobs_sql.MONTHLY_STARS))


def test_streamed_signatures_give_the_batch_pairs(spark, messy_dir, tmp_path):
    job = jobs.stream_similar_businesses
    expected = lsh.estimate_similar_pairs(
        lsh.compute_signatures(read_table(spark, messy_dir, "ratings"))
    )
    assert_tables_equal(
        run_with_simulated_crash(spark, job, messy_dir, ["ratings"], tmp_path), expected
    )


def test_a_restart_does_not_refit_the_neighbour_model(
    spark, messy_dir, tmp_path, monkeypatch
):
    first = jobs.stream_cf_scoring(spark, messy_dir, str(tmp_path)).toArrow()
    monkeypatch.delattr(jobs.NeighborModel, "fit")
    monkeypatch.delattr("starcast.operators.pearson.correlations")
    assert_tables_equal(jobs.stream_cf_scoring(spark, messy_dir, str(tmp_path)), first)


def test_a_running_stream_publishes_similar_pairs(spark, messy_dir, tmp_path):
    session = spark.newSession()
    pairs = tmp_path / "pairs"
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            jobs.stream_similar_businesses, session, messy_dir, tmp_path, "1 second"
        )
        deadline = time.monotonic() + 300
        while not (pairs.exists() or job.done() or time.monotonic() > deadline):
            time.sleep(0.2)
        published_while_running = pairs.exists() and not job.done()
        for query in session.streams.active:
            query.processAllAvailable()
            query.stop()
    assert published_while_running and job.result().count() > 0

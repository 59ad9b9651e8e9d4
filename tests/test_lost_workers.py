"""Fault-tolerance tests for jobs that repeatedly lose shuffle files to simulated worker failures."""

import threading
from contextlib import contextmanager

import pytest

from pagetide.jobs import discover_jobs
from tests.support import assert_matches_sql

_WORKER_KILL_COUNT = 40
_KILL_INTERVAL_SECONDS = 0.25


@contextmanager
def losing_workers(spark):
    """Repeatedly report the only worker as lost, forcing the scheduler to recompute completed stages."""
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def simulate_worker_loss():
        for _ in range(_WORKER_KILL_COUNT):
            if not stop_event.wait(_KILL_INTERVAL_SECONDS):
                context.dagScheduler().workerRemoved("worker", host, "lost in a test")

    fault_injector = threading.Thread(target=simulate_worker_loss)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "job",
    [
        "report_pages_by_user",
        "user_daily_titles",
        "linked_accounts",
        "consume_into_keyed_tables",
        "compact_keyed_tables",
        "upsert_page_catalog",
        "serve_while_consuming",
    ],
)
def test_shuffle_file_loss_does_not_change_results(
    spark, sample_dir, many_partitions, job
):
    with losing_workers(spark):
        assert_matches_sql(discover_jobs()[job](spark, sample_dir), job, sample_dir)

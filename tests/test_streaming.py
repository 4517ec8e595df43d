"""Streaming jobs give the batch result although rows come late and the job is stopped at the worst moment."""

import os
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stayfill.operators.inventory import with_scrape_date
from stayfill.plans import captures_sql, streams, streams_sql
from stayfill.runtime import run_concurrently
from stayfill.sources.tables import table_path, write_table
from stayfill.streaming import (
    batches,
    capture_ingest,
    fetch_failures,
    latest_runs,
    order_matching,
    restock_alerts,
)
from tests.support import RUN_TIME, to_multiset, run_sql


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path, output, monkeypatch):
    """Feed a table in three files. The job dies after storing the second, before Spark notes it as done."""

    def run(job, table, **arguments):
        rows = pq.read_table(table_path(awkward_dir, table))
        landing = tmp_path / "landing"
        landing.mkdir()
        handled = []

        def land(part):
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))), landing / f"{part}.parquet"
            )

        def handle_then_fail(handle, batch, batch_id):
            handle(batch, batch_id)
            handled.append(batch_id)
            if handled == [0, 1]:
                raise OSError("power cut")

        def start_batches(stream, handle, *others, **named):
            return batches.start_batches(
                stream, partial(handle_then_fail, handle), *others, **named
            )

        def run_to_end():
            stream = batches.read_landing_folder(
                spark, str(landing), table, files_per_batch=1
            )
            job.start(stream, str(output), **arguments).awaitTermination()

        monkeypatch.setattr(job, "start_batches", start_batches)
        land(0)
        land(1)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_to_end()
        land(2)
        run_to_end()
        assert handled == [0, 1, 1, 2]
        return to_multiset(job.results(spark, str(output)))

    return run


@pytest.fixture
def expected(awkward_dir):
    return lambda sql: to_multiset(run_sql(awkward_dir, sql))


@pytest.fixture
def appended(spark, output):
    return partial(batches.read_appended, spark, str(output))


def test_capture_ingest(run_with_a_stop, expected, appended):
    assert run_with_a_stop(capture_ingest, "captures", run_time=RUN_TIME) == expected(
        streams_sql.INGESTED_FILES
    )
    assert to_multiset(appended(capture_ingest.UNIT_OFFERS_TABLE)) == expected(
        captures_sql.UNIT_OFFERS
    )
    assert to_multiset(appended(capture_ingest.DAILY_OFFERS_TABLE)) == expected(
        captures_sql.DAILY_OFFERS
    )
    assert to_multiset(appended(capture_ingest.QUARANTINE_TABLE)) == expected(f"""
        SELECT file_name, verdict, json_text FROM ({captures_sql.CAPTURE_VALIDATION}) NATURAL JOIN captures
        WHERE verdict IN ('unreadable', 'bad_count', 'bad_points')
    """)


def test_latest_runs(run_with_a_stop, expected):
    assert run_with_a_stop(latest_runs, "inventory") == expected(
        streams_sql.LATEST_RUNS
    )


def test_replaying_a_table_again_adds_nothing(spark, awkward_dir, output, expected):
    streams.stream_latest_inventory(spark, awkward_dir, str(output))
    assert to_multiset(
        streams.stream_latest_inventory(spark, awkward_dir, str(output))
    ) == expected(streams_sql.LATEST_RUNS)


def test_a_table_in_folders_by_day_is_replayed_in_several_batches(
    spark, awkward, tmp_path, output, expected
):
    write_table(
        with_scrape_date(awkward.table("inventory")),
        table_path(tmp_path, "inventory"),
        "scrape_date",
    )

    assert to_multiset(
        streams.stream_latest_inventory(spark, str(tmp_path), str(output))
    ) == expected(streams_sql.LATEST_RUNS)
    assert len(list(output.glob("latest_runs/commits/*.json"))) == 3


def test_a_single_file_is_replayed_in_several_batches(spark, awkward_dir, output):
    streams.stream_latest_inventory(spark, awkward_dir, str(output))
    assert len(list(output.glob("latest_runs/commits/*.json"))) == 3


def test_every_replay_follows_a_table_that_grows_from_one_file_to_five(
    spark, awkward_dir, tmp_path, output
):
    def grow(query, table, sql):
        data_dir = shutil.copytree(
            awkward_dir,
            tmp_path / query.__name__,
            ignore=shutil.ignore_patterns(f"{table}.*"),
        )
        rows = pq.read_table(table_path(awkward_dir, table))
        folder = data_dir / f"{table}.parquet"
        folder.mkdir()
        for part in range(5):
            file = folder / f"{part}.parquet"
            pq.write_table(rows.take(list(range(part, len(rows), 5))), file)
            # Each file looks a month older than the one that came before it.
            os.utime(file, (0, file.stat().st_mtime - part * 30 * 86_400))
            result = query(
                spark, str(data_dir), output_dir=f"{output}/{query.__name__}"
            )
            assert to_multiset(result) == to_multiset(run_sql(str(data_dir), sql))

    jobs = [
        (streams.stream_capture_ingest, "captures", streams_sql.INGESTED_FILES),
        (streams.stream_latest_inventory, "inventory", streams_sql.LATEST_RUNS),
        (streams.stream_order_matching, "stay_orders", streams_sql.FILLABLE_STAYS),
        (streams.stream_fetch_failures, "responses", streams_sql.FAILURE_WINDOWS),
        (streams.stream_restock_alerts, "captures", streams_sql.RESTOCK_ALERTS),
    ]
    run_concurrently(spark, *(partial(grow, *job) for job in jobs))


def test_order_matching(run_with_a_stop, expected, appended, awkward):
    assert run_with_a_stop(order_matching, "stay_orders", views=awkward) == expected(
        streams_sql.FILLABLE_STAYS
    )
    assert to_multiset(
        appended(order_matching.INVALID_ORDERS_TABLE).drop("reason")
    ) == expected(
        "FROM stay_orders WHERE status_id = 34 AND (departure > arrival) IS NOT TRUE"
    )


def test_fetch_failures(spark, run_with_a_stop, expected, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert run_with_a_stop(fetch_failures, "responses") == expected(
        streams_sql.FAILURE_WINDOWS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_restock_alerts(run_with_a_stop, expected):
    assert run_with_a_stop(restock_alerts, "captures") == expected(
        streams_sql.RESTOCK_ALERTS
    )

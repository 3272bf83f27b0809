"""Streams give the same result however their rows arrive, also when a batch is replayed after a stop."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from time import sleep

import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.operators.joins import lookup_join
from modelyard.session import ROWS_PER_TASK_KEY
from modelyard.stores.keyed import KeyedTable
from modelyard.streaming import capture, features, metrics, signals
from modelyard.streaming.running import (
    StreamOptions,
    rows_beyond_horizon,
    deduplicate_locally,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import frame, records, write_table

STREAMED_TABLES = (
    "endpoint_requests",
    "request_outcomes",
    "instance_metrics",
    "housing_blocks",
)
EXACT_JOBS = (
    capture.capture_stream_sink,
    capture.stream_outcome_join,
    features.stream_feature_upsert,
    metrics.stream_sliding_error_rate,
    metrics.stream_idle_sessions,
    metrics.stream_late_requests,
    metrics.stream_drift_monitor,
    signals.stream_alarm_states,
    signals.stream_scaling_cooldown,
)
NOON = datetime(2024, 3, 7, 12)


def after(**length: float) -> datetime:
    return NOON + timedelta(**length)


def make_request(
    request_id: int, ts: datetime, variant: str, latency: float | None
) -> dict:
    where = {"endpoint_name": "a", "variant_name": variant}
    return {
        "request_id": request_id,
        "ts": ts,
        "logged_at": ts,
        **where,
        "status_code": 200,
        "latency_ms": latency,
    }


@pytest.fixture(scope="module")
def spark(spark):
    """Every partition opens a state store of its own, and two are enough to shuffle between."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="module")
def restarted(spark, small_dir, tmp_path_factory):
    """Each job's output folder and result after two runs on overlapping, shuffled parts of the small tables.

    Between the runs the first batch loses its commit, as if the job had stopped just after writing its output.
    """
    folder = tmp_path_factory.mktemp("streams")
    jobs = [*EXACT_JOBS, metrics.stream_endpoint_metrics]
    tables = {name: records(small_dir, name) for name in STREAMED_TABLES}
    shuffled = {
        name: random.Random(0).sample(rows, len(rows)) for name, rows in tables.items()
    }
    write_table(folder / "data", "subscribers", records(small_dir, "subscribers"))

    def deliver_and_run(start: float, end: float) -> list:
        for name, rows in shuffled.items():
            write_table(
                folder / "data",
                name,
                rows[int(start * len(rows)) : int(end * len(rows))],
            )
        with ThreadPoolExecutor(5) as pool:
            return list(
                pool.map(
                    lambda job: job(
                        spark, str(folder / "data"), str(folder / job.__name__)
                    ),
                    jobs,
                )
            )

    deliver_and_run(0, 0.6)
    for commit in folder.glob("*/progress/*/commits/*"):
        commit.unlink()
    return {
        job: (folder / job.__name__, result)
        for job, result in zip(jobs, deliver_and_run(0.4, 1))
    }


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_late_rows_replays_and_restarts_change_nothing(restarted, small_dir, job):
    assert_matches_sql(restarted[job][1], job, small_dir)


def test_live_metrics_are_exact_but_for_the_percentile(restarted, small_dir):
    requests = frame(small_dir, "endpoint_requests").drop_duplicates("request_id")
    minutes = requests.groupby(
        ["endpoint_name", "variant_name", requests.ts.dt.floor("min")]
    )
    rows = restarted[metrics.stream_endpoint_metrics][1].collect()
    assert len(rows) == minutes.ngroups
    for row in rows:
        minute = minutes.get_group(row[:3])
        kinds = minute.status_code // 100
        latencies = minute.latency_ms.dropna()
        assert (row.invocations, row.errors_4xx, row.errors_5xx) == (
            len(minute),
            sum(kinds == 4),
            sum(kinds == 5),
        )
        if latencies.empty:
            assert row[-3:] == (None, None, None)
        else:
            assert (row.latency_avg, row.latency_max) == pytest.approx(
                (latencies.mean(), latencies.max())
            )
            assert (latencies < row.latency_p99).mean() <= 0.995 and (
                latencies <= row.latency_p99
            ).mean() >= 0.985


def test_late_requests_are_set_aside_once(restarted, small_dir):
    requests = frame(small_dir, "endpoint_requests").drop_duplicates("request_id")
    late = requests[requests.logged_at - requests.ts > timedelta(seconds=600)]
    stored = pd.read_parquet(restarted[metrics.stream_late_requests][0] / "late")
    assert sorted(stored.request_id) == sorted(late.request_id) != []


def test_the_capture_lies_in_folders_by_variant_and_hour(restarted):
    assert list(
        Path(restarted[capture.capture_stream_sink][0], "capture").glob(
            "variant_name=blue/capture_hour=*/*"
        )
    )


def test_a_flood_of_copies_is_thinned_before_the_shuffle(spark):
    flood = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) as id"
    )
    thinned = deduplicate_locally(flood, ["id"]).selectExpr(
        "count_if(id = -1)", "count_if(id != -1)"
    )
    assert_same_rows(thinned, [(3, 6000)])


def test_thinning_tells_large_ids_apart_beside_nulls(table):
    rows = table(
        "id bigint, body string",
        (2**60, "a"),
        (2**60 + 1, "b"),
        (None, "c"),
        (None, "c"),
    ).coalesce(1)
    assert_same_rows(
        deduplicate_locally(rows, ["id"]).select("body"), [["a"], ["b"], ["c"]]
    )


def test_a_late_request_joins_two_spells(spark, deliver, output):
    early = [
        make_request(1, NOON, "serverless", None),
        make_request(2, after(seconds=600), "serverless", 30.0),
    ]
    assert (
        metrics.stream_idle_sessions(
            spark, deliver(endpoint_requests=early), output
        ).count()
        == 2
    )
    late = [
        make_request(3, after(seconds=300), "serverless", 10.0),
        make_request(4, after(seconds=900.000001), "serverless", 70.0),
    ]
    spells = metrics.stream_idle_sessions(
        spark, deliver(endpoint_requests=late), output
    )
    expected = [(NOON, 3, None, 20.0), (after(seconds=900.000001), 1, 70.0, None)]
    assert_same_rows(spells.drop("endpoint_name", "last_ts"), expected)


def test_late_requests_correct_the_stored_alarm_states(spark, deliver, output):
    def run(*requests):
        changes = signals.stream_alarm_states(
            spark, deliver(endpoint_requests=list(requests)), output
        )
        return changes.select("changed_at", "new_state", "p99_ms")

    slow = [
        make_request(minute, after(minutes=minute), "blue", 502.0) for minute in (0, 5)
    ]
    assert_same_rows(
        run(*slow),
        [(after(minutes=10), "ALARM", 502.0), (after(minutes=15), "OK", None)],
    )
    corrected = run(
        make_request(20, after(minutes=1), "blue", 2.0),
        make_request(21, after(minutes=10), "blue", 900.0),
    )
    assert_same_rows(
        corrected,
        [(after(minutes=15), "ALARM", 900.0), (after(minutes=20), "OK", None)],
    )


def test_an_alarm_that_goes_on_is_not_raised_again(spark, deliver, output):
    for minutes in ((0, 5, 10, 15), (20,)):
        slow = [
            make_request(minute, after(minutes=minute), "green", 600.0)
            for minute in minutes
        ]
        changes = signals.stream_alarm_states(
            spark, deliver(endpoint_requests=slow), output
        )
    expected = [(after(minutes=10), "ALARM"), (after(minutes=30), "OK")]
    assert_same_rows(changes.select("changed_at", "new_state"), expected)


def test_a_cooldown_reaches_into_the_next_batch(spark, deliver, output):
    idle = {
        "instance_id": 1,
        "endpoint_name": "a",
        "variant_name": "blue",
        "invocation_count": 10,
    }
    for minutes in (range(7), range(7, 12)):
        data_dir = deliver(
            instance_metrics=[
                {**idle, "ts": after(minutes=minute)} for minute in minutes
            ]
        )
        emitted = signals.stream_scaling_cooldown(spark, data_dir, output)
    assert_same_rows(
        emitted.select("signal_at"), [[after(minutes=minute)] for minute in (1, 6, 11)]
    )


def test_with_a_horizon_rows_that_lag_too_far_are_set_aside(spark, deliver, output):
    def run(*requests):
        options = StreamOptions(horizon=timedelta(hours=1))
        minutes = metrics.stream_endpoint_metrics(
            spark, deliver(endpoint_requests=list(requests)), output, options
        )
        return minutes.select("minute_start", "invocations")

    newest = make_request(2, after(hours=5), "blue", 1.0)
    run(make_request(1, NOON, "blue", 1.0), newest)
    counted = run(
        newest,
        make_request(3, NOON, "blue", 1.0),
        make_request(4, after(hours=4.5), "blue", 1.0),
    )
    assert_same_rows(counted, [(NOON, 1), (after(hours=4.5), 1), (after(hours=5), 1)])
    assert_same_rows(rows_beyond_horizon(spark, output).select("request_id"), [[3]])


def test_within_one_run_a_row_is_either_counted_or_set_aside(spark, deliver, output):
    for number, hours in enumerate((0, 5, 1, 9, 7, 8.5)):
        data_dir = deliver(
            endpoint_requests=[make_request(number, after(hours=hours), "blue", 1.0)]
        )
        # A stream takes its files in the order of their times.
        sleep(0.02)
    options = StreamOptions(files_per_batch=1, horizon=timedelta(hours=1))
    counted = metrics.stream_endpoint_metrics(spark, data_dir, output, options)
    assert_same_rows(
        counted.select("minute_start"),
        [[after(hours=hours)] for hours in (0, 5, 9, 8.5)],
    )
    assert_same_rows(
        rows_beyond_horizon(spark, output).select("request_id"), [[2], [4]]
    )


def test_a_horizon_does_not_hide_the_late_requests_from_their_count(
    spark, deliver, output
):
    options = StreamOptions(horizon=timedelta(hours=1), state_partitions=3)
    very_late = {**make_request(2, NOON, "blue", 1.0), "logged_at": after(hours=9)}
    for requests in ([make_request(1, after(hours=9), "blue", 1.0)], [very_late]):
        counts = metrics.stream_late_requests(
            spark, deliver(endpoint_requests=requests), output, options=options
        )
    assert_same_rows(
        counts.select("hour_start", "on_time", "late"),
        [(NOON, 0, 1), (after(hours=9), 1, 0)],
    )
    assert len(list(Path(output).glob("progress/late/state/0/[0-9]*"))) == 3


def test_a_late_row_reopens_only_its_own_variant(table):
    schema = "endpoint_name string, variant_name string, period_start timestamp_ntz"
    stored = table(
        schema,
        *[(name, "blue", after(hours=hour)) for name in "abc" for hour in (0, 1)]
    )
    revision = signals.RecomputeScope(
        table(schema, ("a", "blue", NOON), ("b", "blue", after(hours=1)))
    )
    assert_same_rows(
        revision.since(stored, "period_start").groupBy("endpoint_name").count(),
        [("a", 2), ("b", 1)],
    )


def test_the_reports_about_one_request_are_joined_in_many_tasks(
    spark, deliver, output, monkeypatch
):
    def watched(*arguments):
        joined = lookup_join(*arguments)
        tasks.append(
            joined.where("request_id = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )
        return joined

    answered = [
        {
            **make_request(n, NOON, "blue", 1.0),
            "response_body": '{"churn_probability": 0.9}',
        }
        for n in range(60)
    ]
    reports = [(0, after(seconds=n - 1), n % 2) for n in range(200)] + [
        (0, NOON, 0),
        (1, after(hours=24), 0),
    ]
    reports += [(2, after(hours=24, seconds=1), 1), (3, NOON, -1), (99, NOON, 1)]
    outcomes = [
        dict(zip(("request_id", "reported_at", "churned"), report))
        for report in reports
    ]
    session, tasks = spark.newSession(), []
    session.conf.set(ROWS_PER_TASK_KEY, 4)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(capture, "lookup_join", watched)
    data_dir = deliver(endpoint_requests=answered, request_outcomes=outcomes)
    joined = capture.stream_outcome_join(session, data_dir, output)

    assert joined.count() == 60 and min(tasks) > 4
    matched = joined.dropna().select("request_id", "reported_at", "is_correct")
    assert_same_rows(matched, [(0, NOON, True), (1, after(hours=24), False)])


def make_request_with_response(
    request_id: int | None,
    ts: datetime | None,
    body: str | None = '{"churn_probability": 0.9}',
) -> dict:
    return {**make_request(request_id, ts, "blue", 1.0), "response_body": body}


def outcome(
    request_id: int | None, reported_at: datetime | None, churned: int | None
) -> dict:
    return {"request_id": request_id, "reported_at": reported_at, "churned": churned}


def test_labelling_a_batch_shuffles_only_for_the_join(
    spark, deliver, output, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_KEY, 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(KeyedTable, "upsert", lambda _, rows: rows.explain())
    data_dir = deliver(
        endpoint_requests=[make_request_with_response(n, NOON) for n in range(60)],
        request_outcomes=[outcome(1, NOON, 1)],
    )
    capture.stream_outcome_join(session, data_dir, output)

    explained = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", explained) == [
        "request_id",
        "request_id",
    ]


def test_odd_predictions_keep_one_row_each_over_several_batches(spark, deliver, output):
    def labels(requests: list[dict], outcomes: list[dict]):
        data_dir = deliver(endpoint_requests=requests, request_outcomes=outcomes)
        return capture.stream_outcome_join(spark, data_dir, output).select(
            "request_id", "ts", "reported_at", "churned"
        )

    one, two = after(hours=1), after(hours=2)
    requests = [
        make_request_with_response(1, NOON),
        make_request_with_response(1, NOON),
        make_request_with_response(2, NOON),
        make_request_with_response(2, one),
        make_request_with_response(3, NOON),
        make_request_with_response(None, NOON),
    ]
    unusable = [
        make_request_with_response(4, None),
        make_request_with_response(5, NOON, None),
    ]
    outcomes = [
        outcome(1, two, 0),
        outcome(1, two, 0),
        outcome(2, two, 1),
        outcome(3, None, 1),
        outcome(3, one, None),
    ]
    outcomes += [outcome(None, one, 1), outcome(4, one, 1), outcome(5, one, 1)]
    unchanged = [(2, one, two, 1), (3, NOON, None, None), (None, NOON, None, None)]
    assert_same_rows(
        labels(requests + unusable, outcomes), [(1, NOON, two, 0), *unchanged]
    )
    assert_same_rows(labels([], []), [(1, NOON, two, 0), *unchanged])
    assert_same_rows(
        labels(requests, [outcome(1, one, 1)]), [(1, NOON, one, 1), *unchanged]
    )

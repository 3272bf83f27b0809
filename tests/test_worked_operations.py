"""Tests for dashboard, alarm, rollout and capacity jobs using small synthetic inputs and hand-computed results."""

from datetime import datetime, timedelta
from itertools import count

from modelyard.plans.operations import alarms, capacity, dashboards, rollout
from tests.comparing import assert_same_rows

# A Thursday.
NOON = datetime(2024, 3, 7, 12)
REQUEST_ID_COUNTER = count()


def after(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def make_requests(
    num_requests: int = 1,
    endpoint: str = "a",
    variant: str = "blue",
    ts: datetime = NOON,
    **columns,
) -> list[dict]:
    request = {
        "endpoint_name": endpoint,
        "variant_name": variant,
        "ts": ts,
        "status_code": 200,
        **columns,
    }
    return [
        {"request_id": next(REQUEST_ID_COUNTER), **request} for _ in range(num_requests)
    ]


def sample(endpoint: str = "a", ts: datetime = NOON, **columns) -> dict:
    return {
        "instance_id": next(REQUEST_ID_COUNTER),
        "endpoint_name": endpoint,
        "variant_name": "green",
        "ts": ts,
        **columns,
    }


def test_canary_is_promoted_held_or_rolled_back(spark, deliver):
    canary_metrics = {
        "fine": (10.0, 79.0),
        "unmeasured": (10.0, None),
        "slow": (15.0, None),
        "busy": (10.0, 80.0),
    }
    requests = make_requests(endpoint="blue only")
    samples = []
    for endpoint, (latency, cpu) in canary_metrics.items():
        requests += make_requests(9, endpoint, latency_ms=10.0) + make_requests(
            1, endpoint, "green", latency_ms=latency
        )
        samples.append(sample(endpoint, cpu_pct=cpu, memory_pct=84.0))
    requests += make_requests(10, "starved", latency_ms=10.0) + make_requests(
        1, "starved", "green", latency_ms=10.0
    )
    verdicts_df = rollout.canary_verdict(
        spark, deliver(endpoint_requests=requests * 2, instance_metrics=samples)
    )
    expected = [
        ("fine", 1.0, "promote"),
        ("unmeasured", 1.0, "hold"),
        ("starved", 0.9, "rollback"),
    ]
    expected += [("slow", 1.0, "rollback"), ("busy", 1.0, "rollback")]
    assert_same_rows(
        verdicts_df.select("endpoint_name", "throughput_ratio", "verdict"), expected
    )


def test_either_variant_can_win_ab_test(spark, deliver):
    probabilities_by_endpoint, requests = {
        "g": (0.5, 0.9),
        "b": (0.9, 0.1),
        "tie": (0.9, 0.9),
    }, []
    for endpoint, probabilities in probabilities_by_endpoint.items():
        for variant, probability in zip(("blue", "green"), probabilities):
            requests += make_requests(
                2,
                endpoint,
                variant,
                response_body=f'{{"churn_probability": {probability}}}',
            )
    outcomes = [
        {**request, "reported_at": NOON, "churned": label}
        for request in requests
        for label in (0, 1)
    ]
    result_df = rollout.ab_outcome_test(
        spark, deliver(endpoint_requests=requests, request_outcomes=outcomes)
    )
    expected = [("g", 2.0, "green"), ("b", -2.0, "blue"), ("tie", None, "none")]
    assert_same_rows(result_df.select("endpoint_name", "z", "winner"), expected)


def test_instance_load_recommends_sizing_and_flags_peak_hours(spark, deliver):
    samples = [
        sample(
            "idle", after(hours=7.9), cpu_pct=19.0, memory_pct=19.9, invocation_count=70
        ),
        sample("half known", after(hours=8), cpu_pct=1.0, invocation_count=71),
        sample("full", after(days=2), cpu_pct=1.0, memory_pct=80.1),
    ]
    load_df = capacity.instance_load(spark, deliver(instance_metrics=samples))
    expected = [
        ("downsize", False, True),
        ("keep", True, False),
        ("upgrade", None, False),
    ]
    assert_same_rows(load_df.select("sizing", "over_target", "is_peak"), expected)


def test_capacity_plan_is_clamped_to_scheduled_limits(spark, deliver):
    night_samples = [
        sample(ts=after(hours=12), invocation_count=invocations)
        for invocations in (100, 41)
    ]
    plan_df = capacity.capacity_plan(
        spark, deliver(instance_metrics=[sample(invocation_count=70), *night_samples])
    )
    expected = [(70, 1, 3, 0), (141, 3, 2, 1)]
    assert_same_rows(
        plan_df.select(
            "peak_calls", "needed_instances", "planned_instances", "short_minutes"
        ),
        expected,
    )


def test_requests_over_concurrency_limit_are_counted(spark, deliver):
    burst = make_requests(7, variant="serverless", latency_ms=900.0, overhead_ms=100.0)
    requests = burst * 2 + make_requests(variant="serverless", ts=after(seconds=1))
    hourly_df = capacity.serverless_concurrency(
        spark, deliver(endpoint_requests=requests)
    )
    assert_same_rows(hourly_df, [("a", NOON, 8, 7, 2)])


def probes(instance_type: str, *offsets_seconds: float, **columns) -> list[dict]:
    probe = {
        "test_id": 1,
        "instance_type": instance_type,
        "started_at": NOON,
        "status_code": 200,
        **columns,
    }
    return [
        {
            "probe_id": next(REQUEST_ID_COUNTER),
            "sent_at": after(seconds=offset),
            **probe,
        }
        for offset in offsets_seconds
    ]


def test_load_test_phase_includes_start_and_excludes_end(spark, deliver):
    load_probes = probes("m", -1, 0, 600, 2100, latency_ms=4.0) + probes(
        "m", 1799, 1800, status_code=None, latency_ms=9.0
    )
    phases_df = capacity.load_test_phases(spark, deliver(load_probes=load_probes)).drop(
        "test_id", "instance_type", "latency_p50"
    )
    expected = [
        ("outside", 2, 0, 4.0, None),
        ("ramp_up", 1, 0, 4.0, 1 / 600),
        ("sustain", 2, 1, 4.0, 1 / 1200),
    ]
    assert_same_rows(phases_df, [*expected, ("spike", 1, 1, None, 0.0)])


def test_recommends_cheapest_instance_type_meeting_latency_target(spark, deliver):
    load_probes = probes(
        "cheap", *range(10), hourly_cost=0.6, latency_ms=50.0
    ) + probes("free", *range(10), latency_ms=1.0)
    for instance_type in ("x", "y"):
        load_probes += probes(
            instance_type, *range(10), 60, hourly_cost=1.2, latency_ms=49.0
        )
    ranked_df = capacity.instance_recommendation(
        spark, deliver(load_probes=load_probes)
    )
    expected = [
        ("cheap", 1, 1.0, False),
        ("x", 2, 2.0, True),
        ("y", 3, 2.0, False),
        ("free", 4, None, False),
    ]
    assert_same_rows(
        ranked_df.select("instance_type", "cost_rank", "cost_per_1k", "is_pick"),
        expected,
    )


def test_alarm_requires_consecutive_breaching_periods(spark, deliver):
    cpu_by_minute = {0: 81.0, 5: 99.0, 10: 90.0, 15: 80.0, 20: 90.0, 30: 90.0}
    samples = [
        sample(ts=after(minutes=minute), cpu_pct=cpu)
        for minute, cpu in cpu_by_minute.items()
    ]
    requests = make_requests(51, status_code=500, latency_ms=2000.0) + make_requests(
        50, ts=after(minutes=5), status_code=599
    )
    alarms_df = alarms.endpoint_alarms(
        spark, deliver(endpoint_requests=requests * 2, instance_metrics=samples)
    )
    expected = [
        ("high_cpu", NOON, after(minutes=10), 3, 99.0),
        ("high_errors", NOON, after(minutes=5), 1, 51.0),
    ]
    assert_same_rows(alarms_df.drop("endpoint_name"), expected)


def test_dashboard_includes_minutes_with_requests_or_samples(spark, deliver):
    requests = make_requests(status_code=404, latency_ms=10.0) + make_requests(
        variant="green", latency_ms=110.0, overhead_ms=1.0
    )
    data_dir = deliver(
        endpoint_requests=requests * 2,
        instance_metrics=[sample(ts=after(minutes=1), cpu_pct=5.0)],
    )
    requests_only_row = (
        "a",
        NOON,
        2,
        2 / 60,
        1,
        0,
        60.0,
        60.0,
        109.0,
        110.0,
        1.0,
        1.0,
        1.0,
        None,
        None,
    )
    samples_only_row = ("a", after(minutes=1), 0, 0.0, 0, 0, *[None] * 7, 5.0, None)
    assert_same_rows(
        dashboards.endpoint_dashboard(spark, data_dir),
        [requests_only_row, samples_only_row],
    )


def test_latency_band_upper_bounds_are_inclusive(spark, deliver):
    latencies = {0: 100.0, 5: 200.0, 20: 200.5, 25: None}
    requests = [
        make_requests(ts=after(minutes=minute), latency_ms=latency)[0]
        for minute, latency in latencies.items()
    ]
    trend_df = dashboards.latency_trend(spark, deliver(endpoint_requests=requests))
    expected = [(0, "ok", 3), (1, "over_target", 2), (1, "warning", 1)]
    assert_same_rows(trend_df.select("slow_requests", "sla_band", "recency"), expected)


def test_error_rate_of_exactly_five_percent_is_not_a_breach(spark, deliver):
    requests = (
        make_requests(17)
        + make_requests(status_code=503)
        + make_requests(status_code=429)
        + make_requests(status_code=404)
    )
    errors_df = dashboards.error_distribution(
        spark, deliver(endpoint_requests=requests)
    )
    assert_same_rows(
        errors_df, [("a", "4XX", 2, 0.1, 404, 1, 1), ("a", "5XX", 1, 0.05, 503, 0, 2)]
    )


def test_cold_start_requires_exceeding_idle_gap(spark, deliver):
    latencies = {0: 90.0, 300: None, 600: 20.0, 901: 110.0}
    requests = [
        make_requests(
            variant="serverless", ts=after(seconds=offset), latency_ms=latency
        )[0]
        for offset, latency in latencies.items()
    ]
    cold_starts_df = dashboards.cold_start_latency(
        spark,
        deliver(endpoint_requests=requests + make_requests(ts=after(seconds=800))),
    )
    assert_same_rows(cold_starts_df, [("a", 2, 2, 100.0, 20.0, 5.0)])

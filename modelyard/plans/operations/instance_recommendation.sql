-- Each load test's five cheapest instance types, and the first of them that is fast enough.
with probes as (
    select *, count(*) over (partition by test_id, instance_type, date_trunc('minute', sent_at)) as in_minute
    from load_probes
    where status_code between 200 and 299
), options as (
    select test_id, instance_type, quantile_cont(latency_ms, 0.99) / 1000 as p99_seconds,
           max(in_minute) as peak_per_minute, 1000 * max(hourly_cost) / (60 * peak_per_minute) as cost_per_1k
    from probes
    group by test_id, instance_type
), ranked as (
    select *, (row_number() over (partition by test_id order by round(cost_per_1k, 6) nulls last, instance_type))::int
                  as cost_rank,
           cost_per_1k is not null and p99_seconds < 0.05 and peak_per_minute >= 10 as fits
    from options
    qualify cost_rank <= 5
)
select test_id, instance_type, cost_rank, p99_seconds, peak_per_minute, cost_per_1k,
       cost_rank is not distinct from (min(cost_rank) filter (fits) over (partition by test_id)) as is_pick
from ranked

-- Each load test's probes by phase.
with probes as (
    select *, (epoch_us(sent_at) - epoch_us(started_at)) / 1e6 as elapsed,
           coalesce(status_code between 200 and 299, false) as is_success,
           case when elapsed < 0 or elapsed >= 2100 then 'outside' when elapsed < 600 then 'ramp_up'
                when elapsed < 1800 then 'sustain' else 'spike' end as phase
    from load_probes
)
select test_id, instance_type, phase, count(*) as probes, count(*) filter (not is_success) as failures,
       quantile_cont(latency_ms, 0.5) filter (is_success) as latency_p50,
       quantile_cont(latency_ms, 0.99) filter (is_success) as latency_p99,
       count(*) filter (is_success)
           / case phase when 'ramp_up' then 600 when 'sustain' then 1200 when 'spike' then 300 end
           as successes_per_second
from probes
group by test_id, instance_type, phase

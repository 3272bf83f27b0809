-- Each endpoint's hourly requests that were logged on time and late.
with requests as (
    select distinct * from endpoint_requests
), delays as (
    select *, (epoch_us(logged_at) - epoch_us(ts)) / 1e6 as delay from requests
)
select endpoint_name, date_trunc('hour', ts) as hour_start, count(*) filter (delay <= 600) as on_time,
       count(*) filter (delay > 600) as late, avg((delay > 600)::int) as late_share, max(delay) as max_delay_seconds,
       avg(latency_ms) filter (delay <= 600) as on_time_avg_ms
from delays
group by all

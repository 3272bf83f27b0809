-- Runs of three or more periods of the whole grid without a request.
with active as (
    select distinct endpoint_name, time_bucket(interval 5 minutes, ts) as period from endpoint_requests
), grid as (
    select endpoint_name,
           unnest(generate_series((select min(period) from active), (select max(period) from active),
                                  interval 5 minutes)) as period
    from (select distinct endpoint_name from active)
), silent as (
    select *, epoch(period) / 300 - row_number() over (partition by endpoint_name order by period) as run
    from (from grid except from active)
)
select endpoint_name, min(period) as silent_from, max(period) + interval 5 minutes as silent_until, count(*) as periods,
       min(period) + interval 15 minutes as fired_at, max(period) = (select max(period) from active) as ongoing
from silent
group by endpoint_name, run
having count(*) >= 3

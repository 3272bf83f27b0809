-- Runs of overloaded minutes lie a cooldown apart, so the actions are every second minute of each run.
with samples as (
    select distinct * from instance_metrics
), overloaded as (
    select endpoint_name, variant_name, date_trunc('minute', ts) as minute_start, avg(invocation_count) as instance_load
    from samples
    group by all
    having instance_load > 100
), runs as (
    select *, epoch(minute_start) / 60
                  - row_number() over (partition by endpoint_name, variant_name order by minute_start) as run
    from overloaded
)
select endpoint_name, variant_name, minute_start + interval 1 minute as action_at, instance_load,
       if(instance_load < 150, 1, 2) as add_instances
from runs
qualify row_number() over (partition by endpoint_name, variant_name, run order by minute_start) % 2 = 0

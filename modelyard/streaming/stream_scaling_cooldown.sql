-- Each variant's first wish, and from every emitted signal on the next wish whose cooldown has passed.
with recursive samples as (
    select distinct * from instance_metrics
), wishes as materialized (
    select endpoint_name, variant_name, date_trunc('minute', ts) + interval 1 minute as signal_at,
           if(avg(invocation_count) > 70, 'scale_out', 'scale_in') as direction, avg(invocation_count) as instance_load
    from samples
    group by 1, 2, 3
    having instance_load != 70
), links as materialized (
    select endpoint_name, variant_name, a.signal_at, min(b.signal_at) as next_at
    from wishes a join wishes b using (endpoint_name, variant_name)
    where b.signal_at >= a.signal_at + if(b.direction = 'scale_out', interval 60 seconds, interval 300 seconds)
    group by all
), emitted as (
    select endpoint_name, variant_name, min(signal_at) as signal_at from wishes group by all
    union all
    select endpoint_name, variant_name, next_at from emitted join links using (endpoint_name, variant_name, signal_at)
)
select * from wishes join emitted using (endpoint_name, variant_name, signal_at)

-- The accuracy of the green and the blue variant, compared by a two-proportion z-test.
with answers as (
    select distinct request_id, endpoint_name, variant_name, ts,
           try_cast(json_extract(try_cast(response_body as json), '$.churn_probability')::varchar as double) as p
    from endpoint_requests
    where status_code = 200
), predictions as (
    select * from answers where p between 0 and 1
), truths as (
    select request_id, churned
    from request_outcomes
    where churned in (0, 1)
    qualify row_number() over (partition by request_id order by reported_at desc, churned desc) = 1
), judged as (
    select endpoint_name, variant_name = 'green' as is_green, ((p > 0.5) = (churned = 1))::int as correct
    from predictions join truths using (request_id)
    where variant_name in ('blue', 'green')
)
select endpoint_name, count(*) filter (not is_green) as blue_n, count(*) filter (is_green) as green_n,
       avg(correct) filter (not is_green) as blue_accuracy, avg(correct) filter (is_green) as green_accuracy,
       (green_accuracy - blue_accuracy)
           / nullif(sqrt(avg(correct) * (1 - avg(correct)) * (1 / blue_n + 1 / green_n)), 0) as z,
       case when z > 1.96 then 'green' when z < -1.96 then 'blue' else 'none' end as winner
from judged
group by endpoint_name
having blue_n > 0 and green_n > 0

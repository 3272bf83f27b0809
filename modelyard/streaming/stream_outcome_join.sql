-- Each prediction with the first outcome reported within a day.
with answers as (
    select distinct request_id, endpoint_name, variant_name, ts,
           try_cast(json_extract(try_cast(response_body as json), '$.churn_probability')::varchar as double) as p
    from endpoint_requests
    where status_code = 200
), predictions as (
    select * from answers where p between 0 and 1
)
select a.request_id, endpoint_name, ts, p as churn_probability, reported_at, churned,
       (p > 0.5) = (churned = 1) as is_correct
from predictions a
left join request_outcomes o
    on o.request_id = a.request_id and churned in (0, 1) and reported_at between ts and ts + interval 24 hours
qualify row_number() over (partition by a.request_id order by reported_at, churned desc) = 1

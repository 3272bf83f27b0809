-- Each endpoint's daily predictions and errors, beside those of its first day.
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
), days as (
    select endpoint_name, ts::date as request_date, count(*) as predictions, avg(p) as mean_probability,
           avg(greatest(p, 1 - p)) as mean_confidence, count(churned) as labelled,
           avg(((p > 0.5) != (churned = 1))::int) as error_rate
    from predictions left join truths using (request_id)
    group by all
)
select *, first_value(mean_probability) over history as baseline_probability,
       first_value(mean_confidence) over history as baseline_confidence,
       first_value(error_rate) over history as baseline_error_rate
from days
window history as (partition by endpoint_name order by request_date)

-- Each endpoint's client and server errors, ranked.
with requests as (
    select distinct * from endpoint_requests
), typed as (
    select endpoint_name, status_code, time_bucket(interval 5 minutes, ts) as period,
           case when status_code between 400 and 499 then '4XX' when status_code between 500 and 599 then '5XX' end
               as error_type
    from requests
), placed as (
    select *, count(*) over (partition by endpoint_name) as all_requests,
           count(*) over (partition by endpoint_name, status_code) as same_status,
           20 * count(*) over (partition by endpoint_name, period, error_type)
               > count(*) over (partition by endpoint_name, period) as is_bad
    from typed
)
select endpoint_name, error_type, count(*) as error_count, count(*) / max(all_requests) as error_share,
       first(status_code order by same_status desc, status_code) as top_status,
       count(distinct period) filter (is_bad) as bad_periods,
       row_number() over (order by count(*) desc, endpoint_name, error_type) as error_rank
from placed
where error_type is not null
group by endpoint_name, error_type

-- Each endpoint's server errors in overlapping ten-minute windows.
with requests as (
    select distinct * from endpoint_requests
), placed as (
    select *, time_bucket(interval 5 minutes, ts) - unnest([interval 0 minutes, interval 5 minutes]) as window_start
    from requests
)
select endpoint_name, window_start, window_start + interval 10 minutes as window_end, count(*) as requests,
       count(*) filter (status_code between 500 and 599) as errors, errors / count(*) as error_rate,
       error_rate > 0.05 as breaching
from placed
group by endpoint_name, window_start

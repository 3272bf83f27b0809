-- Each category's rows and share in the baseline and in the current extracts.
with cells as (
    select extract_date < date '2023-10-01' as in_baseline,
           unnest(['gender', 'contract', 'internet_service', 'payment_method']) as feature,
           unnest([gender, contract, internet_service, payment_method]) as category
    from subscribers
), counts as (
    select feature, category, count(*) filter (in_baseline) as baseline_rows,
           count(*) filter (not in_baseline) as current_rows
    from cells
    where category is not null
    group by all
), totals as (
    select *, sum(baseline_rows) over (partition by feature) as baseline_n,
           sum(current_rows) over (partition by feature) as current_n
    from counts
)
select feature, category, baseline_rows, current_rows,
       case when current_rows = 0 then 'baseline_only' when baseline_rows = 0 then 'current_only' else 'both' end
           as presence,
       baseline_rows / nullif(baseline_n, 0) as baseline_share, current_rows / nullif(current_n, 0) as current_share
from totals

-- The gap in churn rates between women and everyone else, per extract.
with counts as (
    select extract_date,
           count(*) filter (gender = 'Female') as reference_n, count(*) filter (gender != 'Female') as compared_n,
           count(*) filter (gender = 'Female' and churn = 'Yes') as reference_yes,
           count(*) filter (gender != 'Female' and churn = 'Yes') as compared_yes,
           reference_yes / nullif(reference_n, 0) - compared_yes / nullif(compared_n, 0) as dpl
    from subscribers
    where churn in ('Yes', 'No') and gender is not null
    group by extract_date
)
select extract_date, reference_n, compared_n, dpl, arg_min(dpl, extract_date) over () as baseline_dpl,
       dpl - baseline_dpl as dpl_change,
       10 * abs(reference_yes * compared_n - compared_yes * reference_n) > nullif(reference_n * compared_n, 0) as unfair
from counts

-- Each customer's newest row, with the number of its rows and of its distinct versions.
with counts as (
    select customer_id, sum(n)::bigint as copies, count(*) as versions
    from (select * exclude (row_id), count(*) as n from subscribers group by all)
    group by customer_id
)
select customer_id, row_id, extract_date, tenure, monthly_charges, churn, copies, versions,
       copies - versions as exact_repeats
from subscribers join counts using (customer_id)
qualify row_number() over (partition by customer_id order by extract_date desc, row_id desc) = 1

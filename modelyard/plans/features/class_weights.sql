-- Weights that give both labels the same total.
select row_id, (churn = 'Yes')::int as label,
       count(*) over () / (count(distinct churn) over () * count(*) over (partition by churn)) as weight,
       count(*) filter (churn = 'No') over () / nullif(count(*) filter (churn = 'Yes') over (), 0) as positive_scale
from subscribers
where churn in ('Yes', 'No')

-- How often each classifier predicts churn for women and for everyone else.
with customers as (
    select customer_id, gender
    from subscribers
    qualify row_number() over (partition by customer_id order by extract_date desc, row_id desc) = 1
)
select model_name,
       count(*) filter (gender = 'Female') as reference_n, count(*) filter (gender != 'Female') as compared_n,
       avg((y_pred >= 0.5)::int) filter (gender = 'Female') as reference_rate,
       avg((y_pred >= 0.5)::int) filter (gender != 'Female') as compared_rate,
       compared_rate / nullif(reference_rate, 0) as impact_ratio
from holdout_scores join customers using (customer_id)
where task = 'classification' and y_pred between 0 and 1 and gender is not null
group by model_name

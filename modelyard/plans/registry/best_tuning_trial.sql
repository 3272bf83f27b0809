-- Each search's completed trial with the lowest last-reported objective.
with objectives as (
    select job_id, regexp_extract(message, 'validation.*rmse: ([0-9.]+)', 1) as captured
    from training_logs
    where regexp_full_match(captured, '[0-9]+(\.[0-9]+)?')
    qualify row_number() over (partition by job_id order by ts desc, log_id desc) = 1
), best as (
    select tuning_id, count(*) over (partition by tuning_id) as scored, job_id, captured::double as rmse, params
    from training_jobs join objectives using (job_id)
    where job_status = 'Completed'
    qualify row_number() over (partition by tuning_id order by rmse, job_id) = 1
)
select tuning_id, trials, coalesce(scored, 0) as scored_trials, job_id as best_job_id, rmse as best_rmse,
       params.max_depth, params.eta, params.num_round, params.subsample
from (select tuning_id, count(*) as trials from training_jobs where tuning_id is not null group by tuning_id)
left join best using (tuning_id)

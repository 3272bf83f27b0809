-- Each job's last and best validation results.
with captures as (
    select *, unnest(['train_loss', 'val_loss', 'val_accuracy', 'validation_rmse']) as metric,
           unnest([regexp_extract(message, 'Train Loss: ([0-9.]+)', 1),
                   regexp_extract(message, 'Val Loss: ([0-9.]+)', 1),
                   regexp_extract(message, 'Val Acc: ([0-9.]+)', 1),
                   regexp_extract(message, 'validation.*rmse: ([0-9.]+)', 1)]) as captured,
           coalesce(try_cast(regexp_extract(message, 'Epoch +([0-9]{1,9})/', 1) as int),
                    try_cast(regexp_extract(message, '\[([0-9]{1,9})\]', 1) as int)) as step_no
    from training_logs
), readings as (
    select *, captured::double as value, metric in ('val_loss', 'validation_rmse') as is_error
    from captures
    where regexp_full_match(captured, '[0-9]+(\.[0-9]+)?')
)
select job_id, job_name, job_status, max(step_no) as last_step,
       last(value order by ts, log_id) filter (metric = 'train_loss') as final_train_loss,
       last(value order by ts, log_id, metric) filter (is_error) as final_error,
       min(value) filter (is_error) as best_error,
       first(step_no order by value, ts, log_id) filter (is_error) as best_step,
       last(value order by ts, log_id) filter (metric = 'val_accuracy') as final_accuracy,
       max(value) filter (metric = 'val_accuracy') as best_accuracy, final_error > 1.01 * best_error as overfitted
from training_jobs left join readings using (job_id)
group by job_id, job_name, job_status

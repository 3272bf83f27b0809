-- The metric values in the log lines, with their epoch or step.
with captures as (
    select *, unnest(['train_loss', 'val_loss', 'val_accuracy', 'validation_rmse']) as metric,
           unnest([regexp_extract(message, 'Train Loss: ([0-9.]+)', 1),
                   regexp_extract(message, 'Val Loss: ([0-9.]+)', 1),
                   regexp_extract(message, 'Val Acc: ([0-9.]+)', 1),
                   regexp_extract(message, 'validation.*rmse: ([0-9.]+)', 1)]) as captured
    from (select distinct * from training_logs)
)
select log_id, metric, job_id, ts,
       coalesce(try_cast(regexp_extract(message, 'Epoch +([0-9]{1,9})/', 1) as int),
                try_cast(regexp_extract(message, '\[([0-9]{1,9})\]', 1) as int)) as step_no,
       captured::double as metric_value
from captures
where regexp_full_match(captured, '[0-9]+(\.[0-9]+)?')

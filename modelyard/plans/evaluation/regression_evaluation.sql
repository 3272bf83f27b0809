-- Each price model's errors.
select model_name, count(*) as n, sqrt(avg((y_true - y_pred) ** 2)) as rmse, avg(abs(y_true - y_pred)) as mae,
       if(min(y_true) = max(y_true), null, 1 - avg((y_true - y_pred) ** 2) / var_pop(y_true)) as r2,
       avg(abs(y_true - y_pred) / greatest(abs(y_true), pow(2, -52))) as mape,
       avg(abs(y_true - y_pred) / greatest(abs(y_true), pow(2, -52))) filter (y_true != 0) as mape_nonzero
from holdout_scores
where task = 'regression' and y_true is not null and y_pred is not null
group by model_name

WITH steps AS (
    SELECT DISTINCT * FROM training_log WHERE isfinite(test_mlogloss)
), marked AS (
    SELECT *, coalesce(test_mlogloss < min(test_mlogloss) OVER (PARTITION BY fit_id ORDER BY iter
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
    FROM steps
), states AS (
    SELECT fit_id, iter, max(iter) FILTER (improves) OVER (PARTITION BY fit_id ORDER BY iter) AS best_iter,
        unnest([10, 20, 50]) AS patience
    FROM marked
), endings AS (
    SELECT fit_id, patience, iter - best_iter >= patience AS stopped, iter AS stop_iter, best_iter
    FROM states
    QUALIFY row_number() OVER (PARTITION BY fit_id, patience
        ORDER BY stopped DESC, IF(stopped, iter, -iter)) = 1
)
SELECT endings.*, test_mlogloss AS best_loss, train_mlogloss AS train_loss
FROM endings JOIN steps ON steps.fit_id = endings.fit_id AND iter = best_iter

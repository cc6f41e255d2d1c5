-- Every confusion metric of every model, with its place.
WITH scored AS (
    SELECT DISTINCT * FROM member_scores WHERE probability IS NOT NULL
), rates AS (
    SELECT model, avg((survived = predicted)::INT) AS accuracy,
           avg(survived) AS prevalence, avg(predicted) AS detection_prevalence,
           1 - (1 - accuracy) / nullif(prevalence + detection_prevalence * (1 - 2 * prevalence), 0) AS kappa,
           avg(predicted) FILTER (survived = 1) AS sensitivity, avg(1 - predicted) FILTER (survived = 0) AS specificity,
           avg(survived) FILTER (predicted = 1) AS ppv, avg(1 - survived) FILTER (predicted = 0) AS npv,
           avg(survived * predicted) AS detection_rate, (sensitivity + specificity) / 2 AS balanced_accuracy
    FROM (SELECT *, (probability >= 0.5)::INT AS predicted FROM scored)
    GROUP BY model
)
SELECT model, metric, value,
       if(value IS NULL, NULL, rank() OVER (PARTITION BY metric ORDER BY round(value, 9) DESC))::INT AS place,
       model = (SELECT first(model ORDER BY round(accuracy, 9) DESC, model) FROM rates) AS is_winner
FROM rates UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (model))))

-- Three members' probabilities side by side, and their weighted sum.
SELECT passenger_id, repeat_no,
       max(s.probability) FILTER (model = 'cond_forest') AS cond_forest,
       max(s.probability) FILTER (model = 'newton_boost') AS newton_boost,
       max(s.probability) FILTER (model = 'small_tree') AS small_tree,
       0.5 * cond_forest + 0.25 * newton_boost + 0.25 * small_tree AS probability,
       (0.5 * cond_forest + 0.25 * newton_boost + 0.25 * small_tree >= 0.5)::INT AS prediction
FROM member_scores AS s
WHERE model IN ('cond_forest', 'newton_boost', 'small_tree')
GROUP BY passenger_id, repeat_no

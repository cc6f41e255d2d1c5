-- The passengers in whose names no title rule's pattern occurs.
SELECT * FROM (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
)
WHERE NOT regexp_matches(coalesce(name, ''), 'Mr|Mrs|Mme|Miss|Ms|Mlle|Capt|Major|Col|Master|Rev|Dr|Don|Countess|Jonkheer')

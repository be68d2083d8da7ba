WITH scenarios(scenario_name, cpc, cvr, asp, fr, fx) AS (
    VALUES ('Base', 1, 1, 1, 1, 1), ('HighCPC', 1.3, 1, 1, 1, 1), ('LowCVR', 1, 0.8, 1, 1, 1),
        ('Stress', 1.25, 0.8, 1, 1.2, 1)
)
SELECT * FROM {{economics_under_scenarios}}

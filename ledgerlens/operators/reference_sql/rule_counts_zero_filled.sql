WITH k(rule, label, o) AS (VALUES ('STRUCTURING', 'Structuring', 1), ('VELOCITY_SPIKE', 'Velocity Spike', 2),
                                  ('DORMANT_ACTIVITY', 'Dormant Activity', 3), ('RAPID_MOVEMENT', 'Rapid Movement', 4))
SELECT k.rule, k.label, CAST(count(a.account_id) AS BIGINT) AS alert_count
FROM k LEFT JOIN alert_log a ON a.rule = k.rule GROUP BY k.rule, k.label, k.o ORDER BY k.o

SELECT CASE rule WHEN 'STRUCTURING' THEN 'Structuring' WHEN 'VELOCITY_SPIKE' THEN 'Velocity Spike'
            WHEN 'DORMANT_ACTIVITY' THEN 'Dormant Activity' WHEN 'RAPID_MOVEMENT' THEN 'Rapid Movement' ELSE rule END AS rule, CAST(count(*) AS BIGINT) AS count FROM alert_log WHERE rule IS NOT NULL
GROUP BY 1 ORDER BY count, rule

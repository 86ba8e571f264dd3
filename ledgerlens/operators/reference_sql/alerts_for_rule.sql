SELECT account_id, CASE rule WHEN 'STRUCTURING' THEN 'Structuring' WHEN 'VELOCITY_SPIKE' THEN 'Velocity Spike'
            WHEN 'DORMANT_ACTIVITY' THEN 'Dormant Activity' WHEN 'RAPID_MOVEMENT' THEN 'Rapid Movement' ELSE rule END AS rule, alert_amount, alert_details, transaction_count FROM alert_log

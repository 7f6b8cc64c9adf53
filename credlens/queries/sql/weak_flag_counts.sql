SELECT has_weak_password, count(*) AS record_count FROM flagged_cohort GROUP BY ALL

-- KS and relative-mean alerts per drift run and feature (stored copies counted once).
WITH r AS (SELECT DISTINCT ON (run_id, feature) * FROM drift_reports)
SELECT run_id, feature, run_at,
       coalesce(ks_stat > 0.2, false) AS ks_alert,
       CASE WHEN baseline_mean <> 0 THEN abs(recent_mean - baseline_mean) / abs(baseline_mean) END AS relative_shift,
       CASE WHEN baseline_mean = 0 THEN recent_mean <> 0
            ELSE abs(recent_mean - baseline_mean) / abs(baseline_mean) > 0.2 END AS mean_alert,
       coalesce(ks_stat > 0.2, false) OR
       (CASE WHEN baseline_mean = 0 THEN recent_mean <> 0
             ELSE abs(recent_mean - baseline_mean) / abs(baseline_mean) > 0.2 END) AS alert
FROM r

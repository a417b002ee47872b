-- Distribution across drift runs of each feature's KS statistic and absolute mean shift.
WITH r AS (SELECT DISTINCT ON (run_id, feature) * FROM drift_reports)
SELECT feature, count(*)::BIGINT AS runs, min(ks_stat) AS ks_min, max(ks_stat) AS ks_max, avg(ks_stat) AS ks_mean,
       min(abs(recent_mean - baseline_mean)) AS shift_min, max(abs(recent_mean - baseline_mean)) AS shift_max,
       avg(abs(recent_mean - baseline_mean)) AS shift_mean
FROM r WHERE ks_stat IS NOT NULL GROUP BY feature

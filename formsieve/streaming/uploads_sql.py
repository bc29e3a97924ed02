"""DuckDB reference queries for the final results of the upload monitoring streams."""

from formsieve.plans import shared_sql as sql

DAILY_UPLOADS = f"""{sql.LABELLED_CTE}
SELECT site_id, upload_day, count(*) AS uploads, {sql.count_where("upload_day > date_visit")} AS late_uploads,
    {sql.count_where("date_visit IS NULL")} AS undated, CAST(max(upload_day - date_visit) AS INTEGER) AS max_lag_days
FROM (SELECT *, CAST(upload_time AS DATE) AS upload_day FROM labelled)
WHERE upload_day IS NOT NULL GROUP BY site_id, upload_day"""

UPLOAD_BURSTS = f"""{sql.LABELLED_CTE},
gaps AS (
    SELECT *, upload_time - lag(upload_time) OVER (PARTITION BY observer_id ORDER BY upload_time) AS gap
    FROM labelled WHERE observer_id IS NOT NULL AND upload_time IS NOT NULL)
SELECT observer_id, min(upload_time) AS burst_start, max(upload_time) AS burst_end, count(*) AS uploads,
    count(DISTINCT _uuid) AS uuid_count
FROM (SELECT *, {sql.count_where("gap > INTERVAL 600 SECOND")} OVER (PARTITION BY observer_id ORDER BY upload_time)
          AS burst FROM gaps)
GROUP BY observer_id, burst HAVING count(*) > 1"""

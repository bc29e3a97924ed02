"""DuckDB SQL reference queries for the monitoring jobs."""

from formsieve.plans import shared_sql as sql

OBSERVER_SCORES = f"""{sql.SUPERSEDED_FLAG_CTE}
SELECT observer_id, count(*) AS submissions, {sql.count_where("c.superseded")} AS superseded,
    {sql.count_where("_uuid IS NOT NULL AND copy_no > 1")} AS resends,
    {sql.expand_template(sql.count_where("@ IS NULL"), sql.YES_NO_NAMES, " + ")} AS blank_answers,
    median((epoch_us(form_end) - epoch_us(form_start)) / 1000000) FILTER (WHERE form_end >= form_start)
        AS median_fill_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY _uuid ORDER BY _index) AS copy_no FROM judged) c
GROUP BY observer_id"""

ANSWER_STREAKS = f"""{sql.SUPERSEDED_FLAG_CTE}
SELECT {sql.WARD}, min(date_visit) AS first_day, max(date_visit) AS last_day, CAST(count(*) AS INTEGER) AS day_count,
    count(DISTINCT observer_id) AS observers
FROM (SELECT *, row_number() OVER (PARTITION BY {sql.WARD}, {sql.ANSWERS} ORDER BY date_visit) AS seen
      FROM judged WHERE NOT superseded AND {sql.HAS_COMPLETE_KEY})
GROUP BY {sql.WARD}, {sql.ANSWERS}, date_visit - CAST(seen AS INTEGER) HAVING count(*) >= 3"""

VISIT_GAPS = f"""{sql.LABELLED_CTE}
SELECT {sql.WARD}, date_visit + 1 AS first_missed, next_day - 1 AS last_missed,
    CAST(next_day - date_visit - 1 AS INTEGER) AS days_missed
FROM (SELECT *, lead(date_visit) OVER (PARTITION BY {sql.WARD} ORDER BY date_visit) AS next_day
      FROM labelled WHERE {sql.HAS_COMPLETE_KEY})
WHERE next_day - date_visit > 1"""

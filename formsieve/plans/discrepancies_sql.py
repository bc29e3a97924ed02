"""DuckDB reference queries for the discrepancy jobs."""

from formsieve.plans import shared_sql as sql

_FLAGGED_COLUMNS = [
    *["form_start", "form_end", "observer_id"],
    *sql.COMPARED_NAMES,
    *["_id", "_submission_time", "_validation_status", "_tags"],
]

DISCREPANCY_FLAGS = f"""{sql.LABELLED_CTE}
SELECT {sql.VISIT_KEY}, {sql.expand_template(sql.value_count("@") + " > 1 AS @", _FLAGGED_COLUMNS)}
FROM labelled GROUP BY {sql.VISIT_KEY} HAVING count(*) > 1"""

CONFLICTING_VALUES = f"""{sql.SUPERSEDED_FLAG_CTE}
SELECT {sql.VISIT_KEY}, column_name, {sql.value_count("content")} AS value_count,
    {sql.value_list("content")} AS value_list, kept_value,
    {sql.count_where("content IS NOT DISTINCT FROM kept_value")} AS kept_votes
FROM (SELECT *, first_value(content) OVER (PARTITION BY kept_index, column_name ORDER BY superseded) AS kept_value
      FROM {sql.unpivot("judged", sql.COMPARED_NAMES, "column_name", "content")})
GROUP BY {sql.VISIT_KEY}, column_name, kept_value HAVING value_count > 1"""

QUESTION_RANKS = f"""{sql.LABELLED_CTE}
SELECT site_id, column_name, count(*) AS duplicate_groups, {sql.count_where("held > 1")} AS discrepant_groups,
    {sql.count_where("held = 2 AND answers = 1")} AS blank_only_groups,
    discrepant_groups / duplicate_groups AS discrepant_share,
    CAST(rank() OVER (PARTITION BY site_id ORDER BY discrepant_groups DESC) AS INTEGER) AS site_rank
FROM (SELECT site_id, column_name, {sql.value_count("content")} AS held, count(DISTINCT content) AS answers
      FROM {sql.unpivot("labelled", sql.COMPARED_NAMES, "column_name", "content")}
      GROUP BY {sql.VISIT_KEY}, column_name HAVING count(*) > 1)
GROUP BY site_id, column_name"""

QUESTION_AGREEMENT = f"""{sql.LABELLED_CTE},
forms AS (
    SELECT * FROM labelled WHERE {sql.HAS_COMPLETE_KEY}
    QUALIFY _uuid IS NULL OR row_number() OVER (PARTITION BY {sql.VISIT_KEY}, _uuid ORDER BY _index) = 1)
SELECT site_id, question, count(*) AS visits, CAST(sum(a + b) AS BIGINT) AS ratings,
    sum(2 * a * b / (a + b - 1)) / ratings AS observed_disagreement,
    2 * sum(a) * sum(b) / (ratings * (ratings - 1)) AS expected_disagreement,
    observed_disagreement / nullif(expected_disagreement, 0) AS disagreement_ratio
FROM (SELECT site_id, question, {sql.count_where("answer = 1")} AS a, {sql.count_where("answer = 0")} AS b
      FROM {sql.unpivot("forms", sql.YES_NO_NAMES, "question", "answer", "INTEGER")}
      GROUP BY {sql.VISIT_KEY}, question HAVING a + b > 1)
GROUP BY site_id, question"""

DUPLICATE_RATES = f"""{sql.LABELLED_CTE}
SELECT CASE grouping(zone_name, {sql.WARD}) WHEN 0 THEN 'ward' WHEN 3 THEN 'site' WHEN 7 THEN 'zone' ELSE 'all' END
        AS rollup_level,
    zone_name, {sql.WARD}, CAST(coalesce(sum(copies), 0) AS BIGINT) AS submissions, count(*) AS visit_keys,
    {sql.count_where("copies > 1")} AS duplicated_keys, count(col_discrep) AS discrepant_keys,
    (submissions - visit_keys) / submissions AS surplus_share
FROM (SELECT {sql.WARD}, count(*) AS copies, {sql.discrepancy_aggregates()} FROM labelled GROUP BY {sql.VISIT_KEY})
LEFT JOIN sites USING (site_id)
GROUP BY GROUPING SETS ((zone_name, {sql.WARD}), (zone_name, site_id), (zone_name), ())"""

REVIEW_QUEUES = f"""{sql.LABELLED_CTE}
SELECT site_id,
    CAST(row_number() OVER (PARTITION BY site_id
        ORDER BY col_discrep_count DESC, submissions DESC, date_visit, hospital, unit) AS INTEGER) AS queue_no,
    hospital, unit, date_visit, submissions, col_discrep_count, indexes,
    count(*) OVER (PARTITION BY site_id) AS site_backlog
FROM (SELECT {sql.VISIT_KEY}, {sql.id_aggregates()}, {sql.discrepancy_aggregates()} FROM labelled GROUP BY {sql.VISIT_KEY})
WHERE col_discrep_count > 0 QUALIFY queue_no <= 10"""

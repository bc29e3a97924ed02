"""Tests that compare every job expressible in SQL with its reference query run in DuckDB."""

import pytest

from formsieve.plans import (
    bucketed,
    bucketed_sql,
    discrepancies,
    discrepancies_sql,
    duplicates,
    duplicates_sql,
    edits,
    edits_sql,
    intake,
    intake_sql,
    monitoring,
    monitoring_sql,
    other_schemas,
    other_schemas_sql,
    rates,
    rates_sql,
    report_parts,
    report_parts_sql,
    republishing,
    republishing_sql,
    resume,
    resume_sql,
    reviews,
    reviews_sql,
    rooms,
    rooms_sql,
    validation,
    validation_sql,
    workflow,
    workflow_sql,
)
from formsieve.plans.steps import (
    cleaning,
    cleaning_sql,
    projections,
    projections_sql,
    relations,
    relations_sql,
    storing,
    storing_sql,
    values,
    values_sql,
)
from formsieve.settings import SKEWED_GROUP_ROWS
from formsieve.streaming import (
    room_rows,
    room_rows_sql,
    submissions,
    submissions_sql,
    uploads,
    uploads_sql,
)
from tests.compare import assert_matches_sql, query_rows

SQL_BY_JOB = {
    workflow.audit_submissions: workflow_sql.SUBMISSION_REPORT,
    workflow.clean_submissions: workflow_sql.KEPT_CHECKLISTS,
    workflow.cascade_room_deletes: workflow_sql.CASCADED_ROOM_LINKS,
    workflow.publish_extended_bundle: workflow_sql.EXTENDED_BUNDLE_INVENTORY,
    workflow.audit_rooms: workflow_sql.ROOM_REPORT,
    workflow.clean_rooms_drop_oldest: workflow_sql.ROOMS_WITHOUT_OLDEST,
    workflow.clean_rooms_keep_latest: workflow_sql.LATEST_ROOMS,
    workflow.clean_dataset: workflow_sql.FINAL_DATASET_IDS,
    resume.resume_cleaning_run: resume_sql.RESUMED_RUN_INVENTORY,
    republishing.list_republished_changes: republishing_sql.REPUBLISHED_CHANGES,
    report_parts.store_reports_in_parts: report_parts_sql.REPORT_PARTS,
    bucketed.date_bucketed_rooms: bucketed_sql.DATED_ROOM_KEYS,
    bucketed.clean_bucketed_dataset: workflow_sql.FINAL_DATASET_IDS,
    intake.scan_sheet_rows: intake_sql.TYPED_SHEET_ROWS,
    intake.infer_column_types: intake_sql.INFERRED_TYPES,
    intake.exchange_checklists_as_csv: intake_sql.TIDY_CHECKLISTS,
    intake.label_checklists: intake_sql.CHECKLIST_LABELS,
    intake.parse_upload_times: intake_sql.UPLOAD_TIMES,
    intake.convert_serial_times: intake_sql.SERIAL_TIMES,
    intake.parent_metadata: intake_sql.PARENT_LOOKUP,
    intake.unpivot_answers: intake_sql.LONG_ANSWERS,
    validation.validate_checklists: validation_sql.CHECKLIST_ERRORS,
    validation.check_room_links: validation_sql.ROOM_LINK_ERRORS,
    validation.profile_columns: validation_sql.COLUMN_PROFILES,
    duplicates.audit_long_forms: duplicates_sql.LONG_FORM_REPORT,
    duplicates.duplicate_submission_rows: duplicates_sql.DUPLICATE_ROWS,
    duplicates.superseded_submissions: duplicates_sql.SUPERSEDED_WITH_REASON,
    duplicates.keep_earliest_submission: duplicates_sql.EARLIEST_CHECKLISTS,
    duplicates.merge_duplicate_answers: duplicates_sql.MERGED_ANSWERS,
    duplicates.audit_reused_uuids: duplicates_sql.REUSED_UUIDS,
    duplicates.midnight_duplicates: duplicates_sql.MIDNIGHT_PAIRS,
    discrepancies.discrepancy_flags: discrepancies_sql.DISCREPANCY_FLAGS,
    discrepancies.discrepancy_values: discrepancies_sql.CONFLICTING_VALUES,
    discrepancies.rank_discrepant_questions: discrepancies_sql.QUESTION_RANKS,
    discrepancies.question_agreement: discrepancies_sql.QUESTION_AGREEMENT,
    discrepancies.duplicate_rate_rollup: discrepancies_sql.DUPLICATE_RATES,
    discrepancies.review_queue_per_site: discrepancies_sql.REVIEW_QUEUES,
    rooms.combine_rooms: rooms_sql.COMBINED_ROOMS,
    rooms.report_raw_room_duplicates: rooms_sql.RAW_ROOM_DUPLICATES,
    rooms.reconcile_cleaning_counts: rooms_sql.CLEANING_COUNTS,
    rooms.rooms_without_number: rooms_sql.UNNUMBERED_ROOMS,
    rooms.compare_room_policies: rooms_sql.POLICY_DIFFERENCES,
    rooms.clean_cleanliness_rooms: rooms_sql.CLEANED_SPOT_CHECKS,
    rooms.rooms_lost_in_cascade: rooms_sql.LOST_ROOMS,
    rooms.reparent_rooms: rooms_sql.REPARENTED_ROOMS,
    rooms.nest_cleaned_submissions: rooms_sql.NESTED_SUBMISSIONS,
    reviews.expand_review_lists: reviews_sql.LISTED_SUBMISSIONS,
    reviews.apply_review_lists: reviews_sql.LIST_SURVIVORS,
    reviews.room_flag_candidates: reviews_sql.FLAG_CANDIDATES,
    reviews.apply_room_flags: reviews_sql.FLAG_SURVIVORS,
    monitoring.observer_scorecard: monitoring_sql.OBSERVER_SCORES,
    monitoring.copied_answer_streaks: monitoring_sql.ANSWER_STREAKS,
    monitoring.missed_visit_gaps: monitoring_sql.VISIT_GAPS,
    rates.weekly_compliance: rates_sql.WEEKLY_RATES,
    rates.cleaning_effect_on_rates: rates_sql.RATES_BEFORE_AND_AFTER,
    rates.long_form_findings: rates_sql.GRID_FINDINGS,
    edits.upsert_checklist_edits: edits_sql.EDITED_CHECKLISTS,
    edits.refresh_cleaned_checklists: edits_sql.CLEANED_CHANGES,
    edits.refresh_audit_report: edits_sql.REPORT_CHANGES,
    edits.refresh_room_cascade: edits_sql.CASCADE_CHANGES,
    edits.edit_change_log: edits_sql.CHANGE_LOG,
    other_schemas.audit_events: other_schemas_sql.EVENT_REPORT,
    other_schemas.clean_orders_with_lines: other_schemas_sql.REMAINING_LINES,
    submissions.stream_audit_submissions: submissions_sql.DUPLICATE_GROUPS,
    submissions.stream_keep_latest: submissions_sql.LATEST_SUBMISSIONS,
    submissions.stream_apply_edits: submissions_sql.CURRENT_VERSIONS,
    room_rows.stream_date_rooms: room_rows_sql.DATED_ROOMS,
    room_rows.stream_clean_rooms: room_rows_sql.CLEANED_ROOMS,
    uploads.stream_late_uploads: uploads_sql.DAILY_UPLOADS,
    uploads.stream_upload_bursts: uploads_sql.UPLOAD_BURSTS,
    storing.tidy_checklists: intake_sql.TIDY_CHECKLISTS,
    storing.store_labelled_checklists: storing_sql.LABELLED_CHECKLISTS,
    storing.store_tidy_dataset: storing_sql.SHEET_ROW_COUNTS,
    storing.store_dataset_with_rooms: storing_sql.EXTENDED_ROW_COUNTS,
    projections.compared_answers: projections_sql.COMPARED_ANSWERS,
    projections.rooms_without_metadata: projections_sql.ROOMS_WITHOUT_METADATA,
    projections.edited_versions: projections_sql.EDITED_VERSIONS,
    projections.checklists_without_ids: projections_sql.CHECKLISTS_WITHOUT_IDS,
    projections.ids_as_foreign_keys: projections_sql.FOREIGN_KEYS,
    projections.labels_beside_codes: projections_sql.CODES_WITH_LABELS,
    projections.ward_labels: projections_sql.WARD_LABELS,
    projections.wards_from_branches: projections_sql.BRANCH_LABELS,
    projections.flags_claiming_repeats: projections_sql.DUPLICATE_ROOM_FLAGS,
    projections.numbered_rooms: projections_sql.NUMBERED_ROOMS,
    relations.visits_with_room_counts: relations_sql.VISITS_WITH_ROOM_COUNTS,
    relations.visits_with_rooms: relations_sql.VISITS_WITH_ROOMS,
    relations.rooms_with_observer: relations_sql.ROOMS_WITH_OBSERVER,
    relations.checklists_without_rooms: relations_sql.CHECKLISTS_WITHOUT_ROOMS,
    relations.rooms_of_unedited_checklists: relations_sql.ROOMS_OF_UNEDITED_CHECKLISTS,
    relations.submissions_per_visit: relations_sql.SUBMISSIONS_PER_VISIT,
    relations.forms_per_visit: relations_sql.FORMS_PER_VISIT,
    relations.observers_per_visit: relations_sql.OBSERVERS_PER_VISIT,
    relations.first_copy_of_each_form: relations_sql.FIRST_SUBMISSION_PER_UUID,
    relations.upload_sequence: relations_sql.UPLOAD_SEQUENCE,
    relations.repeated_room_rows: relations_sql.REPEATED_ROOM_ROWS,
    relations.last_visit_per_ward: relations_sql.LAST_VISITS,
    relations.first_visit_per_ward: relations_sql.FIRST_VISITS,
    relations.visits_by_size: relations_sql.VISITS_BY_SIZE,
    relations.appended_room_sheets: relations_sql.APPENDED_ROOM_SHEETS,
    relations.discrepancies_by_column: relations_sql.DISCREPANCIES_BY_COLUMN,
    relations.review_list_items: relations_sql.REVIEW_LIST_ITEMS,
    values.visit_days: values_sql.VISIT_DAYS,
    values.visit_years: values_sql.VISIT_YEARS,
    values.visit_weeks: values_sql.VISIT_WEEKS,
    values.visit_week_midpoints: values_sql.WEEK_MIDPOINTS,
    values.edit_upload_times: values_sql.EDIT_UPLOAD_TIMES,
    values.flagged_parents: values_sql.FLAGGED_PARENTS,
    values.numbers_in_flags: values_sql.NUMBERS_IN_FLAGS,
    values.lists_with_several_items: values_sql.LISTS_WITH_SEVERAL_ITEMS,
    values.room_numbers: values_sql.ROOM_NUMBERS,
    values.rooms_with_real_times: values_sql.ROOMS_WITH_REAL_TIMES,
    cleaning.visit_duplicates: cleaning_sql.VISIT_DUPLICATES,
    cleaning.discrepant_visits: cleaning_sql.DISCREPANT_VISITS,
    cleaning.visit_audit: cleaning_sql.VISIT_AUDIT,
    cleaning.collapsed_rooms: cleaning_sql.COLLAPSED_ROOMS,
    cleaning.dated_remaining_rooms: cleaning_sql.DATED_REMAINING_ROOMS,
    cleaning.remaining_room_duplicates: cleaning_sql.REMAINING_ROOM_DUPLICATES,
    cleaning.raw_room_audit: cleaning_sql.RAW_ROOM_AUDIT,
    cleaning.submissions_behind_flags: cleaning_sql.FLAGGED_SUBMISSIONS,
    cleaning.kept_checklists: workflow_sql.KEPT_CHECKLISTS,
    cleaning.superseded_checklists: cleaning_sql.SUPERSEDED_CHECKLISTS,
    cleaning.cascaded_rooms: cleaning_sql.CASCADED_ROOMS,
    cleaning.repeated_room_entries: cleaning_sql.REPEATED_ROOM_ENTRIES,
    cleaning.raw_rooms_without_oldest: cleaning_sql.RAW_ROOMS_WITHOUT_OLDEST,
    cleaning.raw_rooms_latest_only: cleaning_sql.RAW_ROOMS_LATEST_ONLY,
}

# One job per usage pattern of the skew-handling operators.
JOBS_WITH_A_HOT_PATH = [
    workflow.audit_submissions,
    workflow.audit_rooms,
    workflow.clean_dataset,
    bucketed.clean_bucketed_dataset,
    relations.visits_with_rooms,
    discrepancies.discrepancy_flags,
    duplicates.duplicate_submission_rows,
    duplicates.superseded_submissions,
    duplicates.audit_reused_uuids,
    discrepancies.discrepancy_values,
    discrepancies.review_queue_per_site,
    rooms.compare_room_policies,
    rooms.nest_cleaned_submissions,
    reviews.apply_review_lists,
    reviews.room_flag_candidates,
    monitoring.observer_scorecard,
    edits.edit_change_log,
    other_schemas.audit_events,
]

WORKFLOW_JOBS = [job for job in SQL_BY_JOB if job.__module__ == workflow.__name__]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(SQL_BY_JOB)
def test_matches_sql_on_messy_tables(spark, messy_dir, job):
    assert query_rows(
        messy_dir, SQL_BY_JOB[job]
    ), "the tables must give the job something to find"
    assert_matches_sql(job(spark, messy_dir), messy_dir, SQL_BY_JOB[job])


@parametrize_jobs(JOBS_WITH_A_HOT_PATH)
def test_matches_sql_with_skewed_groups(spark, configured, messy_dir, job):
    with configured({SKEWED_GROUP_ROWS.key: 3}):
        assert_matches_sql(job(spark, messy_dir), messy_dir, SQL_BY_JOB[job])


@parametrize_jobs(WORKFLOW_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, SQL_BY_JOB[job])

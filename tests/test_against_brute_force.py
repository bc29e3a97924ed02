"""Compare the iterative jobs with brute-force reference implementations in plain Python."""

import random
from collections import defaultdict
from datetime import date

import pytest

from formsieve.checklist import CHECKLIST, VISIT_KEY, YES_NO_QUESTIONS
from formsieve.models.consensus import compute_consensus_answers
from formsieve.operators.repeated_deletion import with_deletion_pass
from formsieve.plans import shared_sql
from formsieve.plans.duplicates import cluster_duplicate_submissions
from formsieve.plans.rooms import drop_oldest_until_stable
from tests.compare import assert_same_rows, query_rows, read_stored_rows

LABELLED_QUERY = f"{shared_sql.LABELLED_CTE} SELECT * FROM labelled ORDER BY _index"
ROOM_SCHEMA = """sheet string, _index long, _parent_index long, site_id long, hospital string, unit string,
    date_visit date, room_number int"""


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def simulate_deletion_rounds(rooms: list[dict]) -> list[dict]:
    remaining, deletion_rounds, round_number = list(rooms), {}, 0
    while True:
        round_number += 1
        duplicate_slots = {
            (rows[0]["_parent_index"], rows[0]["room_number"])
            for rows in group_rows(remaining, *CHECKLIST.room_key).values()
            if len(rows) > 1
            and len(group_rows(rows, "_parent_index")) == 1
            and rows[0]["_parent_index"] is not None
        }
        if not duplicate_slots:
            break
        for (sheet, *slot), rows in group_rows(
            remaining, "sheet", "_parent_index", "room_number"
        ).items():
            if tuple(slot) in duplicate_slots:
                deletion_rounds[sheet, min(row["_index"] for row in rows)] = (
                    round_number
                )
        remaining = [
            row
            for row in remaining
            if (row["sheet"], row["_index"]) not in deletion_rounds
        ]
    columns = ["sheet", "_index", "_parent_index", "room_number"]
    return [
        {name: row[name] for name in columns}
        | {"deleted_in_round": deletion_rounds.get((row["sheet"], row["_index"]))}
        for row in rooms
    ]


def test_iterative_deletion_matches_reference(
    spark, messy_dir, output_dir, either_path
):
    expected = simulate_deletion_rounds(
        query_rows(messy_dir, f"{shared_sql.ROOMS_CTE} SELECT * FROM remaining")
    )
    assert_same_rows(drop_oldest_until_stable(spark, messy_dir, output_dir), expected)
    for sheet in CHECKLIST.room_sheet_names:
        retained_ids = {
            row["_index"]
            for row in expected
            if row["sheet"] == sheet and row["deleted_in_round"] is None
        }
        rows = [
            row
            for row in read_stored_rows(messy_dir, f"{sheet}.parquet")
            if row["_index"] in retained_ids
        ]
        assert_same_rows(read_stored_rows(output_dir, sheet), rows)


def test_iterative_deletion_when_submissions_share_room_keys(spark):
    """Each room number is a small, independent scenario in which a few parents share a few room keys."""
    rng = random.Random(5)
    rooms = []
    for index in range(6000):
        parent = rng.choice([1, 1, 2, 2, 3, 3, 4, 4] * 4 + [None])
        day = date(2024, 1, parent) if parent and rng.random() < 0.15 else None
        visit_key = {
            "site_id": (parent or 0) + rng.randrange(2),
            "hospital": None,
            "unit": None,
            "date_visit": day,
        }
        sheet = rng.choice(["hygiene_rooms"] * 4 + ["kmc_rooms"])
        rooms.append(
            {
                "sheet": sheet,
                "_index": index,
                "_parent_index": parent,
                **visit_key,
                "room_number": index % 300,
            }
        )
    result_df = with_deletion_pass(
        spark.createDataFrame(rooms, ROOM_SCHEMA), CHECKLIST, "deleted_in_round"
    )
    assert_same_rows(result_df, simulate_deletion_rounds(rooms))


def test_iterative_deletion_scales_to_heavily_duplicated_room(spark):
    room_df = spark.createDataFrame(
        [("kmc_rooms", 0, 1, 1, None, "KMC", None, 1)], ROOM_SCHEMA
    ).drop("_index")
    duplicates_df = room_df.selectExpr("*", "explode(sequence(1L, 20000L)) AS _index")
    result_df = with_deletion_pass(duplicates_df, CHECKLIST, "deleted_in_round")
    assert (
        result_df.filter("deleted_in_round <=> nullif(_index, 20000)").count() == 20_000
    )


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_duplicate_clusters_match_reference(spark, request, folder, either_path):
    folder = request.getfixturevalue(folder)
    rows = {row["_index"]: row for row in query_rows(folder, LABELLED_QUERY)}
    items = [
        item
        for item in query_rows(folder, f"FROM {shared_sql.LIST_ITEMS}")
        if item["_index"] in rows
    ]
    match_groups = [
        *group_rows(rows.values(), *VISIT_KEY).values(),
        *group_rows(
            (row for row in rows.values() if row["_uuid"] is not None), "_uuid"
        ).values(),
        *group_rows(items, "list_id").values(),
    ]
    clusters = {index: {index} for index in rows}
    for group in match_groups:
        merged = set().union(*(clusters[row["_index"]] for row in group))
        clusters |= dict.fromkeys(merged, merged)

    def recency_key(index):
        return (
            rows[index]["upload_time"] is not None,
            rows[index]["upload_time"],
            -index,
        )

    expected = [
        {"_index": index, "cluster_id": min(members), "cluster_size": len(members)}
        | {"is_kept": index == max(members, key=recency_key)}
        for index, members in clusters.items()
    ]
    assert_same_rows(cluster_duplicate_submissions(spark, folder), expected)


def test_consensus_matches_reference(spark, messy_dir):
    votes_by_item = defaultdict(dict)
    for row in query_rows(messy_dir, LABELLED_QUERY):
        key = tuple(row[name] for name in VISIT_KEY)
        for question in YES_NO_QUESTIONS:
            if None not in (*key, row["observer_id"]) and row[question] in (0, 1):
                votes_by_item[(*key, question)][row["observer_id"]] = row[question]
    votes_by_item = {
        item: votes for item, votes in votes_by_item.items() if len(votes) > 1
    }

    weights = defaultdict(lambda: 1.0)
    for _ in range(10):
        beliefs = {
            item: sum(weights[voter] * vote for voter, vote in votes.items())
            / sum(weights[voter] for voter in votes)
            for item, votes in votes_by_item.items()
        }
        agreements = defaultdict(list)
        for item, votes in votes_by_item.items():
            for voter, vote in votes.items():
                agreements[voter].append(beliefs[item] if vote else 1 - beliefs[item])
        weights = {
            voter: (1 + sum(scores)) / (2 + len(scores))
            for voter, scores in agreements.items()
        }

    expected = [
        dict(zip([*VISIT_KEY, "question"], item))
        | {
            "voters": len(votes),
            "yes_votes": sum(votes.values()),
            "belief": beliefs[item],
        }
        for item, votes in votes_by_item.items()
    ]
    assert_same_rows(compute_consensus_answers(spark, messy_dir), expected)

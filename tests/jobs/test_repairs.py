"""Tests for replaying quarantined rows and retrying failed batches. All invalid documents are synthetic."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from bestiary.model import CREATURE_MOVE, STORAGE_TABLES
from bestiary.plans.storage.replay import replay_quarantine
from bestiary.plans.storage.strict import retry_failed_batches, strict_load_batches
from bestiary.plans.storage.tables import Storage
from tests.support import plain
from tests.support.failures import fail_after_commits
from tests.support.odd_catalogue import START_TIME, dumps
from tests.support.results import assert_same_rows
from tests.support.runs import for_job
from tests.support.tables import (
    append_rows,
    read_rows,
    list_visible_files,
    write_tables,
)


def read_changes_and_repairs(data_dir: str) -> tuple[dict, list]:
    changes = {
        row.change_id: row
        for row in read_rows(data_dir, "staged_docs")
        if row.change_type == "INSERT"
    }
    repairs = {
        row.repair_id: row
        for row in read_rows(data_dir, "repaired_docs")
        if row.change_id in changes
    }
    return changes, [repairs[repair_id] for repair_id in sorted(repairs)]


def expected_replayed_rows(data_dir: str) -> Iterator[tuple]:
    changes, repairs = read_changes_and_repairs(data_dir)
    repairs_by_change = defaultdict(list)
    for repair in repairs:
        rows = plain.offered_rows(changes[repair.change_id].entity, repair.data)
        repairs_by_change[repair.change_id].append((repair.repair_id, rows))
    for change_id, change in changes.items():
        replay_keys = {
            key
            for key, values in plain.offered_rows(change.entity, change.data).items()
            if not values
        }
        if plain.loads(change.data) is None:
            replay_keys = replay_keys.union(
                *(rows for _, rows in repairs_by_change[change_id])
            )
        for key in replay_keys:
            loaded = (
                ("loaded", repair_id, *rows[key])
                for repair_id, rows in repairs_by_change[change_id]
                if rows.get(key)
            )
            unresolved = (
                "still_invalid" if repairs_by_change[change_id] else "unrepaired",
                *[None] * 5,
            )
            yield key[0], change_id, key[1], *next(loaded, unresolved)


def expected_retried_batches(data_dir: str) -> list[tuple]:
    changes, repairs = read_changes_and_repairs(data_dir)
    batches = defaultdict(dict)

    def upsert_change(change, data: str | None) -> list[tuple]:
        timestamp = change.amnd_date
        rows = plain.offered_rows(change.entity, data)
        window_start = timestamp.replace(
            minute=timestamp.minute // 5 * 5, second=0, microsecond=0
        )
        affected_batches = [
            (table.name, window_start)
            for table in STORAGE_TABLES
            if table.entity == change.entity
        ]
        for batch in affected_batches:
            batches[batch][change.change_id] = [
                values for (name, _), values in rows.items() if name == batch[0]
            ]
        return affected_batches

    def get_batch_rows(batch: tuple) -> list:
        return [values for rows in batches[batch].values() for values in rows]

    for change in changes.values():
        upsert_change(change, change.data)
    report = {
        batch: (0, None, get_batch_rows(batch).count(None), 0)
        for batch in batches
        if None in get_batch_rows(batch)
    }
    for repair in (
        repair for repair in repairs if plain.loads(repair.data) is not None
    ):
        for batch in upsert_change(changes[repair.change_id], repair.data):
            if batch in report and report[batch][2]:
                rows = get_batch_rows(batch)
                outcome = (
                    (None, rows.count(None), 0)
                    if None in rows
                    else (repair.repair_id, 0, len(rows))
                )
                report[batch] = (report[batch][0] + 1, *outcome)
    return [(*batch, *outcome) for batch, outcome in report.items()]


def move(*creature_ids: object) -> str:
    return dumps(
        {
            "id": 1,
            "name": "gust",
            "learned_by_creature": [
                {"id": creature_id} for creature_id in creature_ids
            ],
        }
    )


def change(change_id: int, data: str, hour: int = 1) -> tuple:
    return change_id, "move", "INSERT", data, None, None, START_TIME.replace(hour=hour)


def read_learners_by_key(output) -> dict[int, int]:
    rows = (
        Storage(output)
        .table(CREATURE_MOVE)
        .read()
        .select("id", "creature_id")
        .collect()
    )
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@for_job(replay_quarantine)
def test_replay_matches_python_reference(run):
    assert_same_rows(run.rows, expected_replayed_rows(run.data_dir))


@for_job(retry_failed_batches)
def test_retries_match_python_reference(run):
    assert_same_rows(run.rows, expected_retried_batches(run.data_dir))


def test_incremental_replay_loads_each_row_once_after_failure(spark, tmp_path, output):
    changes = [change(1, move(5, "x", None)), change(2, "cut off")]
    data_dir = write_tables(
        tmp_path,
        staged_docs=changes,
        repaired_docs=[(1, 1, START_TIME, move(50, 6, None))],
    )
    job = partial(replay_quarantine, spark, data_dir, output.path)
    assert_same_rows(
        job(table="creature_move").select("position", "status"),
        [(1, "loaded"), (2, "still_invalid")],
    )
    before = read_learners_by_key(output)

    append_rows(
        data_dir,
        "repaired_docs",
        [(2, 1, START_TIME, move(50, 60, 7, 70)), (3, 2, START_TIME, move(8))],
    )
    fail_after_commits(2, output, job)
    assert_same_rows(job(), expected_replayed_rows(data_dir))
    after = read_learners_by_key(output)
    assert sorted(after.values()) == [5, 6, 7, 8] and before.items() <= after.items()


def test_retry_appends_only_repaired_batch_and_preserves_existing_keys(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        staged_docs=[
            change(1, move(5)),
            change(2, move(6), 2),
            change(3, move("x"), 2),
        ],
    )
    strict_load_batches(spark, data_dir, output.path)
    before = read_learners_by_key(output)
    assert list(before.values()) == [5]

    append_rows(data_dir, "staged_docs", [change(4, move(8), 2)])
    append_rows(
        data_dir,
        "repaired_docs",
        [
            (1, 1, START_TIME, move(50)),
            (2, 3, START_TIME, move(7)),
            (3, 3, START_TIME, move(70)),
        ],
    )
    job = partial(retry_failed_batches, spark, data_dir, output.path)
    fail_after_commits(2, output, job)
    assert_same_rows(job(), expected_retried_batches(data_dir))
    after = read_learners_by_key(output)
    files = list_visible_files(output.path)
    assert sorted(after.values()) == [5, 6, 7, 8] and before.items() <= after.items()
    job()
    assert list_visible_files(output.path) == files

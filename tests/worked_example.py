"""Input tables for a small synthetic survey wave and each query's expected output, all calculated by hand."""

from datetime import date, datetime
from hashlib import sha256

MAR_1, MAR_2, MAR_10, MAR_11, MAR_12 = (
    date(2024, 3, day) for day in (1, 2, 10, 11, 12)
)
MAY_1, MAY_8 = date(2023, 5, 1), date(2023, 5, 8)
CUTOFF = datetime(2023, 12, 12)


def march_datetime(day, hour, minute=0):
    return datetime(2024, 3, day, hour, minute)


def build_html_table(*data_rows):
    headers = "sample_source completion_date completed disqualified over_quota in_progress part_one_only".split()
    rows = [("th", headers), *(("td", data_row) for data_row in data_rows)]
    rendered_rows = (
        "".join(f'<{tag} style="border:solid;">{cell}</{tag}>' for cell in row)
        for tag, row in rows
    )
    style = "border:solid; border-collapse: collapse; width: 65%; text-align: center;"
    return f'<table style="{style}"><tr>{"</tr><tr>".join(rendered_rows)}</tr></table>'


LAST_LOAD = march_datetime(4, 6, 27)
RUN_TIME = march_datetime(12, 6, 27)

INPUT_TABLES = {
    "responses": [
        (
            1,
            MAR_12,
            "online",
            1,
            "u",
            "3/11/2024 9:05",
            None,
            "a",
            3,
            None,
            "age:1, vip,vip",
        ),
        (2, MAR_12, "online", 2, "u", "3/13/2024 0:00", "x", "b", 4, 1, "age:1"),
        (3, MAR_12, "online", 3, "u", "", "c", "c", 1, None, None),
        (4, MAR_12, "online", 4, "u", "2/30/2024 1:00", "a", "d", 9, None, " , "),
        (5, MAR_12, "online", 4, "u", None, "x", None, 2, None, "vip"),
        (6, MAR_11, "offline", 1, "u", "3/10/2024 8:00", None, "d", 3, None, "age:2"),
        (7, MAR_11, "offline", 2, "u", None, "y", None, 4, 2, None),
        (8, MAR_11, "offline", 3, "u", None, None, None, 3, None, None),
        (11, MAR_10, "online", 1, "u", "3/9/2024 7:00", None, "a", 4, 1, None),
        (12, MAR_10, "online", 3, "u", "", "c", "c", 1, None, None),
        (13, MAR_10, "online", 9, "u", None, None, "z", 3, None, None),
    ],
    "sample_frame": [
        (1, "online", "a", "Web", 1, 0),
        (2, "online", "b", "Web", None, 1),
        (3, "online", "c", "Panel", 3, 0),
        (4, "offline", "d", "Street", 4, 0),
        (5, "offline", "d", "Mall", 5, 0),
        (6, "offline", None, "Street", 0, 0),
    ],
    "invited": [("a",), ("x",), ("x",), (None,), ("n",), ("s",)],
    "status_state": [
        ("a", 1, "Web", 4, 1, march_datetime(1, 10), MAR_1, LAST_LOAD, "Wave 8"),
        ("x", None, "Web", 4, 1, march_datetime(2, 10), MAR_2, LAST_LOAD, "Wave 8"),
        ("b", 1, "Web", 3, None, march_datetime(1, 11), MAR_1, LAST_LOAD, "Wave 8"),
        ("s", None, None, 4, 2, None, None, LAST_LOAD, "Wave 8"),
        ("a", 1, "Panel", 3, None, None, MAY_1, LAST_LOAD, "Wave 7"),
        ("o", None, "Panel", 3, None, datetime(2025, 5, 8), MAY_8, LAST_LOAD, "Wave 7"),
        ("p", None, "Panel", 5, None, None, None, LAST_LOAD, "Wave 7"),
    ],
    "survey_info": [
        ("a", "Online", "ACTIVE", None, CUTOFF.replace(second=1)),
        ("b", "Offline", "COMPLETED", MAR_1, LAST_LOAD),
        ("b", "Offline", "DISQUALIFIED", MAR_2, CUTOFF),
        ("k", "Phone", "OVERQUOTA", MAR_1, LAST_LOAD),
        ("A ", "Online", "completed ", MAR_2, LAST_LOAD),
        (None, "Online", "COMPLETED", MAR_1, LAST_LOAD),
        ("x", "Online", "COMPLETED", MAR_2, LAST_LOAD),
    ],
    "segments": [
        ("a", "DAM"),
        ("a", "DAM"),
        ("b", "ES"),
        ("k", "ES"),
        (None, "DAM"),
        ("x", "DAM"),
    ],
    "run_events": [
        (1, "r1", 1, 2, "start", march_datetime(1, 6)),
        (2, "r1", 1, 1, "done", march_datetime(1, 6, 10)),
        (2, "r1", 1, 1, "done", march_datetime(1, 6, 10)),
        (4, "r2", 2, 2, None, march_datetime(1, 6, 5)),
        (3, "r2", 2, 3, "slow", march_datetime(1, 7, 5)),
        (5, "r3", 1, 2, None, march_datetime(2, 6)),
        (6, "r4", 1, 2, None, march_datetime(2, 23, 50)),
        (7, "r4", 1, 3, None, march_datetime(3, 0, 10)),
        (8, None, 1, 1, None, march_datetime(3, 0, 11)),
    ],
    "prerequisites": [
        (2, "wait", 1, [1]),
        (3, "wait", 2, [3, -1]),
        (4, "odd", None, [5, 5]),
        (4, "self", 4, None),
    ],
    "holidays": [
        (date(2024, 3, 8), "one"),
        (date(2024, 3, 8), "two"),
        (date(2024, 3, 9), "three"),
        (MAY_1, "four"),
    ],
    "backchecks": [
        (1, "online", 1, None, "confirmed"),
        (2, "offline", 1, None, "confirmed"),
        (3, "offline", 1, None, "falsified"),
        (4, "offline", 3, None, "confirmed"),
        (5, "online", 9, None, "Falsified "),
    ],
    "landing_files": [
        ("1", "north", "online_20240311.xlsx", march_datetime(12, 7), b"old"),
        ("2", "north", "online_20240312.xlsx", march_datetime(12, 6), b""),
        ("3", "north", "offline_20240312.xlsx", march_datetime(12, 6), b"x"),
    ],
    "sample_workbooks": [("south", b"")],
}

UPDATED_ROWS = [
    ("a", 1, "Web", 3, None, march_datetime(11, 9, 5), MAR_11, RUN_TIME, "Wave 8")
]
INSERTED_ROWS = [
    ("d", 4, "Street", 3, None, march_datetime(10, 8), MAR_10, RUN_TIME, "Wave 8"),
    ("y", None, "Street", 4, None, None, None, RUN_TIME, "Wave 8"),
]
LOADED_ROWS = [*UPDATED_ROWS, *INSERTED_ROWS, *INPUT_TABLES["status_state"][1:]]
RUNS = [
    ("r1", 1, march_datetime(1, 6), 1, "done", march_datetime(1, 6, 10), 2),
    ("r2", 2, march_datetime(1, 6, 5), 3, "slow", march_datetime(1, 7, 5), 2),
    ("r3", 1, march_datetime(2, 6), 2, None, march_datetime(2, 6), 1),
    ("r4", 1, march_datetime(2, 23, 50), 3, None, march_datetime(3, 0, 10), 2),
]
ZERO_COUNTS = (0, 0, 0, 0, 0)

EXPECTED_RESULTS = {
    "repair_exports": [
        (
            1,
            1,
            "online",
            MAR_12,
            1,
            "u",
            "3/11/2024 9:05",
            "a",
            "a",
            3,
            None,
            "Web",
            1,
            0,
            "age:1, vip,vip",
        ),
        (
            2,
            2,
            "online",
            MAR_12,
            2,
            "u",
            "3/13/2024 0:00",
            "x",
            "b",
            4,
            1,
            "Web",
            None,
            1,
            "age:1",
        ),
        (3, 3, "online", MAR_12, 3, "u", "", "c", "c", 1, None, "Panel", 3, 0, None),
        (
            6,
            4,
            "offline",
            MAR_11,
            1,
            "u",
            "3/10/2024 8:00",
            "d",
            "d",
            3,
            None,
            "Street",
            4,
            0,
            "age:2",
        ),
        (
            6,
            5,
            "offline",
            MAR_11,
            1,
            "u",
            "3/10/2024 8:00",
            "d",
            "d",
            3,
            None,
            "Mall",
            5,
            0,
            "age:2",
        ),
        (7, 6, "offline", MAR_11, 2, "u", None, "y", None, 4, 2, "Street", 0, 0, None),
        (
            8,
            6,
            "offline",
            MAR_11,
            3,
            "u",
            None,
            None,
            None,
            3,
            None,
            "Street",
            0,
            0,
            None,
        ),
    ],
    "prepare_batch": [
        (1, 1, "online", "a", 1, "Web", 3, None, march_datetime(11, 9, 5)),
        (2, 2, "online", "x", 0, "Web", 4, 1, march_datetime(13, 0)),
        (6, 4, "offline", "d", 4, "Street", 3, None, march_datetime(10, 8)),
        (6, 5, "offline", "d", 5, "Mall", 3, None, march_datetime(10, 8)),
        (7, 6, "offline", "y", 0, "Street", 4, 2, None),
    ],
    "detect_changes": [
        (1, 1, "a", 1, 4, 1, "update", "update"),
        (2, 2, "x", 1, 4, 1, "skip", "skip"),
        (6, 4, "d", 0, None, None, "insert", "insert"),
        (6, 5, "d", 0, 3, None, "update", "skip"),
        (7, 6, "y", 0, None, None, "insert", "insert"),
    ],
    "load_status": LOADED_ROWS,
    "catch_up_missed_loads": LOADED_ROWS,
    "stream_status_upsert": LOADED_ROWS,
    "insert_new_respondents": INSERTED_ROWS,
    "update_changed_respondents": UPDATED_ROWS,
    "load_status_changes_only": [
        (*UPDATED_ROWS[0], "update", 4),
        *((*row, "insert", None) for row in INSERTED_ROWS),
    ],
    "load_summary": [
        ("Web", 0, 1, 2, 1, 0),
        ("Street", 2, 0, 0, 1, 0),
        (None, 0, 0, 1, 0, 0),
    ],
    "fieldwork_daily_run": [
        (False, "Web", 2, 0, 0, 0, 1),
        (False, "Street", 1, 0, 0, 1, 0),
        (False, None, *ZERO_COUNTS),
        (True, "Total", 3, 0, 0, 1, 1),
    ],
    "report_restatement": [
        ("Web", MAR_1, "part_one_only", 1, 0, -1),
        ("Web", MAR_11, "completed", 0, 1, 1),
        ("Street", MAR_10, "completed", 0, 1, 1),
        ("Street", None, "in_progress", 0, 1, 1),
    ],
    "daily_totals_history": [
        *((day, "Web", 1, 0, 0, 0, 2) for day in (MAR_10, MAR_11)),
        (MAR_12, "Web", 2, 0, 0, 0, 1),
        *((day, "Street", 1, 0, 0, 1, 0) for day in (MAR_11, MAR_12)),
        *((day, None, *ZERO_COUNTS) for day in (MAR_10, MAR_11, MAR_12)),
    ],
    "status_report_totals": [
        (False, "Web", 1, 0, 0, 0, 2),
        (False, None, *ZERO_COUNTS),
        (True, "Total", 1, 0, 0, 0, 2),
    ],
    "status_report_breakdown": [
        (None, None, *ZERO_COUNTS, 1),
        ("Web", MAR_2, 0, 0, 0, 0, 1, 2),
        ("Web", MAR_1, 1, 0, 0, 0, 1, 3),
    ],
    "status_totals_all_waves": [
        ("wave_source", "Wave 8", "Web", 3, 3, 1, 0, 0, 0, 2),
        ("wave_source", "Wave 8", None, 1, 1, *ZERO_COUNTS),
        ("wave_source", "Wave 7", "Panel", 3, 3, 2, 0, 0, 0, 0),
        ("wave", "Wave 8", None, 4, 4, 1, 0, 0, 0, 2),
        ("wave", "Wave 7", None, 3, 3, 2, 0, 0, 0, 0),
        ("source", None, "Web", 3, 3, 1, 0, 0, 0, 2),
        ("source", None, None, 1, 1, *ZERO_COUNTS),
        ("source", None, "Panel", 3, 3, 2, 0, 0, 0, 0),
        ("total", None, None, 7, 6, 3, 0, 0, 0, 2),
    ],
    "segment_report_totals": [
        (False, "Online DAM", 1, 0, 0, 2),
        (False, "Offline - F2F", 1, 0, 0, 0),
        (False, None, 0, 0, 1, 0),
        (True, "Total", 2, 0, 1, 2),
    ],
    "segment_report_case_blind": [
        (False, "Online DAM", 3, 0, 0, 2),
        (False, "Offline - F2F", 1, 0, 0, 0),
        (False, None, 0, 0, 1, 0),
        (True, "Total", 4, 0, 1, 2),
    ],
    "segment_report_breakdown": [
        (None, MAR_1, 0, 0, 1, 0, 1),
        ("Offline - F2F", MAR_1, 1, 0, 0, 0, 2),
        ("Online DAM", MAR_2, 1, 0, 0, 0, 3),
        ("Online DAM", None, 0, 0, 0, 2, 4),
    ],
    "system_reconciliation": [
        ("a", 4, "ACTIVE", "agree"),
        ("b", 3, "COMPLETED", "agree"),
        ("x", 4, "COMPLETED", "differ"),
        ("s", 4, None, "status_table_only"),
        ("k", None, "OVERQUOTA", "in_house_only"),
        ("A ", None, "completed ", "in_house_only"),
    ],
    "screening_funnel": [
        (MAR_12, "online", 5, 1, 2, 0, 1, 2, 2, 2),
        (MAR_11, "offline", 3, 1, 0, 1, 0, 2, 3, 2),
        (MAR_10, "online", 3, 2, 1, 0, 1, 1, 1, 1),
    ],
    "rejected_responses": [
        (3, MAR_12, "online", 3, "c", 1, "c", "not_invited"),
        (4, MAR_12, "online", 4, "d", 9, "a", "wrong_channel"),
        (5, MAR_12, "online", 4, None, 2, "x", "not_in_sample"),
        (8, MAR_11, "offline", 3, None, 3, None, "no_id"),
        (12, MAR_10, "online", 3, "c", 1, "c", "not_invited"),
        (13, MAR_10, "online", 9, "z", 3, "z", "not_in_sample"),
    ],
    "duplicate_respondents": [("d", 2, 1, 1, 1, 3, 3, False)],
    "export_quality_profile": [
        (MAR_12, "online", 5, 1, 1, 2, 2, 1, 1, 1, 1),
        (MAR_11, "offline", 3, 2, 2, 0, 2, 0, 0, 0, 0),
        (MAR_10, "online", 3, 0, 2, 0, 2, 0, 0, 0, 0),
    ],
    "export_freshness": [
        (MAR_10, "online", MAR_10, 0, 3, "fresh"),
        (MAR_11, "online", MAR_10, 1, 3, "stale"),
        (MAR_12, "online", MAR_12, 0, 5, "fresh"),
        (MAR_10, "offline", None, None, 0, "missing"),
        (MAR_11, "offline", MAR_11, 0, 3, "fresh"),
        (MAR_12, "offline", MAR_11, 1, 3, "stale"),
    ],
    "sample_frame_conflicts": [("d", 2, 1, 2, 2, 2, True)],
    "status_table_audit": [
        ("Wave 8", "a", "shared_panel_number"),
        ("Wave 8", "b", "shared_panel_number"),
        ("Wave 8", "s", "bad_end_part"),
        ("Wave 7", "a", "date_mismatch"),
        ("Wave 7", "a", "undated_complete"),
        ("Wave 7", "o", "date_mismatch"),
        ("Wave 7", "o", "future_completion"),
        ("Wave 7", "p", "unknown_status"),
    ],
    "impact_of_test_entries": [("Web", 3, 1, 1, 1, 0), (None, 1, 0, 0, 0, 0)],
    "snapshot_diff": [
        ("online", 1, MAR_12, MAR_10, "changed", 4, 3),
        ("online", 2, MAR_12, MAR_10, "added", None, 4),
        ("online", 4, MAR_12, MAR_10, "added", None, 2),
        ("online", 9, MAR_12, MAR_10, "removed", 3, None),
    ],
    "interview_status_history": [
        ("online", 1, 1, 4, 1, MAR_10, MAR_12, MAR_10),
        ("online", 1, 2, 3, None, MAR_12, None, MAR_12),
        ("online", 2, 1, 4, 1, MAR_12, None, MAR_12),
        ("online", 3, 1, 1, None, MAR_10, None, MAR_12),
        ("online", 4, 1, 2, None, MAR_12, None, MAR_12),
        ("online", 9, 1, 3, None, MAR_10, None, MAR_10),
        ("offline", 1, 1, 3, None, MAR_11, None, MAR_11),
        ("offline", 2, 1, 4, None, MAR_11, None, MAR_11),
        ("offline", 3, 1, 3, None, MAR_11, None, MAR_11),
    ],
    "status_transitions": [
        ("online", "part_one_only", "completed", 1, 1.0),
        ("online", "disqualified", "disqualified", 1, 1.0),
    ],
    "late_arrivals": [("online", -1, 1, 0), ("online", None, 1, 0)],
    "publish_dated_snapshots": [
        (*row[:6], {1: "a", 6: "d"}.get(row[0], row[6]), *row[7:])
        for row in INPUT_TABLES["responses"]
    ],
    "fieldwork_progress": [
        ("Wave 8", "Web", MAR_1, 1, 1, 1, 1.0),
        ("Wave 7", "Panel", MAY_1, 1, 1, 1, 0.5),
        ("Wave 7", "Panel", MAY_8, 1, 2, 1, 1.0),
    ],
    "response_rates": [
        ("online", "Web", 2, 1, 1, 0, 1.0, 0.0),
        ("online", "Panel", 1, 0, 0, 0, None, None),
        ("offline", "Street", 1, 1, 0, 0, 0.0, None),
    ],
    "reminder_list": [
        ("a", "part_one_only", MAR_1, 6),
        ("x", "part_one_only", MAR_2, 6),
        ("n", "not_started", None, None),
        ("s", "in_progress", None, None),
    ],
    "quota_marker_counts": [
        ("online", "age:1", 2, 1, 0, 0, 1),
        ("online", "vip", 2, 1, 0, 1, 0),
        ("offline", "age:2", 1, 1, 0, 0, 0),
    ],
    "wave_retention": [
        (7, 7, 3, 3, 2, 1.0),
        (7, 8, 3, 1, 0, 1 / 3),
        (8, 8, 3, 3, 1, 1.0),
    ],
    "backcheck_sample": [("b", "Web", 1, 1)],
    "falsification_rates": [
        ("online", "Web", 1, 1, 0, 0.0, 0.0, 3.8416 / 4.8416),
        ("online", None, 1, 0, 0, None, None, None),
        (
            "offline",
            "Street",
            2,
            2,
            1,
            0.5,
            *(0.5 + sign * 1.96 * 1.4604**0.5 / 5.8416 for sign in (-1, 1)),
        ),
    ],
    "holiday_flag": [
        ("Wave 8", "a", MAR_1, False, False),
        ("Wave 8", "x", MAR_2, False, True),
        ("Wave 8", "b", MAR_1, False, False),
        ("Wave 8", "s", None, None, None),
        ("Wave 7", "a", MAY_1, True, True),
        ("Wave 7", "o", MAY_8, False, False),
        ("Wave 7", "p", None, None, None),
    ],
    "stream_snapshot_ingest": [
        (1, MAR_12, "online", 1, "a", 3, None, march_datetime(11, 9, 5)),
        (2, MAR_12, "online", 2, "x", 4, 1, march_datetime(13, 0)),
        (3, MAR_12, "online", 3, "c", 1, None, None),
        (4, MAR_12, "online", 4, "a", 9, None, None),
        (5, MAR_12, "online", 4, "x", 2, None, None),
        (6, MAR_11, "offline", 1, "d", 3, None, march_datetime(10, 8)),
        (7, MAR_11, "offline", 2, "y", 4, 2, None),
        (8, MAR_11, "offline", 3, None, 3, None, None),
        (11, MAR_10, "online", 1, "a", 4, 1, march_datetime(9, 7)),
        (12, MAR_10, "online", 3, "c", 1, None, None),
        (13, MAR_10, "online", 9, "z", 3, None, None),
    ],
    "stream_first_completions": [
        ("a", MAR_12, "online", 1, 1),
        ("d", MAR_11, "offline", 6, 1),
    ],
    "stream_interview_counts": [
        ("online", 5, 2, 1, 1, 0, 1),
        ("offline", 3, 2, 0, 0, 1, 0),
    ],
    "run_log_fold": RUNS,
    "stream_run_log": [run[:-1] for run in RUNS],
    "recent_runs": [(position, *run[:5]) for position, run in zip((4, 3, 2, 1), RUNS)],
    "stream_overdue_runs": [
        ("r2", 2, march_datetime(1, 6, 5), march_datetime(1, 7, 5)),
        ("r3", 1, march_datetime(2, 6), None),
    ],
    "latest_task_status": [
        (1, MAR_1, "r1", march_datetime(1, 6), 1, 1),
        (2, MAR_1, "r2", march_datetime(1, 6, 5), 3, 1),
        (1, MAR_2, "r4", march_datetime(2, 23, 50), 3, 2),
    ],
    "task_run_statistics": [(1, 3, 2, 1, 2, 900, 1200), (2, 1, 1, 0, 1, 3600, 3600)],
    "invalid_rule_codes": [
        (4, "odd", "missing_task", None),
        (4, "odd", "invalid_code", 5),
        (4, "self", "missing_list", None),
    ],
    "prerequisite_status": [
        (2, "wait", MAR_1, 1, 1, True),
        (2, "wait", MAR_2, 1, 3, False),
        (3, "wait", MAR_1, 2, 3, True),
        (3, "wait", MAR_2, 2, -1, True),
        *(
            (4, rule, day, task, -1, False)
            for rule, task in (("odd", None), ("self", 4))
            for day in (MAR_1, MAR_2)
        ),
    ],
    "prerequisite_gate": [
        (2, MAR_1, 1, 0, 1, True),
        (2, MAR_2, 1, 0, 0, False),
        *((1, day, 0, 0, 0, True) for day in (MAR_1, MAR_2)),
        *((3, day, 1, 0, 1, True) for day in (MAR_1, MAR_2)),
        *((4, day, 2, 2, 0, False) for day in (MAR_1, MAR_2)),
    ],
    "status_html_tables": [
        (
            "Wave 8",
            "Web",
            build_html_table(
                ("Web", MAR_2, 0, 0, 0, 0, 1), ("Web", MAR_1, 1, 0, 0, 0, 1)
            ),
            2,
        ),
        ("Wave 8", None, build_html_table(("", "", *ZERO_COUNTS)), 1),
        (
            "Wave 7",
            "Panel",
            build_html_table(
                ("Panel", MAY_8, 1, 0, 0, 0, 0),
                ("Panel", MAY_1, 1, 0, 0, 0, 0),
                ("Panel", "", *ZERO_COUNTS),
            ),
            3,
        ),
    ],
    "mistyped_id_matches": [
        ("online", typed_id, candidate_id, 1, 1)
        for typed_id in "dz"
        for candidate_id in "abc"
    ],
    "respondent_identity_clusters": [
        *((member_id, "a", 4) for member_id in "abdx"),
        *((member_id, member_id, 1) for member_id in "copsyz"),
    ],
    "gate_outages": [(2, MAR_2, MAR_2, 1, True), (4, MAR_1, MAR_2, 2, True)],
    "gate_violations": [("r2", "wait", 2, march_datetime(1, 6, 5), 1, 2)],
    "task_dependency_closure": [
        (2, 1, 1, False),
        (3, 2, 1, False),
        (3, 1, 2, False),
        (4, 4, 1, True),
    ],
    "missing_deliveries": [
        ("north", "online", MAR_12, MAR_11),
        ("north", "offline", MAR_11, None),
        *(
            ("south", feed, day, None)
            for feed in ("online", "offline")
            for day in (MAR_11, MAR_12)
        ),
    ],
    "archive_consumed_files": [
        (
            "north",
            f"{stem}.xlsx",
            f"{stem}_2024-03-12 06-27-00.xlsx",
            RUN_TIME,
            len(data),
            sha256(data).hexdigest(),
        )
        for stem, data in (("online_20240311", b"old"), ("offline_20240312", b"x"))
    ],
}
EXPECTED_RESULTS["stream_segment_breakdown"] = [
    row[:-1] for row in EXPECTED_RESULTS["segment_report_breakdown"]
]

"""Small synthetic input tables covering the edge cases that the declared schemas allow.

Values are drawn from small pools, so duplicates, ties and null keys are common.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.books import make_zip, make_export_workbook, make_sample_workbook

IDS = [
    None,
    "",
    "open",
    "Open",
    "open ",
    " open",
    "opens",
    "pen",
    "a",
    "b",
    *(f"p{n:02d}" for n in range(30)),
]
SOURCES = [
    None,
    "",
    "Panel",
    "panel",
    "Panel ",
    "Total",
    'Q&A <"it\'s">',
    "社区",
    "\U0001f600",
    "Ａ",
    "a/b",
]
STATUSES = [None, 0, 1, 2, 3, 3, 3, 4, 4, 4, 4, 9]
CODES = [None, None, 0, 1, 1, 1, 1, 2]
PANEL_NUMBERS = [None, None, 0, 0, -1, 2**60, *range(1, 60)]
WAVES = ["Wave 8", "Wave 7", "Wave 2", "Wave 10", "wave 8", "Wave 08", "Wave 8\n"]
DATE_TEXTS = [
    None,
    "",
    " ",
    "03/01/2024 06:05",
    "3/2/2024 6:5",
    "3/10/2024 2:30",
    "12/31/2031 23:59",
    "2/29/2024 0:00",
    "2/30/2024 10:00",
    "3/1/2024 24:00",
    "3/1/2024 6:05\n",
    "3/1/2024 6:05:09",
]
MARKERS = [
    None,
    "",
    " , ,",
    "age:15-24,gender:f,region:east",
    "age:65+ , gender:m,region:île-sud,age:15-24",
    "qualified,qualified, qualified,Age:65+,gender:",
    "xage:1,\tgender:f,region: east",
]
DAYS = [date(2024, 3, day) for day in (5, 6, 8, 9, 12)]
CUTOFF = datetime(2023, 12, 12)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        """Draw from a small pool of timestamps, including some near midnight and in New York's DST gap."""
        day = pick([datetime(2024, 3, day) for day in (6, 7, 9, 10, 11)])
        return day + timedelta(
            minutes=pick([0, 1, 100, 150, 180, 181, 1439]),
            microseconds=pick([0, 0, 0, 500]),
        )

    exports = [(day, "online") for day in DAYS] + [
        (day, "offline") for day in DAYS[1::2]
    ]
    exports += [(DAYS[2], "Online"), (DAYS[0], "phone/web"), (DAYS[3], "")]
    responses = [
        {
            "row_no": row_no,
            **dict(zip(["snapshot_date", "channel"], pick(exports))),
            "record": pick([None, -5, *range(25)]),
            "uuid": pick([None, "", "u"]),
            "date_text": pick(DATE_TEXTS),
            "id_temp": pick([None, None, pick(IDS)]),
            "id": pick(["open", pick(IDS), pick(IDS)]),
            "status": pick(STATUSES),
            "end_part_code": pick(CODES),
            "markers": pick(MARKERS),
        }
        for row_no in rng.sample(range(-40_000, 90_000), 500)
    ]
    sample_frame = [
        {
            "frame_row_no": row_no,
            "channel": pick(exports)[1],
            "id": pick(["open", *IDS]),
            "sample_source": pick(SOURCES),
            "pp_resp_id": pick(PANEL_NUMBERS),
            "is_test": pick([None, 0, 0, 1, 2]),
        }
        for row_no in rng.sample(range(1000), 130)
    ]
    status_state = [
        {
            "respondent_id": respondent,
            "pp_resp_id": pick([None, None, pick(PANEL_NUMBERS)]),
            "sample_source": pick(SOURCES),
            "status": pick(STATUSES),
            "end_part_code": pick(CODES),
            "completion_ts": pick([None, random_timestamp()]),
            "completion_date": pick(
                [None, date(2024, 3, 14) - timedelta(days=rng.randrange(45))]
            ),
            "updated_at": random_timestamp(),
            "wave": wave,
        }
        for wave in WAVES
        for respondent in rng.sample(IDS[1:], 24)
    ]
    survey_info = [
        {
            "id": pick([*IDS[:12], "É", "é"]),
            "survey_type": pick([None, "Online", "Offline", "ONLINE ", " Offline"]),
            "survey_status": pick(
                [
                    None,
                    "COMPLETED",
                    "DISQUALIFIED",
                    "OVERQUOTA",
                    "ACTIVE",
                    "active ",
                    "x",
                ]
            ),
            "completion_date": pick([None, *DAYS[:2]]),
            "last_update_ts": pick(
                [
                    None,
                    CUTOFF,
                    CUTOFF + timedelta(microseconds=1),
                    random_timestamp(),
                    random_timestamp(),
                ]
            ),
        }
        for _ in range(200)
    ]
    segments = [
        {
            "id": pick([*IDS[:12], "É"]),
            "segment_name": pick([None, "DAM", "ES", "External", "es ", " DAM", "x"]),
        }
        for _ in range(40)
    ]
    calls = [
        {
            "seq": seq,
            "log_id": pick([None, "", "R", *(f"r{n}" for n in range(110))]),
            "task_id": pick([None, 1, 1, 1, 2, 3, 4, 5, 6]),
            "status": pick([None, -1, 1, 1, 2, 2, 3, 7]),
            "message": pick([None, "", 'it\'s\n"done"']),
            "event_ts": random_timestamp(),
        }
        for seq in rng.sample(range(1000), 260)
    ]
    status_lists = [
        None,
        [],
        [1],
        [1, 3],
        [-1, 1, 3],
        [2, 2],
        [1, None, None],
        [5, 5, 1],
        [-1, 1, 2, 3],
    ]
    prerequisites = [
        {
            "gated_task_id": task,
            "rule_name": name,
            "task_id": pick([None, *range(1, 9)]),
            "allowed_status": pick(status_lists),
        }
        for task in (1, 2, 3, 4, 7, 9)
        for name in ["", "first", "First"][: rng.randint(1, 3)]
    ]
    holidays = [
        date(2024, 2, 12),
        date(2024, 2, 12),
        date(2024, 3, 9),
        date(2024, 3, 12),
        date(2024, 3, 13),
    ]
    return {
        "responses": responses,
        "sample_frame": sample_frame,
        "invited": [{"respondent_id": pick(["open", *IDS])} for _ in range(70)],
        "status_state": status_state,
        "survey_info": survey_info + survey_info[:30],
        "segments": segments + segments[:10],
        "run_events": calls + calls[:40],
        "prerequisites": prerequisites,
        "holidays": [{"holiday_date": day} for day in holidays],
        **_generate_file_tables(rng),
        "backchecks": [
            {
                "check_no": check_no,
                "channel": pick(exports)[1],
                "record": pick([None, *range(30)]),
                "outcome": pick(
                    [
                        None,
                        "confirmed",
                        "confirmed",
                        "falsified",
                        "Falsified ",
                        "refused",
                    ]
                ),
            }
            for check_no in range(120)
        ],
    }


def _generate_file_tables(rng: Random) -> dict[str, list[dict]]:
    pick = rng.choice
    sites = ["north", "North", "_south [2]", "50% süd", "eu/east+west", "lonely"]
    file_names = [
        f"{feed}_2024030{day}.xlsx"
        for feed in ("online", "offline")
        for day in (7, 8, 9)
    ]
    file_names += [
        "online_",
        "offline_a.b.c",
        "online_20240230.xlsx",
        "Online_20240306.xlsx",
        "notes.txt",
    ]
    mtimes = [datetime(2024, 3, 9, 6), datetime(2024, 3, 10, 2, 30, 0, 250)]

    def random_export() -> bytes:
        value_pools = (IDS[:12], IDS[:12], STATUSES, CODES, DATE_TEXTS)
        workbook = make_export_workbook(
            *(tuple(map(pick, value_pools)) for _ in range(rng.randrange(12)))
        )
        return pick([workbook] * 12 + [b"", workbook[:200]])

    def random_sample_rows() -> list[list]:
        return [
            [pick(IDS[:12]), pick(SOURCES), pick([None, 0, 12, "13", 14.5]), 0]
            for _ in range(10)
        ]

    def make_file_row(path: str, site: str, content: bytes) -> dict:
        name = path.rpartition("/")[2]
        return {
            "file_path": path,
            "folder": site,
            "file_name": name,
            "mtime": pick(mtimes),
            "file_bytes": content,
        }

    def random_archive() -> bytes:
        return pick(
            [make_zip({"z.xlsx": random_export(), "a.xlsx": random_export()})] * 5
            + [make_zip({}), b"PK"]
        )

    return {
        "landing_files": [
            make_file_row(f"in/{site}/{name}", site, random_export())
            for site in sites[:-1]
            for name in rng.sample(file_names, 8)
        ],
        "export_archives": [
            make_file_row(f"down/{site}/{attempt}/{name}", site, random_archive())
            for site in sites[1:]
            for attempt in ("1", "1 again")
            for name in rng.sample(["w8online.zip", "offline.zip", "ONLINE.zip"], 2)
        ],
        "sample_workbooks": [
            {
                "folder": site,
                "file_bytes": make_sample_workbook(
                    random_sample_rows(), random_sample_rows()
                ),
            }
            for site in sites[1:]
        ],
    }

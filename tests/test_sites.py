"""Test the site jobs against a few directories on disk. All files, valid or corrupt, are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from fieldtally.campaign import CURRENT_CAMPAIGN
from fieldtally.functions.names import Feed
from fieldtally.operators.exports import MissingExportError
from fieldtally.plans import sites
from fieldtally.queries.sites import failed_sites, latest_snapshot_scan
from fieldtally.sinks.files import FileSet
from fieldtally.sinks.versioned import read_published
from tests.books import (
    make_zip,
    make_export_workbook,
    write_file_with_mtime,
    make_sample_workbook,
)
from tests.support import to_multiset, make_df, stop, write_tables

WAVE = CURRENT_CAMPAIGN.wave
RUN_TIME = CURRENT_CAMPAIGN.run_time
MONDAY = datetime(2024, 3, 11, 6, 15)
TUESDAY = datetime(2024, 3, 12, 6, 15)
HOUR = timedelta(hours=1)

SAMPLE_WORKBOOK = make_sample_workbook(
    online=[["a", "Web", 0, 0], ["b", "Web", 2, 0]], offline=[["d", "Street", 4, 0]]
)
STARTED_EXPORT = make_export_workbook((None, "a", 4, 1, "3/10/2024 9:00"))
FINISHED_EXPORT = make_export_workbook(
    (None, "a", 3, 1, "3/11/2024 9:00"),
    ("uninvited", "b", 3, 1, None),
    ("a", "x", 1, 1, None),
)
OFFLINE_EXPORT = make_export_workbook((None, "d", 2, None, "bad"))

SITE_FILES = {
    "downloads/fresh/early/online.zip": (
        make_zip({"e.xlsx": STARTED_EXPORT}),
        TUESDAY - HOUR,
    ),
    "downloads/fresh/late/online.zip": (make_zip({"e.xlsx": FINISHED_EXPORT}), TUESDAY),
    "downloads/fresh/latest/online.zip": (b"cut off", TUESDAY + HOUR),
    "downloads/fresh/late/offline.zip": (make_zip({}), TUESDAY),
    "downloads/fresh/late/codebook.zip": (b"unrelated", TUESDAY),
    "landing/fresh/online_20240311.xlsx": (STARTED_EXPORT, MONDAY),
    "landing/fresh/offline_20240310.xlsx": (OFFLINE_EXPORT, MONDAY + HOUR),
    "landing/fresh/offline_20240311.xlsx": (make_export_workbook(), MONDAY),
    "landing/fresh/notes.txt": (b"hello", TUESDAY),
    "landing/broken/online_20240310.xlsx": (STARTED_EXPORT, MONDAY),
    "landing/broken/online_20240311.xlsx": (b"", MONDAY),
    "samples/fresh/sample.xlsx": (SAMPLE_WORKBOOK, MONDAY),
    "samples/broken/sample.xlsx": (SAMPLE_WORKBOOK, MONDAY),
}
EXPECTED_TOTALS = [
    (False, "Web", 1, 0, 0, 0, 0),
    (False, "Street", 0, 0, 1, 0, 0),
    (True, "Total", 1, 0, 1, 0, 0),
]
EXPECTED_FAILURES = [
    ("broken", "online", "online_20240311.xlsx", "unreadable"),
    ("broken", "offline", None, "missing_file"),
]


@pytest.fixture
def folders(tmp_path):
    for path, (content, mtime) in SITE_FILES.items():
        write_file_with_mtime(tmp_path / path, content, mtime)
    return sites.SiteFolders.under(str(tmp_path))


@pytest.fixture
def invited(spark):
    return make_df(spark, "invited", [("a",)])


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def read_repaired_files(spark, folders):
    return read_folder_contents(
        Path(folders.repaired_set(spark, RUN_TIME.date()).current_folder)
    )


def test_ingest_publishes_latest_readable_download(spark, folders, tmp_path):
    initial_files = read_folder_contents(tmp_path / "landing")
    for _ in range(2):
        published_df = sites.ingest_downloads(spark, folders)
        assert read_folder_contents(tmp_path / "landing") == initial_files | {
            "fresh/online_20240312.xlsx": FINISHED_EXPORT
        }
    assert to_multiset(published_df.select("archive_path", "n_bytes")) == to_multiset(
        [("fresh/late/online.zip", len(FINISHED_EXPORT))]
    )
    unusable_df = read_published(spark, f"{folders.reports}/unusable_archives").select(
        "file_path", "verdict"
    )
    assert dict(unusable_df.collect()) == {
        "fresh/latest/online.zip": "unreadable_archive",
        "fresh/late/offline.zip": "empty_archive",
    }


def test_ingest_reads_only_new_or_changed_downloads(spark, folders, tmp_path):
    first_result = to_multiset(sites.ingest_downloads(spark, folders))
    archive_path = tmp_path / "downloads/fresh/late/online.zip"
    write_file_with_mtime(archive_path, bytes(archive_path.stat().st_size), TUESDAY)
    assert to_multiset(sites.ingest_downloads(spark, folders)) == first_result

    write_file_with_mtime(
        archive_path, make_zip({"e.xlsx": OFFLINE_EXPORT}), TUESDAY + 24 * HOUR
    )
    assert sites.ingest_downloads(spark, folders).count() == 2
    landed_files = read_folder_contents(tmp_path / "landing/fresh")
    assert (
        landed_files["online_20240312.xlsx"],
        landed_files["online_20240313.xlsx"],
    ) == (FINISHED_EXPORT, OFFLINE_EXPORT)


def test_catalog_picks_latest_by_mtime_and_includes_empty_files(
    spark, folders, tmp_path
):
    for misplaced_path in ("landing/online_1.xlsx", "landing/eu/north/online_1.xlsx"):
        write_file_with_mtime(tmp_path / misplaced_path, STARTED_EXPORT, MONDAY)
    catalog_df = sites.catalog_landing(spark, folders)
    assert catalog_df.count() == 6
    assert to_multiset(
        catalog_df.filter("is_newest").select("file_path", "mtime")
    ) == to_multiset(
        [
            ("fresh/online_20240311.xlsx", MONDAY),
            ("fresh/offline_20240310.xlsx", MONDAY + HOUR),
            ("broken/online_20240311.xlsx", MONDAY),
        ]
    )
    assert to_multiset(
        read_published(spark, f"{folders.reports}/missing_feeds")
    ) == to_multiset([("broken", "offline")])
    skipped_df = read_published(spark, f"{folders.reports}/skipped_entries")
    assert dict(skipped_df.collect()) == {
        "online_1.xlsx": "outside_any_folder",
        "eu/north": "nested_folder",
    }


def test_scan_landing_reports_unusable_files(spark, folders):
    assert sites.scan_landing(spark, folders).count() == 3
    unusable_df = read_published(spark, f"{folders.reports}/unusable_files")
    assert to_multiset(unusable_df.select("folder", "file_name")) == to_multiset(
        [("broken", "online_20240311.xlsx")]
    )


def test_file_tables_give_same_results_as_folders(spark, tmp_path):
    def make_file_rows(prefix):
        matching_files = (
            (path.split("/"), file)
            for path, file in SITE_FILES.items()
            if path.startswith(prefix)
        )
        return [
            ("/".join(parts), *parts[1:], mtime, content)
            for parts, (content, mtime) in matching_files
        ]

    sample_rows = [
        (folder, content) for _, folder, _, _, content in make_file_rows("samples")
    ]
    data_dir = write_tables(
        tmp_path,
        {"landing_files": make_file_rows("landing"), "sample_workbooks": sample_rows},
    )
    assert to_multiset(failed_sites(spark, data_dir).drop("detail")) == to_multiset(
        EXPECTED_FAILURES
    )
    latest_df = latest_snapshot_scan(spark, data_dir).select("file_name", "id")
    assert to_multiset(latest_df) == to_multiset(
        [("online_20240311.xlsx", "a"), ("offline_20240310.xlsx", "d")]
    )

    files_df = make_df(spark, "landing_files", make_file_rows("landing"))
    with pytest.raises(MissingExportError, match="broken has no offline export"):
        sites.scan_latest_exports(files_df, f"{tmp_path}/reports", strict=True)
    unusable_df = read_published(spark, f"{tmp_path}/reports/unusable_files")
    assert to_multiset(
        unusable_df.select("folder", "channel", "file_name", "verdict")
    ) == to_multiset(EXPECTED_FAILURES[:1])


def test_download_time_overrides_storage_mtime(spark, folders, tmp_path):
    sites.ingest_downloads(spark, folders)
    write_file_with_mtime(
        tmp_path / "landing/fresh/online_20240312.xlsx", FINISHED_EXPORT, MONDAY - HOUR
    )
    repaired_df = sites.repair_sites(spark, folders, RUN_TIME.date())
    assert (
        repaired_df.filter("channel = 'online'").first()["source_file"]
        == "online_20240312.xlsx"
    )


def test_archived_files_are_never_overwritten(spark, tmp_path):
    def archive_file(content, run_time):
        files_df = make_df(
            spark, "landing_files", [("p", "site", "online_1.xlsx", MONDAY, content)]
        )
        sites.archive_files(files_df, str(tmp_path), run_time)

    archive_file(b"first", MONDAY)
    archive_file(b"again", MONDAY)
    archive_file(b"second", TUESDAY)
    assert read_folder_contents(tmp_path) == {
        "site/online_1_2024-03-11 06-15-00.xlsx": b"first",
        "site/online_1_2024-03-12 06-15-00.xlsx": b"second",
    }


def test_archive_files_rejects_path_traversal(spark, tmp_path):
    files_df = make_df(
        spark, "landing_files", [("p", "..", "online_1.xlsx", MONDAY, b"x")]
    )
    with pytest.raises(PySparkException, match="leads out of its area"):
        sites.archive_files(files_df, f"{tmp_path}/history", MONDAY)
    assert read_folder_contents(tmp_path) == {}


def test_files_are_published_to_every_matching_feed(spark, folders, tmp_path):
    feeds = [
        Feed("any", "o[nf]+line_", "Any"),
        Feed("tenth", r".*0310\.xlsx$", "Tenth_"),
    ]
    for selected_feeds in (feeds, feeds[1:]):
        site_folders = sites.SiteFolders.under(
            str(tmp_path), [*selected_feeds, Feed("none", "line", "None")]
        )
        manifest_df = sites.publish_feeds(
            spark, site_folders, f"{tmp_path}/out", RUN_TIME.date()
        )
        assert manifest_df.count() == 2 * len(site_folders.feeds)
    assert read_folder_contents(
        Path(FileSet(spark, f"{tmp_path}/out/20240312").current_folder)
    ) == {
        "fresh/Tenth_20240312.xlsx": OFFLINE_EXPORT,
        "broken/Tenth_20240312.xlsx": STARTED_EXPORT,
    }
    missing_df = read_published(spark, f"{folders.reports}/missing_feeds")
    assert to_multiset(missing_df) == to_multiset(
        [("fresh", "none"), ("broken", "none")]
    )

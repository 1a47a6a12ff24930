"""Tests for parsing hand-built XLSX workbooks and round-tripping exported workbooks."""

from datetime import date, datetime
from io import BytesIO
from itertools import count
from pathlib import Path
from random import Random
from zipfile import ZipFile

from pyspark.sql.functions import collect_list, concat, lit, sort_array

from fieldtally.plans.reporting import STATUS_LAYOUT, export_status_workbooks
from fieldtally.queries.sites import conform_site_exports
from fieldtally.schemas import STATUS_SCHEMA
from fieldtally.sinks.files import FileSet
from fieldtally.sources.tables import read_table
from fieldtally.sources.workbooks import (
    EXPORT_LAYOUT,
    WorkbookLayout,
    scan_samples,
    scan_workbooks,
    validate_workbooks,
)
from tests.books import (
    EXPORT_HEADER,
    SAMPLE_HEADER,
    make_zip,
    make_export_workbook,
    read_workbook,
    rows_xml,
    make_sample_workbook,
    make_workbook,
)
from tests.support import to_multiset, make_df, write_tables

RESPONSE_ROW = ("a", "a", 3, 1, "3/1/2024 6:05")


def create_files_df(spark, contents, key_col="file_path"):
    return make_df(spark, {key_col: "string", "file_bytes": "binary"}, contents.items())


def read_column(spark, data_type, cells, **workbook_kwargs):
    """Build a single-column sheet from raw cell XML and return the parsed values in row order."""
    sheet_xml = rows_xml([["value"]]) + "".join(f"<row>{cell}</row>" for cell in cells)
    files_df = create_files_df(
        spark, {"book": make_workbook({"Data": sheet_xml}, **workbook_kwargs)}
    )
    rows_df = scan_workbooks(
        files_df, WorkbookLayout({"value": data_type}), ["file_path"]
    ).rows
    return [row["value"] for row in rows_df.orderBy("row_no").collect()]


def test_parses_cells_in_string_column(spark):
    shared_strings = """<si><t xml:space="preserve"> padded </t></si><si><t>NA</t></si>
        <si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"""
    expected_by_cell = {
        '<c t="s"><v>0</v></c>': " padded ",
        '<c t="s"><v>1</v></c>': None,
        '<c t="s"><v>2</v></c>': "rich",
        '<c t="inlineStr"><is><t>N/A </t></is></c>': "N/A ",
        '<c t="inlineStr"><is><t/></is></c>': None,
        '<c t="inlineStr"><is><t>a_x000D_b</t></is></c>': "a\rb",
        '<c t="str"><f>A1</f><v>formula</v></c>': "formula",
        '<c t="e"><v>#DIV/0!</v></c>': None,
        '<c s="1"/>': None,
        "<c><v>12.0</v></c>": "12",
        "<c><v>1.5E3</v></c>": "1500",
        "<c><v>0.25</v></c>": "0.25",
        "<c><v>4709130000000000000001</v></c>": "4709130000000000000001",
        '<c s="1"><v>45352.253472222</v></c>': "03/01/2024 06:05",
        '<c s="2"><v>45352.9999</v></c>': "03/02/2024 00:00",
        '<c s="1"><v>12345678</v></c>': "12345678",
        '<c s="3"><v>45352</v></c>': "45352",
        '<c t="d"><v>2024-03-01T06:05:30</v></c>': "03/01/2024 06:06",
    }
    assert read_column(
        spark, "string", [*expected_by_cell, '<c s="1"/>', ""], shared=shared_strings
    ) == list(expected_by_cell.values())


def test_parses_cells_in_integer_column(spark):
    numeric_cells = [
        f"<c><v>{number}</v></c>"
        for number in ("0", "12.9", "-12.9", "9007199254740993")
    ]
    text_cells = [
        f'<c t="str"><v>{text}</v></c>' for text in ("NULL", "12.0", " 7 ", "1e3")
    ]
    assert read_column(spark, "bigint", numeric_cells + text_cells) == [
        0,
        12,
        -12,
        2**53 + 1,
        None,
        12,
        7,
        1000,
    ]


def test_supports_1904_date_system(spark):
    values = read_column(
        spark,
        "string",
        ['<c s="1"><v>1.5</v></c>'],
        properties='<workbookPr date1904="1"/>',
    )
    assert values == ["01/02/1904 12:00"]


def test_resolves_columns_by_header_on_first_sheet(spark):
    header = ["notes", *reversed(EXPORT_HEADER), "ID"]
    workbook = make_workbook(
        {
            "Data": [header, ["x", "m", None, "3", "link", None, None, "u", 7, "twin"]],
            "Codes": [["a"]],
        }
    )
    rows_df = scan_workbooks(
        create_files_df(spark, {"f": workbook}), EXPORT_LAYOUT, ["file_path"]
    ).rows
    assert to_multiset(rows_df) == to_multiset(
        [("f", "Data", 2, 7, "u", None, None, "link", 3, None, "m")]
    )


def test_invalid_files_fail_validation_and_yield_no_rows(spark):
    valid_workbook = make_export_workbook(RESPONSE_ROW)
    # The corrupt files are synthetic test data.
    contents = {
        "sound": valid_workbook,
        "header only": make_export_workbook(),
        "empty": b"",
        "cut off": valid_workbook[:-30],
        "garbled": valid_workbook[:60] + b"\0" * 40 + valid_workbook[100:],
        "other zip": make_zip({"about.txt": "hello"}),
        "broken markup": make_workbook({"Data": "<row>"}),
        "no sheet": make_workbook({}),
        "no header": make_workbook({"Data": []}),
        "renamed": make_workbook(
            {"Data": [[*EXPORT_HEADER[:4], "id", "status", "zeta"], ["text"]]}
        ),
        "bad number": make_export_workbook(RESPONSE_ROW, ("a", "a", "nan", 1, None)),
        "huge number": make_export_workbook(("a", "a", 2**31, 1, None)),
    }
    files_df = create_files_df(spark, contents)
    unreadable_files = [
        "empty",
        "cut off",
        "garbled",
        "other zip",
        "broken markup",
        "no sheet",
    ]
    assert to_multiset(
        validate_workbooks(files_df, EXPORT_LAYOUT, ["file_path"]).drop("detail")
    ) == to_multiset(
        [
            ("sound", "ok", "", "", 1),
            ("header only", "ok", "", "", 0),
            *((name, "unreadable", None, None, None) for name in unreadable_files),
            ("no header", "missing_column", ",".join(sorted(EXPORT_HEADER)), "", 0),
            ("renamed", "missing_column", "EndPartCode,ID,markers", "id,zeta", 1),
            ("bad number", "bad_number", "", "", 2),
            ("huge number", "ok", "", "", 1),
        ]
    )
    scan = scan_workbooks(files_df, EXPORT_LAYOUT, ["file_path"])
    assert dict(scan.rows.select("file_path", "status").collect()) == {
        "sound": 3,
        "huge number": None,
    }
    assert (
        scan.flawed.filter("verdict = 'ok'").first()["detail"]
        == "row 2, status: 2147483648 is out of range"
    )
    assert (
        scan.unusable.filter("file_path = 'bad number'").first()["detail"]
        == "row 3, status: 'nan'"
    )


def test_missing_columns_can_be_filled_with_nulls(spark, tmp_path):
    contents = {
        "online_few": make_workbook(
            {
                "Data": [
                    ["IsTest", "notes", "ID", "record", "date"],
                    ["1", "x", "a", 7, "today"],
                ]
            }
        ),
        "offline_usual": make_export_workbook(RESPONSE_ROW),
        "online_unknown": make_workbook({"Data": [["notes"], ["x"]]}),
        "online_bad": make_workbook({"Data": [["PPRespID"], ["twelve"]]}),
        "stray": make_export_workbook(RESPONSE_ROW),
    }
    landing_files = [
        (name, "north", name, datetime(2024, 3, 1), content)
        for name, content in contents.items()
    ]
    online_missing_cols = (
        "uuid,id_temp,status,EndPartCode,SampleSource,PPRespID,markers"
    )
    offline_missing_cols = "SampleSource,PPRespID,IsTest"
    assert to_multiset(
        conform_site_exports(
            spark, write_tables(tmp_path, {"landing_files": landing_files})
        )
    ) == to_multiset(
        [
            (
                "online_few",
                2,
                7,
                None,
                "today",
                None,
                "a",
                None,
                None,
                None,
                None,
                1,
                None,
                online_missing_cols,
            ),
            (
                "offline_usual",
                2,
                1,
                "u1",
                "3/1/2024 6:05",
                "a",
                "a",
                3,
                1,
                None,
                None,
                None,
                "qualified",
                offline_missing_cols,
            ),
        ]
    )


def test_scan_tolerates_randomly_corrupted_files(spark):
    # Fuzz both the zip container and the XML inside it with synthetic single-byte corruption.
    rng = Random(3)
    valid_workbook = make_export_workbook(RESPONSE_ROW, RESPONSE_ROW)
    parts = {
        name: ZipFile(BytesIO(valid_workbook)).read(name)
        for name in ZipFile(BytesIO(valid_workbook)).namelist()
    }

    def corrupt_random_byte(content, replacement_bytes):
        offset = rng.randrange(len(content))
        return (
            content[:offset]
            + bytes([rng.choice(replacement_bytes)])
            + content[offset + 1 :]
        )

    contents = [corrupt_random_byte(valid_workbook, range(256)) for _ in range(1500)]
    contents += [
        make_zip(parts | {name: corrupt_random_byte(parts[name], b"9Zs-. ")})
        for name in list(parts) * 300
    ]
    scan = scan_workbooks(
        create_files_df(spark, dict(zip(map(str, count()), contents))),
        EXPORT_LAYOUT,
        ["file_path"],
    )
    assert scan.verdicts.count() == len(contents) > scan.unusable.count() > 0


def test_sample_workbook_requires_both_sheets_to_be_valid(spark):
    sample_row = ["a", "Panel ", "12.0", 0]
    contents = {
        "sound": make_sample_workbook(
            [sample_row, [None, None, 0, None]], [sample_row]
        ),
        "one sheet": make_workbook(
            {"Online": [SAMPLE_HEADER, sample_row], "offline": [SAMPLE_HEADER]}
        ),
        "second sheet bad": make_sample_workbook(
            [sample_row], [["a", "Panel", "twelve", 0]]
        ),
    }
    scan = scan_samples(create_files_df(spark, contents, "folder"))
    assert to_multiset(scan.rows) == to_multiset(
        [
            ("sound", "online", 2, "a", "Panel ", 12, 0),
            ("sound", "online", 3, None, None, 0, None),
            ("sound", "offline", 2, "a", "Panel ", 12, 0),
        ]
    )
    verdicts = dict(scan.unusable.select("folder", "verdict").collect())
    assert verdicts == {"one sheet": "missing_sheet", "second sheet bad": "bad_number"}


def test_reads_only_first_archive_member(spark):
    contents = {
        "two": make_zip(
            {
                "b.xlsx": make_export_workbook(RESPONSE_ROW),
                "a.xlsx": make_export_workbook(RESPONSE_ROW, RESPONSE_ROW),
            }
        ),
        "text first": make_zip(
            {"about.txt": "hello", "a.xlsx": make_export_workbook(RESPONSE_ROW)}
        ),
        "empty": make_zip({}),
        "no zip": b"hello",
    }
    scan = scan_workbooks(
        create_files_df(spark, contents), EXPORT_LAYOUT, ["file_path"], zipped=True
    )
    assert to_multiset(
        scan.rows.select("file_path", "member", "row_no")
    ) == to_multiset([("two", "b.xlsx", 2)])
    verdicts = dict(scan.unusable.select("file_path", "verdict").collect())
    assert verdicts == {
        "text first": "unreadable",
        "empty": "empty_archive",
        "no zip": "unreadable_archive",
    }


def read_workbook_rows(manifest_df):
    files_df = manifest_df.withColumn("location", concat(lit("file:"), "file_path"))
    return scan_workbooks(files_df, STATUS_LAYOUT, ["file_path"]).rows


def test_exported_workbooks_round_trip_all_values(spark, tmp_path):
    texts = [
        "",
        " a ",
        "NA",
        "<&>\"'",
        "a\r\nb\tc",
        "\x00\x1f￿",
        "_x0041_",
        "_x0041\x01",
        "社\U0001f600&",
        "007",
    ]
    numbers = [None, 0, -7, 2**63 - 1, -(2**63)]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 1, 123456),
        datetime(1800, 1, 1),
        datetime(1900, 3, 1),
        None,
    ]
    rows = [
        (
            text,
            number,
            text,
            3,
            None,
            timestamp,
            timestamp and timestamp.date(),
            datetime(2024, 3, 4),
            "Wave/8",
        )
        for text, number, timestamp in zip(texts, numbers * 2, timestamps * 2)
    ]
    manifest_df = export_status_workbooks(
        make_df(spark, STATUS_SCHEMA, rows), str(tmp_path)
    )
    assert to_multiset(
        read_workbook_rows(manifest_df).select(*STATUS_SCHEMA)
    ) == to_multiset(rows)


def test_exported_workbooks_are_standard_xlsx(spark, tmp_path):
    row = (
        "r1",
        12,
        "Q&A",
        3,
        None,
        datetime(2024, 3, 1, 6),
        date(2024, 3, 1),
        datetime(2024, 3, 4),
        "Wave 8",
    )
    manifest_row = export_status_workbooks(
        make_df(spark, STATUS_SCHEMA, [row]), str(tmp_path)
    ).first()
    (sheet,) = read_workbook(Path(manifest_row["file_path"]).read_bytes()).values()
    assert list(sheet[1]) == list(STATUS_SCHEMA)
    assert tuple(sheet[2].values()) == (*row[:6], datetime(2024, 3, 1), *row[7:])


def test_large_groups_are_split_across_workbooks_and_replaced_on_rerun(
    spark, small_dir, tmp_path
):
    status_df = read_table(spark, small_dir, "status_state")
    for rows_per_sheet in (10, 20):
        manifest_df = export_status_workbooks(status_df, str(tmp_path), rows_per_sheet)

    groups = (
        status_df.groupBy("wave", "sample_source")
        .agg(sort_array(collect_list("respondent_id")))
        .collect()
    )
    ids_by_workbook = {
        (wave, source, start // 20 + 1): ids[start : start + 20]
        for wave, source, ids in groups
        for start in range(0, len(ids), 20)
    }
    assert to_multiset(manifest_df.drop("file_path")) == to_multiset(
        (*key, len(ids), ids[0], ids[-1]) for key, ids in ids_by_workbook.items()
    )
    published_paths = Path(FileSet(spark, str(tmp_path)).current_folder).rglob("*.xlsx")
    assert to_multiset((str(path),) for path in published_paths) == to_multiset(
        manifest_df.select("file_path")
    ) and len(ids_by_workbook) > len(groups)
    rows_df = read_workbook_rows(manifest_df)
    assert to_multiset(rows_df.select(*STATUS_SCHEMA)) == to_multiset(status_df)
    expected_order = (
        (key[0], respondent_id, row_no)
        for key, ids in ids_by_workbook.items()
        for row_no, respondent_id in enumerate(ids, 2)
    )
    assert to_multiset(
        rows_df.select("wave", "respondent_id", "row_no")
    ) == to_multiset(expected_order)

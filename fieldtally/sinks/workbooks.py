"""Write a DataFrame as xlsx workbooks, one per group. Spark SQL renders the row XML; Python tasks only zip it."""

import html
import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import chain, groupby
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally.operators.joins import key_hash
from fieldtally.operators.ordered import with_row_number
from fieldtally.schemas import Columns
from fieldtally.sizing import repartition_by_keys
from fieldtally.sources.workbooks import WorkbookLayout
from fieldtally.sources.xlsx import EXCEL_EPOCH
from fieldtally.storage import write_file

# A sheet holds 1,048,576 rows, one of which is the header.
MAX_SHEET_ROWS = 1_048_575

# Excel has 15 digits of precision and miscounts days before March 1900, so values beyond these limits are written as text.
_MAX_EXACT_NUMBER = 10**15 - 1
_MIN_EXACT_DATE = date(1900, 3, 1)

# Characters that must be escaped in XML, and characters that XML does not allow at all.
_XML_RESERVED_CHARS = r"&<>\r"
_XML_ILLEGAL_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"

_TEXT_CELL_PREFIX = '" t="inlineStr"><is><t xml:space="preserve">'
_TEXT_CELL_SUFFIX = "</t></is></c>"

_SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Package parts shared by every single-sheet workbook. Cell style 1 formats dates and style 2 formats timestamps.
_STYLE_INDEX_BY_TYPE = {"date": 1, "timestamp_ntz": 2}
_STATIC_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_NS}/content-types">
        <Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Default Extension="xml" ContentType="application/xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE}.sheet.main+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE}.worksheet+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
        </Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_SHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_SHEET_NS}"><fonts count="1"><font/></fonts>
        <fills count="1"><fill><patternFill patternType="none"/></fill></fills>
        <borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>
        <cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>
        <xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}


def write_workbooks(
    df: DataFrame,
    layout: WorkbookLayout,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    target: Column,
    groups: DataFrame | None = None,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write one workbook per ``keys`` group, sorted by ``order``, overwriting files of the same name.

    A group larger than ``sheet_rows`` is split across workbooks, each written by its own task. ``target``
    computes a workbook's location from its keys and ``book_no``. Keys in ``groups`` get a workbook
    even if they have no rows. Returns a manifest with one row per workbook: keys, ``book_no``, ``n_rows``,
    ``location``, and the ``first`` and ``last`` value of the leading sort column. The workbooks are written
    as a side effect of evaluating the manifest, so the caller should materialize it exactly once.
    """
    workbook_keys = [*keys, "book_no"]
    rows_df = _with_workbook_number(df, keys, order, sheet_rows).withColumn(
        "is_row", lit(True)
    )
    if groups is not None:
        placeholders_df = groups.select(
            *keys, lit(1).alias("book_no"), lit(False).alias("is_row")
        )
        rows_df = rows_df.unionByName(placeholders_df, allowMissingColumns=True)

    sort_cols = [desc("is_row"), *order]
    numbered_df = (
        repartition_by_keys(
            rows_df.withColumn("book_hash", key_hash(*workbook_keys)), "book_hash"
        )
        .withColumn(
            "line_no",
            row_number().over(
                Window.partitionBy("book_hash", *workbook_keys).orderBy(*sort_cols)
            ),
        )
        .sortWithinPartitions("book_hash", *workbook_keys, *sort_cols)
    )
    rendered_df = numbered_df.withColumn(
        "sheet_row", expr("string(line_no + 1)")
    ).select(
        when(
            col("line_no") == 1, struct(*workbook_keys, target.alias("location"))
        ).alias("opens"),
        col(order[0]).alias("place"),
        when(col("is_row"), _row_xml(layout.columns)).alias("xml"),
    )
    workbook_type, sort_type = (
        rendered_df.schema[name].dataType for name in ("opens", "place")
    )
    manifest_schema = (
        StructType()
        .add("book", workbook_type)
        .add("n_rows", "long")
        .add("first", sort_type)
        .add("last", sort_type)
    )
    write_partition = partial(
        _write_workbook_partition,
        _header_xml(layout.header_row),
        to_arrow_schema(manifest_schema),
    )
    manifest_df = rendered_df.mapInArrow(write_partition, manifest_schema).select(
        "book.*", "n_rows", "first", "last"
    )
    return manifest_df.select(*workbook_keys, "n_rows", "first", "last", "location")


def _with_workbook_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sheet_rows: int
) -> DataFrame:
    """Add ``book_no``. Counting is much cheaper than ranking, so rank only if a group exceeds ``sheet_rows``."""
    if df.groupBy(*keys).count().where(col("count") > sheet_rows).count() == 0:
        return df.withColumn("book_no", lit(1))
    ranked_df = with_row_number(df, "book_no", keys=keys, order=order)
    return ranked_df.withColumn(
        "book_no", expr(f"int((book_no - 1) div {sheet_rows}) + 1")
    )


def _header_xml(titles: Sequence[str]) -> str:
    cells = (
        f'<c r="{_column_letters(index)}1{_TEXT_CELL_PREFIX}{html.escape(title)}{_TEXT_CELL_SUFFIX}'
        for index, title in enumerate(titles)
    )
    return f'<row r="1">{"".join(cells)}</row>'


def _row_xml(columns: Columns) -> Column:
    """Render the XML for row ``sheet_row``. A null value nulls its whole cell, which ``concat_ws`` then omits."""
    cells = ", ".join(
        f"""'<c r="{_column_letters(index)}' || sheet_row || {_cell_sql(f"`{name}`", dtype)}"""
        for index, (name, dtype) in enumerate(columns.items())
    )
    return expr(f"""concat_ws('', '<row r="', sheet_row, '">', {cells}, '</row>')""")


def _cell_sql(value: str, dtype: str) -> str:
    """Build the SQL expression for the part of a cell's XML that follows the cell reference."""
    if dtype == "string":
        return f"'{_TEXT_CELL_PREFIX}' || {_escape_xml_sql(value)} || '{_TEXT_CELL_SUFFIX}'"
    if dtype in _STYLE_INDEX_BY_TYPE:
        is_exact = f"date({value}) >= DATE '{_MIN_EXACT_DATE}'"
        style = f'" s="{_STYLE_INDEX_BY_TYPE[dtype]}'
        elapsed = f"CAST({value} AS timestamp_ntz) - TIMESTAMP_NTZ '{EXCEL_EPOCH}'"
        number = f"double(CAST({elapsed} AS decimal(18, 6))) / 86400"
    else:
        is_exact = f"{value} BETWEEN -{_MAX_EXACT_NUMBER} AND {_MAX_EXACT_NUMBER}"
        style = ""
        number = value
    return f"""if({is_exact}, '{style}"><v>' || string({number}) || '</v></c>',
                           '{_TEXT_CELL_PREFIX}' || string({value}) || '{_TEXT_CELL_SUFFIX}')"""


def _escape_xml_sql(value: str) -> str:
    """Build SQL that escapes reserved XML characters and encodes illegal ones as ``_xHHHH_``, as Excel does."""
    characters = (
        rf"split(regexp_replace({value}, r'_(?=x\p{{XDigit}}{{4}})', '_x005F_'), '')"
    )
    escaped_char = f"""CASE WHEN c RLIKE r'[{_XML_ILLEGAL_CHARS}]' THEN format_string('_x%04X_', ascii(c))
                       WHEN c RLIKE r'[{_XML_RESERVED_CHARS}]' THEN format_string('&#%d;', ascii(c)) ELSE c END"""
    escaped = f"array_join(transform({characters}, c -> {escaped_char}), '')"
    return f"if({value} RLIKE r'[{_XML_RESERVED_CHARS}{_XML_ILLEGAL_CHARS}]' OR contains({value}, '_x'), {escaped}, {value})"


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + ascii_uppercase[
        remainder
    ]


def _write_workbook_partition(
    header: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's workbooks and yield a manifest row for each. Only a workbook's first row identifies it."""

    def forward_fill_workbook() -> Iterator[tuple]:
        workbook = None
        for batch in batches:
            for new_workbook, sort_value, xml in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                workbook = new_workbook or workbook
                yield workbook, sort_value, xml

    def track_row_stats(rows: Iterator[tuple], stats: dict) -> Iterator[str]:
        for _, sort_value, xml in rows:
            if xml:
                stats.update(
                    n_rows=stats["n_rows"] + 1,
                    first=stats.get("first", sort_value),
                    last=sort_value,
                )
                yield xml

    for workbook, rows in groupby(forward_fill_workbook(), key=lambda row: row[0]):
        stats = {"book": workbook, "n_rows": 0}
        write_file(
            workbook["location"],
            _build_xlsx(chain([header], track_row_stats(rows, stats))),
        )
        yield pa.RecordBatch.from_pylist([stats], schema)


def _build_xlsx(rows_xml: Iterable[str]) -> bytes:
    """Build an xlsx file. Zip members are not stamped with the current time, so the output is deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _STATIC_PARTS.items():
            with archive.open(name, "w") as part:
                part.write(xml.encode())
        with io.TextIOWrapper(
            archive.open("xl/worksheets/sheet1.xml", "w"), "utf-8", newline=""
        ) as sheet:
            sheet.write(f'<worksheet xmlns="{_SHEET_NS}"><sheetData>')
            sheet.writelines(rows_xml)
            sheet.write("</sheetData></worksheet>")
    return buffer.getvalue()

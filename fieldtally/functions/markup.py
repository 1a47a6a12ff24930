"""Column expressions that render the HTML tables in the daily report."""

import html
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace

# Table and cell styles are inline because email clients ignore style sheets.
TABLE_STYLE = (
    "border:solid; border-collapse: collapse; width: {width}%; text-align: center;"
)
CELL_STYLE = "border:solid;"

# Reserved HTML characters. The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def escape_html(text: Column) -> Column:
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_table_row(columns: Mapping[str, str]) -> Column:
    """Render ``columns`` (name to data type) as an HTML table row. Nulls become empty cells."""
    open_tag = f'<td style="{CELL_STYLE}">'
    empty = lit("")
    texts = (
        escape_html(col(name)) if dtype == "string" else col(name).cast("string")
        for name, dtype in columns.items()
    )
    cells = concat_ws(f"</td>{open_tag}", *(coalesce(text, empty) for text in texts))
    return concat(lit(f"<tr>{open_tag}"), cells, lit("</td></tr>"))


def render_table(columns: Sequence[str], rows: Column, width: int) -> Column:
    """Wrap rendered ``rows`` in an HTML table, ``width`` percent wide, with ``columns`` as the header."""
    header = "".join(
        f'<th style="{CELL_STYLE}">{html.escape(name)}</th>' for name in columns
    )
    prefix = f'<table style="{TABLE_STYLE.format(width=width)}"><tr>{header}</tr>'
    return concat(lit(prefix), rows, lit("</table>"))

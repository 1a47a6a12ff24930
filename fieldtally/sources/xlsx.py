"""Just enough of the xlsx format to get at a sheet's cell values inside a task."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

EXCEL_EPOCH = datetime(1899, 12, 30)

# Numbers of the built-in cell formats that show a date or a time.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_DAYS_FROM_1900_TO_1904 = 1462

# A number beyond these days is no date, whatever its cell's format.
_FIRST_DAY = (datetime.min - EXCEL_EPOCH).days
_LAST_DAY = (datetime.max - EXCEL_EPOCH).days + 1439 / 1440

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?!D[89A-F])([0-9A-F]{4})_", re.IGNORECASE)


class SerialDate(float):
    """A number that its cell shows as a date: days since ``DAY_ZERO``."""


Cell = str | int | float


class Workbook:
    """An opened workbook. ``sheets`` maps the sheet names, in tab order, to their parts."""

    def __init__(self, content: bytes) -> None:
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        book = self._part("xl/workbook.xml")
        self._ns = book.tag.removesuffix("workbook")
        by_id, by_type = {}, {}
        for link in self._part("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", link.attrib["Target"])
            ).lstrip("/")
            by_id[link.attrib["Id"]] = by_type[
                posixpath.basename(link.attrib["Type"])
            ] = part
        self.sheets = {
            sheet.attrib["name"]: by_id[value]
            for sheet in book.iter(f"{self._ns}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        shared = (
            self._part(by_type["sharedStrings"]) if "sharedStrings" in by_type else []
        )
        self._strings = [self._text(item) for item in shared]
        self._date_styles = (
            self._find_date_styles(by_type["styles"]) if "styles" in by_type else set()
        )
        from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in book.iter(f"{self._ns}workbookPr")
        )
        self._day_offset = _DAYS_FROM_1900_TO_1904 if from_1904 else 0

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Each stored row's number and its values by column number, both counted from 1."""
        row_tag, row_no = f"{self._ns}row", 0
        with self._zip.open(self.sheets[sheet]) as part:
            for _, row in ElementTree.iterparse(part):
                if row.tag != row_tag:
                    continue
                row_no, column, values = int(row.get("r", row_no + 1)), 0, {}
                for cell in row:
                    address = cell.get("r")
                    column = _column_number(address) if address else column + 1
                    if (value := self._value(cell)) is not None:
                        values[column] = value
                row.clear()
                yield row_no, values

    def _value(self, cell: Element) -> Cell | None:
        kind = cell.get("t")
        if kind == "inlineStr":
            inline = cell.find(f"{self._ns}is")
            return None if inline is None else self._text(inline)
        raw = cell.findtext(f"{self._ns}v")
        if not raw or kind == "e":
            return None
        if kind == "s":
            return self._strings[int(raw)]
        if kind == "str":
            return raw
        if kind == "d":
            return SerialDate(
                (datetime.fromisoformat(raw).replace(tzinfo=None) - EXCEL_EPOCH)
                / timedelta(days=1)
            )
        if (
            cell.get("s", "0") in self._date_styles
            and _FIRST_DAY <= float(raw) + self._day_offset <= _LAST_DAY
        ):
            return SerialDate(float(raw) + self._day_offset)
        return int(raw) if raw.lstrip("-").isdigit() else float(raw)

    def _text(self, item: Element) -> str:
        """Plain or formatted text, without pronunciation hints."""
        runs = [item, *item.findall(f"{self._ns}r")]
        text = "".join([run.findtext(f"{self._ns}t", "") for run in runs])
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _find_date_styles(self, part: str) -> set[str]:
        styles = self._part(part)
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom in styles.iterfind(f"{self._ns}numFmts/*"):
            code = _FORMAT_LITERALS.sub("", custom.attrib["formatCode"])
            is_date[int(custom.attrib["numFmtId"])] = any(
                letter in code.lower() for letter in "ymdhs"
            )
        formats = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind(f"{self._ns}cellXfs/*")
        )
        return {
            str(index) for index, number in enumerate(formats) if is_date.get(number)
        }

    def _part(self, name: str) -> Element:
        return ElementTree.fromstring(self._zip.read(name))


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number

"""Spreadsheet workbooks (``.xlsx``) as string cells with their source file and row number.

Workbooks are read as binary files and decoded on the executors, one
workbook per input row, with the standard library only (an ``.xlsx`` file is
a zip of XML parts).  Rows are streamed out of the XML, so a task holds the
file and one batch of rows.  Cells are addressed by their place in the header
row, so repeated headers stay apart, and only header rows travel to the driver.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ROW, _CELL, _VALUE, _INLINE, _TEXT = (f"{_MAIN}{tag}" for tag in ("row", "c", "v", "is", "t"))
_CELL_REF = re.compile(r"([A-Z]+)[0-9]+")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_BATCH_ROWS = 10_000

#: Built-in number formats that show dates or times.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: Parts of a format code that are no date fields: quoted text, escaped and padding characters, colours and conditions.
_NO_FIELD = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)


class Workbook:
    """One open workbook: its shared strings, date styles and sheets."""

    def __init__(self, data: bytes):
        self.parts = zipfile.ZipFile(io.BytesIO(data))
        self.book = ET.fromstring(self.parts.read("xl/workbook.xml"))
        properties = self.book.find(f"{_MAIN}workbookPr")
        since_1904 = properties is not None and properties.get("date1904") in ("1", "true")
        self.first_day = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)
        self.strings = [_text(item) for item in self._items("xl/sharedStrings.xml", "si")]
        self.date_styles = self._date_styles()

    def _items(self, part: str, name: str) -> list[ET.Element]:
        return ET.fromstring(self.parts.read(part)).findall(f"{_MAIN}{name}") if part in self.parts.namelist() else []

    def _date_styles(self) -> set[int]:
        """Indices of the cell styles whose number format shows a date or time."""
        own = {int(f.get("numFmtId")): f.get("formatCode", "") for group in self._items("xl/styles.xml", "numFmts") for f in group}
        dates = _DATE_FORMATS - set(own) | {n for n, code in own.items() if re.search("[ymdhs]", _NO_FIELD.sub("", code), re.IGNORECASE)}
        return {i for group in self._items("xl/styles.xml", "cellXfs") for i, style in enumerate(group)
                if int(style.get("numFmtId", 0)) in dates}

    def _part_of(self, sheet: str | int) -> str:
        sheets = self.book.findall(f"{_MAIN}sheets/{_MAIN}sheet")
        chosen = sheets[sheet : sheet + 1] if isinstance(sheet, int) else [s for s in sheets if s.get("name") == sheet]
        if not chosen:
            raise ValueError(f"no sheet {sheet!r}")
        for relation in ET.fromstring(self.parts.read("xl/_rels/workbook.xml.rels")):
            if relation.get("Id") == chosen[0].get(_RELATION):
                target = relation.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
        raise ValueError(f"sheet {sheet!r} has no content")

    def rows(self, sheet: str | int) -> Iterator[tuple[int, dict[int, str | None]]]:
        """Each row's number and its cells' texts by column place."""
        with self.parts.open(self._part_of(sheet)) as part:
            number = 0
            for _, element in ET.iterparse(part):
                if element.tag == _ROW:
                    number = int(element.get("r", number + 1))
                    cells, place = {}, -1
                    for cell in element.iterfind(_CELL):
                        place = _place(cell.get("r"), place + 1)
                        cells[place] = self._cell(cell)
                    yield number, cells
                    element.clear()

    def _cell(self, cell: ET.Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            inline = cell.find(_INLINE)
            return None if inline is None else _text(inline)
        value = cell.findtext(_VALUE)
        if value is None:
            return None
        if kind == "s":
            return self.strings[int(value)]
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        if kind == "d":
            return _date_text(dt.datetime.fromisoformat(value.removesuffix("Z")))
        if kind == "n" and int(cell.get("s", 0)) in self.date_styles:
            return self._date(float(value))
        return _unescape(value) if kind == "str" else value

    def _date(self, serial: float) -> str:
        """A day number as text; its fraction is the time of day, and a number below 1 is a time alone."""
        moment = self.first_day + dt.timedelta(seconds=round(serial * 86400))
        if 0 <= serial < 1:
            return f"{moment:%H:%M:%S}"
        if serial < 60 and self.first_day.year == 1899:  # the calendar of workbooks has a 29 February 1900
            moment += dt.timedelta(days=1)
        return _date_text(moment)


def _date_text(moment: dt.datetime) -> str:
    return f"{moment:%Y-%m-%d}" if moment.time() == dt.time() else f"{moment:%Y-%m-%d %H:%M:%S}"


def _place(reference: str | None, default: int) -> int:
    found = _CELL_REF.match(reference or "")
    return _column_place(found[1]) if found else default


@functools.cache
def _column_place(letters: str) -> int:
    place = 0
    for letter in letters:
        place = place * 26 + ord(letter) - 64
    return place - 1


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: chr(int(found[1], 16)), text) if "_x" in text else text


def _text(item: ET.Element) -> str:
    """The text of a shared or inline string, without phonetic hints."""
    if len(item) == 1 and item[0].tag == _TEXT:
        return _unescape(item[0].text or "")
    return _unescape("".join(t.text or "" for t in [*item.findall(f"{_MAIN}t"), *item.findall(f"{_MAIN}r/{_MAIN}t")]))


def _names(cells: dict[int, str | None]) -> dict[str, int]:
    """Column names and their places; a repeated header gets a number, an empty one its place."""
    names: dict[str, int] = {}
    for place in range(max(cells, default=-1) + 1):
        header = cells.get(place) or f"_c{place}"
        name, n = header, 0
        while name in names:
            n += 1
            name = f"{header}.{n}"
        names[name] = place
    return names


def _open(path: str, content: bytes) -> Workbook:
    try:
        return Workbook(content)
    except (zipfile.BadZipFile, KeyError, ET.ParseError) as error:
        raise ValueError(f"{path} is not a readable workbook: {error}") from error


def scan_workbooks(spark: SparkSession, root: str | list[str], sheet: str | int = 0, header_row: int = 0) -> DataFrame:
    """Read one sheet (by name or 0-based index) of every workbook under ``root``, or of the workbooks listed.

    ``header_row`` is the 0-based sheet row holding the headers; rows after it
    are data, with ``row_num`` their 1-based sheet row.  Columns are the union
    of the header names; the second column of the same name is called ``name.1``.
    Every cell is text: numbers as stored, cells formatted as dates as
    ``yyyy-MM-dd`` with `` HH:mm:ss`` unless that is midnight.  ``source_file`` is
    the path below ``root``, or the whole path without its scheme for a list.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if isinstance(root, str):
        reader = reader.option("pathGlobFilter", "*.[xX][lL][sS][xX]")
    files = reader.load(root).select("path", "content")
    base = root.rstrip("/").split("://", 1)[-1].removeprefix("file:") if isinstance(root, str) else None
    header_num = header_row + 1

    def source(path: str) -> str:
        if base is None:
            return plain_path(path)
        below = path.split(base, 1)[-1].lstrip("/") if base in path else path
        return below or path.rsplit("/", 1)[-1]  # the root named the workbook itself

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = _open(path.as_py(), content.as_py()).rows(sheet)
                names = _names(next((cells for number, cells in rows if number >= header_num), {}))
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(names.values(), pa.int32())], ["name", "place"])

    # Header names are schema, not data: one short row per distinct name.
    found = files.mapInArrow(headers, "name string, place int").groupBy("name").agg(F.min("place").alias("place"))
    columns = [row.name for row in found.orderBy("place", "name").collect()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                name, places, rows = source(path.as_py()), None, []
                for number, cells in _open(path.as_py(), content.as_py()).rows(sheet):
                    if number < header_num:
                        continue
                    if places is None:
                        own = _names(cells)
                        places = [own.get(column, -1) for column in columns]
                        continue
                    rows.append((name, number, *map(cells.get, places)))
                    if len(rows) == _BATCH_ROWS:
                        yield _as_batch(rows, columns)
                        rows = []
                if rows:
                    yield _as_batch(rows, columns)

    cells = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    return files.mapInArrow(decode, f"source_file string, row_num bigint{', ' if cells else ''}{cells}")


def _as_batch(rows: list[tuple], columns: list[str]) -> pa.RecordBatch:
    files, numbers, *cells = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(files), pa.array(numbers, pa.int64()), *(pa.array(c, pa.string()) for c in cells)],
                                      ["source_file", "row_num", *columns])


def plain_path(path: str) -> str:
    """A path without its scheme and host."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)

"""Element texts from raw HTML, collected per scope in one parsing pass.

A *scope* is the document itself or every element whose attribute
(``class`` or ``id``) has a given value (or any value).  For each scope
instance the parser lists, in document order, the texts of the elements of
the wanted classes inside it.  A text is all descendant text with entities
decoded, trimmed at both ends; script, style and comment content is not
text.  An element left unclosed closes when an enclosing element ends.

This is the library's only per-row Python: it runs inside ``mapInArrow`` on
Arrow batches, once per page, and everything downstream is native.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gleaner.workers import ship

ship(__name__)

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset({"script", "style"})


@dataclass(frozen=True)
class Scope:
    """Where to collect: ``attr`` None is the whole document; ``value`` None is any value."""

    attr: str | None
    value: str | None
    classes: tuple[str, ...]


def _norm_class(value: str | None) -> str | None:
    return " ".join(value.split()) if value is not None else None


class _Collector(HTMLParser):
    def __init__(self, scopes: tuple[Scope, ...]):
        super().__init__(convert_charrefs=True)
        self.scopes = scopes
        self.records: list[list] = []  # [scope index, attribute value, items]
        self.open_scopes: list[tuple[list, frozenset]] = []
        self.stack: list[list] = []  # [tag, slots, scopes opened, buffer]
        self.buffers: list[list] = []
        self.raw_depth = 0
        self._wanted = [frozenset(s.classes) for s in scopes]
        for i, s in enumerate(scopes):
            if s.attr is None:
                record = [i, None, []]
                self.records.append(record)
                self.open_scopes.append((record, self._wanted[i]))

    def handle_starttag(self, tag, attrs):
        cls = None
        values = {}
        for k, v in attrs:
            if k not in values:
                values[k] = "" if v is None else v
        cls = _norm_class(values.get("class"))
        frame = [tag, None, 0, None]
        if cls is not None:
            for record, wanted in self.open_scopes:
                if cls in wanted:
                    item = [cls, ""]
                    record[2].append(item)
                    if frame[1] is None:
                        frame[1] = []
                    frame[1].append(item)
        if frame[1] is not None:
            frame[3] = []
            self.buffers.append(frame[3])
        for i, s in enumerate(self.scopes):
            if s.attr is None:
                continue
            v = cls if s.attr == "class" else values.get(s.attr)
            if v is None:
                continue
            if s.value is None or v == s.value:
                record = [i, v, []]
                self.records.append(record)
                self.open_scopes.append((record, self._wanted[i]))
                frame[2] += 1
        self.stack.append(frame)
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1
        if tag in VOID_TAGS:
            self._pop_to(len(self.stack) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        if self.raw_depth:
            return
        for buf in self.buffers:
            buf.append(data)

    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            tag, slots, n_scopes, buf = self.stack.pop()
            if buf is not None:
                self.buffers.pop()
                text = "".join(buf).strip()
                for item in slots:
                    item[1] = text
            for _ in range(n_scopes):
                self.open_scopes.pop()
            if tag in RAW_TEXT_TAGS:
                self.raw_depth -= 1

    def finish(self) -> list[list]:
        self.close()
        self._pop_to(0)
        return self.records


def collect(html: str, scopes: tuple[Scope, ...]) -> list[dict]:
    """Parse one page; returns the scope records as plain dicts."""
    parser = _Collector(scopes)
    parser.feed(html)
    records = parser.finish()
    return [
        {"scope": r[0], "value": r[1], "items": [{"cls": c, "text": t} for c, t in r[2]]}
        for r in records
    ]


#: Pages whose parsed texts a task holds at once.
PAGES_AT_ONCE = 64

ITEM_TYPE = T.StructType([T.StructField("cls", T.StringType()), T.StructField("text", T.StringType())])
SCOPE_TYPE = T.StructType([
    T.StructField("scope", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM_TYPE)),
])
_ARROW_SCOPES = pa.list_(pa.struct([
    ("scope", pa.int32()),
    ("value", pa.string()),
    ("items", pa.list_(pa.struct([("cls", pa.string()), ("text", pa.string())]))),
]))


def _parsed_parts(batch: pa.RecordBatch, scopes: tuple[Scope, ...], html_col: str, keep: list[str], added: list[str]):
    """``batch`` parsed in small parts, as parsed texts take several times a page's size."""
    for start in range(0, batch.num_rows, PAGES_AT_ONCE):
        part = batch.slice(start, PAGES_AT_ONCE)
        parsed, errors = [], []
        for html in part.column(html_col).to_pylist():
            found, error = None, None
            if html is not None:
                try:
                    found = collect(html, scopes)
                except Exception as exc:  # an unreadable page is reported, not raised
                    error = f"{type(exc).__name__}: {exc}"
            parsed.append(found)
            errors.append(error)
        arrays = [part.column(n) for n in keep]
        arrays += [pa.array(parsed, type=_ARROW_SCOPES), pa.array(errors, type=pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=keep + added)


def parse_pages(df: DataFrame, scopes: tuple[Scope, ...], html_col: str = "html", keep: list[str] | None = None,
                out_col: str = "scopes", error_col: str = "parse_error") -> DataFrame:
    """Add ``out_col`` (array of scope records) and ``error_col`` to the ``keep`` columns.

    Select only what you need before calling: every kept column crosses into
    Python and back.  ``html`` itself is dropped from the output.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != html_col]
    source = df.select(*keep, html_col)
    out_fields = [f for f in source.schema.fields if f.name != html_col]
    out_schema = T.StructType(out_fields + [
        T.StructField(out_col, T.ArrayType(SCOPE_TYPE)),
        T.StructField(error_col, T.StringType()),
    ])
    names = [f.name for f in out_fields]

    def run(batches):
        for batch in batches:
            yield from _parsed_parts(batch, scopes, html_col, names, [out_col, error_col])

    return source.mapInArrow(run, out_schema)

"""The one Python pass over raw HTML.

Spark has no HTML parser, so landed pages cross into Python once, in Arrow
batches through ``mapInArrow``. The pass emits small, flat rows: one row per
anchor of a search page, and one row per detail-page fetch with its page
fields and the candidate JSON nodes found in it. Everything after that
(filtering, ranking, merging, classification) runs as Spark expressions.

The parser is the standard library's ``html.parser`` with a small tree on
top: unclosed tags are closed by the next matching end tag, stray end tags
are ignored, and script/style text is kept apart from visible text.
Malformed markup never raises; a page that cannot be read yields empty
fields.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import pairwise
from typing import Any
from weakref import ref

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Bytes of page text that are parsed at once. Trees and rows take many times the size of their
# pages, and Spark's batches may hold thousands of pages or very long ones.
SLICE_BYTES = 1 << 20

# Elements that never have children.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is not visible page text.
_HIDDEN = frozenset(("script", "style", "template"))


class _Node:
    """An element. Only its parent holds it, so that a tree goes as soon as its page is read."""

    __slots__ = ("tag", "attrs", "children", "_parent", "__weakref__")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "_Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Any] = []
        self._parent = ref(parent) if parent is not None else None

    @property
    def parent(self) -> "_Node | None":
        return self._parent() if self._parent else None

    def strings(self) -> Iterator[str]:
        """Visible text strings below this node in document order."""
        left = self.children[::-1]
        while left:
            child = left.pop()
            if isinstance(child, str):
                yield child
            elif child.tag not in _HIDDEN:
                left.extend(reversed(child.children))

    def text(self, sep: str = " ") -> str:
        """Stripped non-empty text pieces joined with ``sep``."""
        return sep.join(p for p in (s.strip() for s in self.strings()) if p)

    def iter(self) -> Iterator["_Node"]:
        left = self.children[::-1]
        while left:
            child = left.pop()
            if isinstance(child, _Node):
                yield child
                left.extend(reversed(child.children))

    def find(self, tag: str) -> "_Node | None":
        return next((n for n in self.iter() if n.tag == tag), None)

    def raw_text(self) -> str:
        return "".join(c for c in self.children if isinstance(c, str))


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str | None) -> _Node:
    builder = _TreeBuilder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except Exception:
            pass
    return builder.root


# ---------------------------------------------------------------- search pages

# Class names of a result card on the search page.
_CARD_CLASS = re.compile(r"sMn82b|MQUd2b|iFjolb")

_ANCHOR = pa.struct([
    ("anchor_pos", pa.int32()),
    ("href", pa.string()),
    ("href_unescaped", pa.string()),
    ("anchor_text", pa.string()),
    ("title_attr", pa.string()),
    ("card_title", pa.string()),
    ("card_text", pa.string()),
])
SEARCH_PAGE_SCHEMA = pa.schema([("response_id", pa.int64()), ("anchors", pa.list_(_ANCHOR))])


def _card_of(anchor: _Node) -> _Node | None:
    node = anchor.parent
    li = div = None
    while node is not None and node.tag != "#document":
        if node.tag == "div":
            if any(_CARD_CLASS.search(c) for c in node.attrs.get("class", "").split()):
                return node
            div = div or node
        elif node.tag == "li":
            li = li or node
        node = node.parent
    return li or div


def search_page_anchors(content: str | None) -> list[dict]:
    """One dict per ``<a href>`` of a search page, in document order."""
    rows = []
    root = parse_html(content)
    pos = 0
    for node in root.iter():
        if node.tag != "a" or "href" not in node.attrs:
            continue
        href = node.attrs["href"]
        card = _card_of(node)
        h3 = card.find("h3") if card is not None else None
        rows.append({
            "anchor_pos": pos,
            "href": href,
            "href_unescaped": unescape(href),
            "anchor_text": node.text(" "),
            "title_attr": node.attrs.get("title"),
            "card_title": h3.text("") if h3 is not None else None,
            "card_text": card.text(" ") if card is not None else "",
        })
        pos += 1
    return rows


def _with_passthrough(parsed: pa.RecordBatch, batch: pa.RecordBatch, consumed: tuple[str, ...]) -> pa.RecordBatch:
    """Append the input columns the parser did not consume, unchanged."""
    extra = [n for n in batch.schema.names if n not in consumed]
    return pa.RecordBatch.from_arrays(
        list(parsed.columns) + [batch.column(n) for n in extra],
        names=list(parsed.schema.names) + extra,
    )


def _slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in runs with about ``SLICE_BYTES`` of page text, or one longer page."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        for first, last in pairwise([0, *(np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist(), len(ends)]):
            yield batch.slice(first, last - first)


def map_search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (response_id, content, ...) -> one row per page with its anchors.

    Columns other than ``response_id`` and ``content`` pass through unchanged.
    """
    for batch in _slices(batches, "content"):
        ids = batch.column("response_id").to_pylist()
        contents = batch.column("content").to_pylist()
        rows = [{"response_id": rid, "anchors": search_page_anchors(content)}
                for rid, content in zip(ids, contents)]
        parsed = pa.RecordBatch.from_pylist(rows, schema=SEARCH_PAGE_SCHEMA)
        yield _with_passthrough(parsed, batch, ("response_id", "content"))


# ---------------------------------------------------------------- detail pages

# Keys and labels that name an employment type in scripts, the surest first. Any other key that
# speaks of a type comes last.
JOB_TYPE_KEYS = ("employmenttype", "employment_type", "jobtype", "job_type", "workstyle", "contracttype", "worktype",
                 "employtype", "positiontype", "koyokeitai", "kinmukeitai", "雇用形態", "勤務形態")
_NAMED_TEXT = re.compile(r'"([^"\n]{1,60})"\s*:\s*\[?\s*"([^"]+)"|(雇用形態|勤務形態)\s*[:：]\s*([^\s",]+)')


def job_type_texts(scripts: str) -> list[str]:
    """What scripts give as employment type: the first text of each known key, then those of other type keys."""
    known: dict[str, str] = {}
    others: dict[str, None] = {}
    # Keys and values also count inside JSON that is held in a string.
    for key, text, label, shown in _NAMED_TEXT.findall(scripts.replace("\\", "")):
        name = (key or label).lower().removesuffix("s")
        if name in JOB_TYPE_KEYS:
            known.setdefault(name, text or shown)
        elif "type" in name:
            others[text] = None
        for inner in (x for x in JOB_TYPE_KEYS[-2:] if x in text):
            known.setdefault(inner, text.split(inner, 1)[1].lstrip(" :："))
    return [known[k] for k in JOB_TYPE_KEYS if k in known] + list(others)


# Keys under which JSON-LD nests further nodes.
JSONLD_NEST_KEYS = ("@graph", "graph", "itemListElement", "mainEntity")

PAGE_SCHEMA = pa.schema([
    ("fetch_id", pa.int64()),
    ("has_og_title", pa.bool_()),
    ("og_title", pa.string()),
    ("head_title", pa.string()),
    ("og_description", pa.string()),
    ("body_text", pa.string()),
    ("unread_scripts", pa.int32()),
    ("postings", pa.list_(pa.string())),
    ("objects", pa.list_(pa.string())),
    ("job_types", pa.list_(pa.string())),
])


def _objects(document: Any, inner: Callable[[dict], Iterable]) -> Iterator[dict]:
    """JSON objects of a document in reading order, going into lists and what ``inner`` names."""
    left = [document]
    while left:
        value = _held_json(left.pop())
        if isinstance(value, dict):
            yield value
            left.extend(reversed(list(inner(value))))
        elif isinstance(value, list):
            left.extend(reversed(value))


# Tokens of a JavaScript literal that matter for reading it as JSON: strings, comments, names, commas
# that nothing follows, and brackets.
_TOKEN = re.compile(r"""(?P<text>"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|`(?:[^`\\]|\\.)*`)|(?P<skip>//[^\n]*|/\*.*?\*/|,(?=\s*[}\]]))"""
                    r"""|(?P<number>-?\d[\w.+-]*)|(?P<name>[^\W\d][\w$]*|\$[\w$]*|!\d)|(?P<open>[{\[])|(?P<close>[}\]])""", re.S)
_VALUES = {"true": "true", "false": "false", "null": "null", "undefined": "null", "NaN": "null", "!0": "true", "!1": "false"}
_ESCAPE = re.compile(r"\\(?:u([0-9a-fA-F]{4})|x([0-9a-fA-F]{2})|(.))", re.S)
_CONTROL = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f", "v": "\v", "0": "\0", "\n": ""}
# Where a script assigns or passes an object, a list or a string.
_VALUE_START = re.compile(r"""[=(]\s*(?=[{\["'`])""")


def _unescape(match: re.Match) -> str:
    code = match[1] or match[2]
    return chr(int(code, 16)) if code else _CONTROL.get(match[3], match[3])


def read_literal(script: str, at: int) -> tuple[Any, int]:
    """Value of the JavaScript literal that starts at ``at``, and where it ends.

    Keys may lack quotes, strings may have any of the three kinds, and the last comma
    may have nothing behind it. The value is None if it holds code, or never ends.
    """
    out, depth, last = [], 0, at
    for token in _TOKEN.finditer(script, at):
        kind, text = token.lastgroup, token[0]
        out.append(script[last:token.start()])
        last = token.end()
        if kind == "text":
            out.append(json.dumps(_ESCAPE.sub(_unescape, text[1:-1])))
        elif kind == "name":
            out.append(_VALUES.get(text) or json.dumps(text))
        elif kind != "skip":
            out.append(text)
        depth += (kind == "open") - (kind == "close")
        if depth <= 0:
            try:
                return json.loads("".join(out)), last
            except ValueError:
                return None, last
    return None, len(script)


def _json_documents(script: str) -> list[Any]:
    """JSON values of a script: the whole of it, or the literals that it assigns or passes on."""
    if script.startswith(("{", "[")):
        return [json.loads(script)]
    found, at = [], 0
    while match := _VALUE_START.search(script, at):
        at = match.end()
        try:
            value, at = json.JSONDecoder().raw_decode(script, at)
        except ValueError:
            value, at = read_literal(script, at)
        found.append(value)
    return found


def _held_json(value: Any) -> Any:
    """The document that a string holds, if it is JSON; any other value as it is."""
    if isinstance(value, str) and value.lstrip()[:1] in ("{", "["):
        try:
            return json.loads(value)
        except ValueError:
            pass
    return value


def _encodable(texts: Iterable[str]) -> list[str]:
    """Texts with question marks for halves of cut surrogate pairs."""
    return [text.encode(errors="replace").decode() for text in texts]


def _texts(objects: Iterable[dict]) -> list[str]:
    return _encodable(json.dumps(o, ensure_ascii=False) for o in objects)


def _names_posting(node: dict) -> bool:
    kinds = node.get("@type")
    return "jobposting" in [str(k).strip().lower() for k in (kinds if isinstance(kinds, list) else [kinds])]


def detail_page_fields(fetch_id: int, html: str | None) -> dict:
    """Page fields of one fetch, with its job postings and flat application objects as JSON text.

    Scripts that can't be read, too deeply nested ones included, are counted and skipped.
    """
    root = parse_html(html)
    nodes = list(root.iter())
    meta = {n.attrs.get("property"): n.attrs.get("content", "") for n in reversed(nodes) if n.tag == "meta"}
    title = next((n for n in nodes if n.tag == "title"), None)
    postings: list[str] = []
    objects: list[str] = []
    unread = 0
    scripts = [n for n in nodes if n.tag == "script"]
    for script in scripts:
        try:
            documents = _json_documents(script.raw_text().strip())
            if "ld+json" in script.attrs.get("type", "").lower():
                found = _objects(documents, lambda o: (o[k] for k in JSONLD_NEST_KEYS if isinstance(o.get(k), (dict, list))))
                postings += _texts(o for o in found if _names_posting(o))
            else:
                # An object with text of its own; what merely holds other objects says nothing itself.
                objects += _texts(o for o in _objects(documents, dict.values) if any(isinstance(v, str) for v in o.values()))
        except (ValueError, RecursionError):
            unread += 1
    return {
        "fetch_id": fetch_id,
        "has_og_title": "og:title" in meta,
        "og_title": meta.get("og:title"),
        "head_title": title.raw_text() if title is not None else None,
        "og_description": meta.get("og:description"),
        "body_text": re.sub(r"\s+", " ", root.text(" ")).strip() or None,
        "unread_scripts": unread,
        "postings": postings,
        "objects": objects,
        "job_types": _encodable(job_type_texts("\n".join(s.raw_text() for s in scripts))),
    }


def map_detail_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: (fetch_id, html, ...) -> one page-field row per fetch.

    Columns other than ``fetch_id`` and ``html`` pass through unchanged.
    """
    for batch in _slices(batches, "html"):
        ids = batch.column("fetch_id").to_pylist()
        pages = batch.column("html").to_pylist()
        rows = [detail_page_fields(fid, page) for fid, page in zip(ids, pages)]
        parsed = pa.RecordBatch.from_pylist(rows, schema=PAGE_SCHEMA)
        yield _with_passthrough(parsed, batch, ("fetch_id", "html"))


def map_chosen_pages(batches: Iterator[pa.RecordBatch], chosen: Any) -> Iterator[pa.RecordBatch]:
    """``map_detail_pages`` of the rows whose last column names a bit that is set in the broadcast words ``chosen``."""
    def wanted() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(batch.num_columns - 1).to_numpy()
            keep = chosen.value[place >> 5] >> (place & 31).astype(np.uint32) & 1 == 1
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(keep))
    return map_detail_pages(wanted())


# Ship this module's code with each task instead of requiring the package to
# be installed on every executor: the parser depends only on the standard
# library, numpy and pyarrow.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


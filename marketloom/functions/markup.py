"""Extract table cell and link text from HTML pages.

Spark's XML functions reject typical HTML and regular expressions cannot handle nested tables, so this step runs in
Python as Arrow UDFs. The UDFs only extract text; naming, casting and filtering are done in Spark.
"""

import html
import re
import sys
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from marketloom.runtime import shipped

# Increment whenever a reader's output could change for any page, to invalidate cached parse results.
READER_VERSION = 1

# Each page gets one padding row per this many bytes, which caps Spark's default 10,000-row batch at about 5 MB.
_BYTES_PER_ROW = 512

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | script(?=[\s/>]).*?(?:</script\s*>|\Z)
      | style(?=[\s/>]).*?(?:</style\s*>|\Z)
      | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+) >  # a tag and its attributes,
        (?:([^<]*+)</\1>)?+                                                  # with its end if only text lies between
      | /?[a-z].*                                                            # a tag that was cut off
      | [!?][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# HTML void elements, which have no content or end tag.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Maps each start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLICITLY_CLOSED_TAGS = {
    "a": ("a",),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(
        ("thead", "tbody", "tfoot"), ("td", "th", "tr", "thead", "tbody", "tfoot")
    ),
}
# Maps cell and row tags to the tag of the element they belong to.
_PARENT_TAGS = {"td": "tr", "th": "tr", "tr": "table"}


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element that spans the text nodes from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attributes: str
    start: int
    end: int
    parent: "_Element | None"
    owner: "_Element | None"
    outer_namesake: "_Element | None"


def _get_attribute(attributes: str, name: str) -> str:
    return next(
        (
            "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
            if key.lower() == name
        ),
        "",
    )


def _filter_by_class(elements: list[_Element], class_name: str) -> list[_Element]:
    """Return the elements with the given class. Attribute strings often repeat, so each distinct one is parsed once."""
    distinct_attributes = {element.attributes for element in elements}
    matching = {
        attributes
        for attributes in distinct_attributes
        if class_name in _get_attribute(attributes, "class").split()
    }
    return [element for element in elements if element.attributes in matching]


def _parse_html(body: str) -> tuple[list[_Element], list[str]]:
    """Parse a page into its elements, in document order, and its text nodes."""
    tokens = iter(_MARKUP_PATTERN.split(body))
    elements = []
    texts = [next(tokens)]
    open_by_tag = defaultdict(type(None))
    current = None
    for tag, attributes, content, tail_text in zip(tokens, tokens, tokens, tokens):
        if tag:
            tag, start = tag.lower(), len(texts)
            is_end_tag = tag[0] == "/"
            for name in (
                (tag[1:],) if is_end_tag else _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            ):
                # A tag inside a table cannot close an element outside that table.
                if (to_close := open_by_tag[name]) and to_close.start >= (
                    open_by_tag["table"] or to_close
                ).start:
                    while current is not to_close.parent:
                        current.end = start
                        open_by_tag[current.tag] = current.outer_namesake
                        current = current.parent
            if content is not None:
                elements.append(
                    _Element(
                        tag,
                        attributes,
                        start,
                        start + 1,
                        current,
                        open_by_tag[_PARENT_TAGS.get(tag)],
                        None,
                    )
                )
                texts.append(content)
            elif not is_end_tag and tag not in _VOID_TAGS:
                owner = open_by_tag[_PARENT_TAGS.get(tag)]
                same_tag_ancestor = open_by_tag[tag]
                current = open_by_tag[tag] = _Element(
                    tag,
                    attributes,
                    start,
                    sys.maxsize,
                    current,
                    owner,
                    same_tag_ancestor,
                )
                elements.append(current)
        texts.append(tail_text)
    return elements, [_unescape_html(text) if "&" in text else text for text in texts]


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:  # numeric character reference too long to convert to an int
        return text


@shipped
def read_table(body: str, container_id: str, key_header: str) -> list[list[str]]:
    """Return the rows, header first, of the first data table inside the element with id ``container_id``.

    A data table has at least two data rows, or one data row and a header cell that equals ``key_header`` when
    lowercased.
    """
    elements, texts = _parse_html(body)
    candidates = (element for element in elements if container_id in element.attributes)
    container = next(
        (
            element
            for element in candidates
            if _get_attribute(element.attributes, "id") == container_id
        ),
        None,
    )
    if container is None:
        return []
    rows_by_table = {}
    cells_by_row = defaultdict(list)
    for element in elements:
        if not container.start <= element.start < container.end:
            continue
        if element.tag in ("td", "th"):
            cells_by_row[element.owner].append(
                " ".join("".join(texts[element.start : element.end]).split())
            )
        elif element.tag == "table":
            rows_by_table[element] = []
        elif element.owner in rows_by_table:
            rows_by_table[element.owner].append(cells_by_row[element])
    for rows in rows_by_table.values():
        if len(rows) > 2 or (len(rows) == 2 and key_header in map(str.lower, rows[0])):
            return rows
    return []


@shipped
def read_links(body: str, class_name: str) -> list[str]:
    """Return the trimmed text of each link with the given class."""
    elements, texts = _parse_html(body)
    links = _filter_by_class(
        [element for element in elements if element.tag == "a"], class_name
    )
    return ["".join(texts[link.start : link.end]).strip() for link in links]


@shipped
def read_pairs(body: str, class_name: str) -> list[tuple[str, str]]:
    """Return (label, value) text pairs from each non-empty ``td`` with the given class and its next sibling ``td``."""
    elements, texts = _parse_html(body)
    texts = list(map(str.strip, texts))
    cells = [element for element in elements if element.tag == "td"]
    next_cell, last_child = {}, {}
    for cell in cells:
        next_cell[last_child.get(cell.parent)] = cell
        last_child[cell.parent] = cell

    def get_cell_text(cell: _Element) -> str:
        return " ".join(filter(None, texts[cell.start : cell.end]))

    label_cells = (
        cell for cell in _filter_by_class(cells, class_name) if cell in next_cell
    )
    return [
        (label, get_cell_text(next_cell[cell]))
        for cell in label_cells
        if (label := get_cell_text(cell))
    ]


def _make_page_udf(
    reader: Callable[..., list], item_type: pa.DataType, *args: str
) -> Callable[[Column], Column]:
    list_type = pa.list_(item_type)

    def read_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [reader(body, *args) if body else [] for body in bodies.to_pylist()],
            list_type,
        )

    return arrow_udf(read_batch, from_arrow_type(list_type))


def _apply_nondeterministic(udf: Callable[[Column], Column], body: Column) -> Column:
    """Apply a UDF as nondeterministic so that Spark does not inline it into filters and parse each page twice."""
    return udf.asNondeterministic()(body)


def parse_pages(
    pages_df: DataFrame, parser: Callable[[Column], Column], output_column: str
) -> DataFrame:
    """Replace ``body`` with ``output_column``, computed by ``parser`` in batches of a few megabytes.

    Spark's default batch size suits narrow rows; a full batch of pages takes hundreds of megabytes to parse. To limit
    batch memory, each page is followed by null padding rows in proportion to its size, which are dropped right after
    parsing. Unlike a config change, this does not modify the caller's session and applies whenever the result is
    evaluated, including in streaming queries.
    """
    other_columns = pages_df.drop("body").columns
    padding_count = expr(f"int(zeroifnull(octet_length(body)) DIV {_BYTES_PER_ROW})")
    padded_bodies = concat(
        array("body"), array_repeat(lit(None).cast("string"), padding_count)
    )
    padded_df = pages_df.select(
        *other_columns, posexplode(padded_bodies).alias("_spacer", "body")
    )
    # Drop the padding with explode, because Spark would push a filter down below the parser.
    return padded_df.select(
        *other_columns,
        explode(when(col("_spacer") == 0, array(parser(col("body"))))).alias(
            output_column
        ),
    )


def extract_table_rows(body: Column, container_id: str, key_header: str) -> Column:
    """Apply ``read_table`` to a column of pages. Downstream filters on other columns still push down to the scan."""
    return _make_page_udf(read_table, pa.list_(pa.string()), container_id, key_header)(
        body
    )


def extract_link_texts(body: Column, class_name: str) -> Column:
    """Apply ``read_links`` to a column of pages."""
    return _apply_nondeterministic(
        _make_page_udf(read_links, pa.string(), class_name), body
    )


def extract_labelled_cells(body: Column, class_name: str) -> Column:
    """Apply ``read_pairs`` to a column of pages, returning structs of ``label`` and ``raw_value``."""
    pair_type = pa.struct({"label": pa.string(), "raw_value": pa.string()})
    return _apply_nondeterministic(
        _make_page_udf(read_pairs, pair_type, class_name), body
    )

"""Simple but slow reference page parsers that use a DOM tree built with the standard library's HTML parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

_TABLE_SECTION_TAGS = ("thead", "tbody", "tfoot")


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None"
    children: list = field(default_factory=list)

    def elements(self):
        yield self
        for child in self.children:
            if isinstance(child, Node):
                yield from child.elements()

    def texts(self):
        for child in self.children:
            if isinstance(child, str):
                yield child
            elif child.tag not in ("script", "style"):
                yield from child.texts()

    def named(self, *tags):
        return [
            child
            for child in self.children
            if isinstance(child, Node) and child.tag in tags
        ]

    def select(self, tag, class_name):
        return [
            e
            for e in self.elements()
            if e.tag == tag and class_name in (e.attributes.get("class") or "").split()
        ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("", {}, None)]

    def _end(self, tags):
        table_depth = max(
            (depth for depth, node in enumerate(self.open) if node.tag == "table"),
            default=1,
        )
        depths = [
            depth
            for depth in range(table_depth, len(self.open))
            if self.open[depth].tag in tags
        ]
        if depths:
            del self.open[depths[0] if len(tags) > 1 else depths[-1] :]

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th", "tr", *_TABLE_SECTION_TAGS):
            self._end(
                (
                    "td",
                    "th",
                    *(() if tag in ("td", "th") else ("tr",)),
                    *(_TABLE_SECTION_TAGS if tag in _TABLE_SECTION_TAGS else ()),
                )
            )
        elif tag == "a":
            self._end(("a",))
        node = Node(tag, dict(reversed(attrs)), self.open[-1])
        self.open[-1].children.append(node)
        if tag not in ("br", "meta", "hr", "img"):
            self.open.append(node)

    def handle_endtag(self, tag):
        self._end((tag,))

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(body):
    builder = _TreeBuilder()
    # In HTML, a truncated comment or tag has no text content, but ``close`` would emit it as text. Append a comment
    # to flush the buffered text instead.
    builder.feed((body or "") + "<!-- -->")
    return builder.open[0]


def parse_result_table(body):
    containers = [
        element
        for element in parse_html(body).elements()
        if element.attributes.get("id") == "screener-table"
    ]
    for table in (
        element
        for container in containers[:1]
        for element in container.elements()
        if element.tag == "table"
    ):
        rows = [
            row
            for child in table.named("tr", *_TABLE_SECTION_TAGS)
            for row in ([child] if child.tag == "tr" else child.named("tr"))
        ]
        texts = [
            [" ".join("".join(cell.texts()).split()) for cell in row.named("td", "th")]
            for row in rows
        ]
        if len(texts) >= 3 or (
            len(texts) == 2 and any(header.lower() == "ticker" for header in texts[0])
        ):
            return texts
    return []


def page_count(body):
    link_texts = [
        "".join(link.texts()).strip()
        for link in parse_html(body).select("a", "screener-pages")
    ]
    text = link_texts[-2] if len(link_texts) >= 2 else ""
    return int(text) if text.isascii() and text.isdigit() and int(text) < 2**31 else 1


def parse_label_pairs(body):
    def get_text(cell):
        return " ".join(node.strip() for node in cell.texts() if node.strip())

    pairs = []
    for label in parse_html(body).select("td", "semi-bold"):
        cells = label.parent.named("td")
        pairs += [
            (get_text(label), get_text(value))
            for value in cells[cells.index(label) + 1 :][:1]
            if get_text(label)
        ]
    return pairs

"""Split fetched pages into news cards, one pass of a lenient HTML parser per page.

Cards are the page's ``article`` elements or, when it has none, its ``div`` and ``section``
elements whose class contains card, story, article or result (any case); nested matches
each count, in document order of their start tags. For every card the pass emits the raw
pieces the extraction rules need; the rules themselves are Spark expressions
(``leadforge.operators.extract``). Markup inside scripts, styles and comments is not an
element, entities are decoded, void tags never nest, and an end tag closes the nearest
open element of its name. A page that cannot be parsed yields no cards.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen",
    "link", "meta", "param", "source", "track", "wbr",
}
SKIPPED_TEXT = {"script", "style"}
CARD_CLASS_WORDS = ("card", "story", "article", "result")
TAG_CLASS_WORDS = ("tag", "category", "label", "badge")

CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("card_text", T.StringType()),
        T.StructField("h2", T.StringType()),
        T.StructField("h3", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("tag_texts", T.ArrayType(T.StringType())),
        T.StructField("card_time", T.StringType()),
        T.StructField("page_time", T.StringType()),
        T.StructField("meta_time", T.StringType()),
    ]
)


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {})
        self.stack = [self.root]

    def _attrs(self, attrs):
        out = {}
        for k, v in attrs:
            if k not in out:
                out[k] = "" if v is None else v
        return out

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, self._attrs(attrs))
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Node(tag, self._attrs(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _elements(node):
    """Descendant elements in document order (not the node itself)."""
    todo = list(reversed([c for c in node.children if isinstance(c, _Node)]))
    while todo:
        el = todo.pop()
        yield el
        todo.extend(reversed([c for c in el.children if isinstance(c, _Node)]))


def _texts(node):
    """Text nodes under ``node`` in document order, without script and style content."""
    out = []
    todo = [node]
    while todo:
        cur = todo.pop()
        if isinstance(cur, str):
            out.append(cur)
        elif cur.tag not in SKIPPED_TEXT:
            todo.extend(reversed(cur.children))
    return out


def _joined(node, sep):
    return sep.join(p for p in (t.strip() for t in _texts(node)) if p)


def _first(node, tag):
    for el in _elements(node):
        if el.tag == tag:
            return el
    return None


def _class_has(el, words):
    cls = el.attrs.get("class", "").lower()
    return any(w in cls for w in words)


def parse_cards(html: str):
    """(tag, card_text, h2, h3, href, tag_texts, card_time) per card, plus the page's
    title, first time datetime and published-time meta content."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root = builder.root
    elements = list(_elements(root))
    title = next((el for el in elements if el.tag == "title"), None)
    page_title = _joined(title, "") if title is not None else None
    first_time = next((el for el in elements if el.tag == "time"), None)
    page_time = first_time.attrs.get("datetime") if first_time is not None else None
    meta = next(
        (el for el in elements if el.tag == "meta" and el.attrs.get("property") == "article:published_time"), None
    )
    meta_time = meta.attrs.get("content") if meta is not None else None
    cards = [el for el in elements if el.tag == "article"]
    if not cards:
        cards = [el for el in elements if el.tag in ("div", "section") and _class_has(el, CARD_CLASS_WORDS)]
    out = []
    for card in cards:
        h2 = _first(card, "h2")
        h3 = _first(card, "h3")
        anchor = next((el for el in _elements(card) if el.tag == "a" and "href" in el.attrs), None)
        time_el = _first(card, "time")
        tag_texts = [_joined(el, " ") for el in _elements(card) if _class_has(el, TAG_CLASS_WORDS)]
        out.append(
            (
                card.tag,
                _joined(card, " "),
                _joined(h2, "") if h2 is not None else None,
                _joined(h3, "") if h3 is not None else None,
                anchor.attrs["href"] if anchor is not None else None,
                tag_texts,
                time_el.attrs.get("datetime") if time_el is not None else None,
            )
        )
    return out, page_title, page_time, meta_time


_CARD_ARROW = [
    pa.field("page_id", pa.int64()),
    pa.field("card_pos", pa.int32()),
    *[pa.field(n, pa.string()) for n in ["tag", "card_text", "h2", "h3", "page_title", "href"]],
    pa.field("tag_texts", pa.list_(pa.string())),
    *[pa.field(n, pa.string()) for n in ["card_time", "page_time", "meta_time"]],
]


# Cards are handed over after about so many characters of HTML.
_BLOCK_CHARS = 1 << 20


def _cards_of_batches(keep):
    """Pages are read from their batch one at a time, so that neither the pages nor the cards
    of a whole batch stand in Python's memory."""
    names = [f.name for f in CARD_SCHEMA.fields]

    def run(batches):
        for batch in batches:
            schema = pa.schema(_CARD_ARROW + [batch.schema.field(k) for k in keep])
            rows, cards_of, chars = [], [], 0
            for i, (page_id, page) in enumerate(zip(batch.column("page_id"), batch.column("html"))):
                html = page.as_py()
                if html is None:
                    continue
                chars += len(html)
                try:
                    cards, title, page_time, meta_time = parse_cards(html)
                except Exception:  # a bad page yields no cards instead of failing the task
                    continue
                for pos, (tag, text, h2, h3, href, tags, card_time) in enumerate(cards):
                    rows.append(i)
                    cards_of.append((page_id.as_py(), pos, tag, text, h2, h3, title, href, tags, card_time, page_time, meta_time))
                if chars >= _BLOCK_CHARS:
                    yield _card_batch(batch, keep, names, rows, cards_of, schema)
                    rows, cards_of, chars = [], [], 0
            yield _card_batch(batch, keep, names, rows, cards_of, schema)

    return run


def _card_batch(batch, keep, names, rows, cards, schema):
    """The cards as columns, with the ``keep`` columns of the page row that each came from."""
    own = [pa.array([card[k] for card in cards], type=schema.field(n).type) for k, n in enumerate(names)]
    places = pa.array(rows, type=pa.int64())
    return pa.RecordBatch.from_arrays([*own, *[batch.column(k).take(places) for k in keep]], schema=schema)


def split_cards(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per card of each page (``page_id``, ``html`` and the ``keep`` columns), as
    ``CARD_SCHEMA`` plus the ``keep`` columns repeated on every card of their page.

    Only these columns cross into Python, in Arrow batches.
    """
    schema = T.StructType(CARD_SCHEMA.fields + [pages.schema[k] for k in keep])
    return pages.select("page_id", "html", *keep).mapInArrow(_cards_of_batches(tuple(keep)), schema)


def register_sql_function(spark, name: str = "split_cards") -> None:
    """Register ``name(html)`` as a SQL table function returning one row per card, for
    ``SELECT ... FROM pages, LATERAL split_cards(html)``. The DataFrame operator
    ``split_cards`` is the faster path for whole tables (Arrow batches, no per-row calls).
    """
    from pyspark.sql.functions import udtf

    fields = [f for f in CARD_SCHEMA.fields if f.name != "page_id"]

    @udtf(returnType=T.StructType(fields))
    class SplitCards:
        def eval(self, html):
            if html is None:
                return
            try:
                cards, title, page_time, meta_time = parse_cards(html)
            except Exception:  # a bad page yields no cards
                return
            for pos, (tag, text, h2, h3, href, tags, card_time) in enumerate(cards):
                yield pos, tag, text, h2, h3, title, href, tags, card_time, page_time, meta_time

    spark.udtf.register(name, SplitCards)

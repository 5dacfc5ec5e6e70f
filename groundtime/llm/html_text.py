"""Main text of web pages, from the containers that pages of one host agree on.

Every page scores its containers (body, article, section, div and the like) by
the plain text they hold, less links and text in menus, adverts and so on. The
best container is widened to take in what belongs to it, such as a heading and
a lead beside a long body. It then votes for its path, the tags and classes
from the page's root with numbers generalised. The path with most votes wins
its host, and each page is extracted from the containers on that path, widened
as that page needs. A page without one keeps to its own best container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.llm.columns import carried
from groundtime.session import materialize

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)", re.DOTALL
)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)
_CONTAINERS = frozenset("html body main article section div td th table tr tbody center blockquote ul ol li dl header footer nav aside form".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 pre dt dd figure figcaption hr address details summary thead tfoot caption fieldset".split())
#: Elements whose content is no markup, and elements whose text is never page text.
_RAW = frozenset("script style textarea title noscript iframe template svg".split())
_CLUTTER_TAGS = frozenset("nav footer aside form header menu dialog button select".split())
_CLUTTER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Words in a class or id that mark menus, notices, adverts, comments and the like.
_CLUTTER_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus disclaimer footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted promotion
    recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar
    widget""".split()
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Containers that may name the whole page, so that a word in their class says little.
_WHOLE_PAGE = frozenset(("html", "body", "main", "article"))
#: Containers of everything on a page; the nameless one is the page's root.
_OUTERMOST = frozenset(("", "html", "body"))


@dataclass
class _Node:
    """An open container: its path, whether it or one above it is clutter, and its text so far."""

    tag: str
    path: str
    clutter: bool
    parent: int
    text: int = 0
    linked: int = 0


def _attributes(source: str) -> tuple[str, bool]:
    """Class words for the path, and whether the attributes mark clutter."""
    names, clutter = "", False
    for found in _NAMES.finditer(source):
        name, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        if name in ("class", "id"):
            clutter |= any(w.lower() in _CLUTTER_NAMES for w in _WORDS.findall(value))
            if name == "class":
                names = ".".join(sorted(set(re.sub(r"\d+", "#", value).split())))
        elif name == "role":
            clutter |= value.lower() in _CLUTTER_ROLES
        else:
            clutter |= name == "hidden" or value.lower() == "true"
    return names, clutter


def read_page(source: str) -> tuple[list[_Node], list[tuple[int, str]]]:
    """Containers of a page, and its blocks of text as (container, text)."""
    nodes, blocks = [_Node("", "", False, -1)], []
    stack, pieces, linked, at = [0], [], 0, 0
    raw = ""

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((stack[-1], text))

    def add(text: str) -> None:
        pieces.append(text)
        node, size = nodes[stack[-1]], len(text.strip())
        node.text += size
        node.linked += size * bool(linked)

    for found in _TAG.finditer(source):
        if found.start() < at:
            continue
        if found.start() > at:
            add(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag in _RAW and not closing:
            if not found[3].endswith("/"):
                raw = re.compile(rf"</{re.escape(tag)}\b[^>]*>|\Z", re.IGNORECASE).search(source, at)
                at = raw.end()
        elif tag == "a":
            linked = 0 if closing else 1
        elif tag in _BLOCKS:
            close_block()
            linked = 0
            if tag in _CONTAINERS and closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if nodes[stack[k]].tag == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag in _CONTAINERS:
                names, clutter = _attributes(found[3]) if found[3] else ("", False)
                above = nodes[stack[-1]]
                clutter = above.clutter or tag in _CLUTTER_TAGS or (clutter and tag not in _WHOLE_PAGE)
                nodes.append(_Node(tag, f"{above.path}/{tag}" + f".{names}" * bool(names), clutter, stack[-1]))
                stack.append(len(nodes) - 1)
        elif tag == "br":
            pieces.append(" ")
    if at < len(source):
        add(source[at:])
    close_block()
    return nodes, blocks


def _scores(nodes: list[_Node]) -> list[float]:
    """Plain text of each container, with a share of what its own containers score.

    The share falls with each level, so the closest container around most of the
    text wins over the page's body.
    """
    scores = [0.0] * len(nodes)
    for number in range(len(nodes) - 1, 0, -1):
        node = nodes[number]
        if not node.clutter:
            scores[number] += max(0, node.text - 2 * node.linked)
            scores[node.parent] += 0.9 * scores[number]
    return scores


def _readable(nodes: list[_Node]) -> tuple[list[int], list[int]]:
    """Text of each container itself, and with all inside it, less clutter and text that is mostly links."""
    own = [0 if n.clutter or n.text <= 2 * n.linked else n.text for n in nodes]
    whole = own.copy()
    for number in range(len(nodes) - 1, 0, -1):
        whole[nodes[number].parent] += whole[number]
    return own, whole


def _widened(nodes: list[_Node], number: int, own: list[int], whole: list[int]) -> int:
    """The highest container around `number` that adds text to the one below it.

    The page's body counts only if text stands in it directly: its containers
    are parts of the site that need not belong together.
    """
    widest, below = number, number
    while below:
        above = nodes[below].parent
        added = own[above] if nodes[above].tag in _OUTERMOST else whole[above] - whole[below]
        if added:
            widest = above
        below = above
    return widest


def best_path(source: str) -> tuple[str, float]:
    """Path and score of a page's best container; an empty path if it has no text."""
    nodes, _ = read_page(source)
    scores = _scores(nodes)
    scores[0] = 0.0
    best = max(range(len(nodes)), key=scores.__getitem__)
    return nodes[_widened(nodes, best, *_readable(nodes)) or best].path, scores[best]


def main_text(source: str, path: str | None) -> str:
    """Text blocks of the containers on `path`, or of the page's best container, widened."""
    nodes, blocks = read_page(source)
    chosen = [k for k, n in enumerate(nodes) if n.path == path and not n.clutter]
    if path is None or not chosen:
        scores = _scores(nodes)
        chosen = [max(range(len(nodes)), key=scores.__getitem__)]
    own, whole = _readable(nodes)
    widened = {_widened(nodes, number, own, whole) for number in chosen}
    inside = [False] * len(nodes)
    for number, node in enumerate(nodes):
        inside[number] = not node.clutter and (number in widened or (number > 0 and inside[node.parent]))
    return "\n".join(text for node, text in blocks if inside[node])


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], list[float]] = {}
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            path, score = best_path(source or "")
            if score:
                vote = votes.setdefault((host, path), [0, 0.0])
                vote[0] += 1
                vote[1] += score
        rows = [(host, path, int(n), score) for (host, path), (n, score) in votes.items()]
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "path", "pages", "score"])


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of each host: host, path.

    The path that most pages chose wins; ties go to the path with more text,
    then to the first by name.
    """
    votes = pages.select(_host(), "html").mapInArrow(_vote, "host string, path string, pages long, score double")
    votes = votes.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.round(F.sum("score")).alias("score"))
    order = F.struct((-F.col("pages")).alias("pages"), (-F.col("score")).alias("score"), "path")
    return votes.groupBy("host").agg(F.min_by("path", order).alias("path"))


def _host():
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)).alias("host")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources = batch.column(batch.schema.get_field_index("html")).to_pylist()
        paths = batch.column(batch.schema.get_field_index("_path")).to_pylist()
        texts = pa.array([main_text(s or "", p) for s, p in zip(sources, paths, strict=True)], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(["_path"]).columns, texts], [*batch.drop_columns(["_path"]).schema.names, "main_text"])


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add `main_text`, the article of each page (url, html), one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out. Character references are decoded, and white
    space inside a block becomes one space. Null and empty pages, and pages
    without text, get an empty text; pages without a url form one host. A
    `main_text` column of the input is replaced.
    """
    rows, names = carried(pages, ["url", "html"], ["main_text"])
    paths = materialize(host_paths(rows).withColumnRenamed("path", "_path"), "host-paths")
    found = rows.withColumn("_host", _host()).join(paths, F.col("_host") == F.col("host"), "left")
    schema = rows.selectExpr("*", "'' as main_text").schema
    return found.select(*rows.columns, "_path").mapInArrow(_extract, schema).toDF(*names, "main_text")

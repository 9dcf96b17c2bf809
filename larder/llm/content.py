"""Main text of web pages as the best-scoring stretch of words and tags.

A page is a row of words and tags.  Words score one; a tag scores by how much
more often it stands outside the main text than inside, learned from pages
that mark their main text with an ``article`` or ``main`` element.  The
stretch with the highest sum, found in one pass, is the main text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.sampling import fixed_sample
from larder.llm.storage import saved

#: Elements whose text is never shown, or is markup.
HIDDEN = ("script", "style", "noscript", "template", "textarea", "svg", "title", "iframe", "object")
#: Elements around the main text that may also stand inside it.
ASIDE = ("nav", "aside", "footer", "form", "button", "select", "menu", "dialog")
#: Elements within a line of text; all others begin a new block.
INLINE = ("a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr")
#: Elements that only group or lay out text, of an article as of anything else.
GROUPS = ("blockquote", "dd", "div", "dl", "dt", "figure", "li", "ol", "p", "pre", "section", "table", "tbody", "td", "th", "thead", "tr", "ul")
#: Elements without an end tag.
EMPTY = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr")
#: Elements that a start tag ends if they are open.
IMPLIED = {
    **dict.fromkeys(
        ("address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
         "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"), ("p",),
    ),
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "optgroup": ("option", "optgroup"), "body": ("head",),
    "td": ("td", "th", "caption"), "th": ("td", "th", "caption"), "tr": ("tr", "td", "th", "caption"),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ("tbody", "thead", "tfoot", "tr", "td", "th", "caption")),
}
#: Elements out of which a tag ends nothing: table cells, unless named here.
CELLS = ("table", "td", "th", "caption")
WITHIN = {
    "html": (), "body": (), "table": (), "li": ("ul", "ol", "menu", *CELLS), "dt": ("dl", *CELLS), "dd": ("dl", *CELLS),
    **dict.fromkeys(("tbody", "thead", "tfoot", "tr", "td", "th", "caption"), ("table",)),
}
#: Words in a class or id that mark adverts, notices and reader comments.
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|comments?|comment-list|consent|cookies?|newsletter|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe)(?:$|[\s_-])", re.I)

#: The rest of a tag.  As in browsers, quotes only count right after an equals
#: sign, and a tag that nothing ends takes the rest of the page.  Nothing is read
#: twice, so time grows with the page.
REST = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(HIDDEN) + r")(?=[\s/>])" + REST + r".*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)" + REST + r"|<[!?/][^>]*+(?:>|\Z)|[^<]++|<", re.S | re.I
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _tokens(page: str) -> list[tuple[str, str, str]]:
    """``(tag, attributes, text)``: text has no tag, an end tag begins with a slash."""
    out = []
    for m in TOKEN.finditer(page):
        if m[4]:
            out.append((m[3] + m[4].lower(), m[5], ""))
        elif m[0][0] != "<" or m[0] == "<":
            out.append(("", "", m[0]))
    return out


def _aside(tag: str, attributes: str) -> bool:
    return tag in ASIDE or any(ASIDE_NAMES.search(" ".join(filter(None, names))) for names in NAMED.findall(attributes))


def _marked(tokens: list[tuple[str, str, str]]) -> tuple[int, int] | None:
    """Inside of the page's only ``article`` or ``main`` element."""
    for name in ("article", "main"):
        begin = [i for i, t in enumerate(tokens) if t[0] == name]
        end = [i for i, t in enumerate(tokens) if t[0] == "/" + name]
        if len(begin) == len(end) == 1 and begin[0] < end[0]:
            return begin[0] + 1, end[0]
    return None


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Begin and end of the stretch with the highest sum; the first of equals."""
    best, begin, end, total, since = 0.0, 0, 0, 0.0, 0
    for i, s in enumerate(scores):
        if total <= 0:
            total, since = 0.0, i
        total += s
        if total > best:
            best, begin, end = total, since, i + 1
    return begin, end


def _shown(tokens: list[tuple[str, str, str]]) -> list[bool]:
    """Whether each token stands outside menus, notices, adverts and the like.

    An element ends at its end tag, at a tag that implies it, or with its
    parent.  The page's body, its ``main`` and ``article`` elements and all that
    is around them stay, whatever they are called; an article within another is
    a comment on it and is judged like other elements.
    """
    opened: list[tuple[str, int, bool]] = []  # name, token, and whether it is an aside
    places: dict[str, list[int]] = defaultdict(list)  # in ``opened``, by name; those of blocks also under ""
    kept = 0  # so many of the open elements hold main text
    change = [0] * (len(tokens) + 1)

    def last(names: tuple[str, ...]) -> int:
        return max([places[n][-1] for n in names if places[n]], default=-1)

    def end(place: int, token: int) -> None:
        nonlocal kept
        while len(opened) > place:
            name, begin, aside = opened.pop()
            at = len(opened)
            for own in (places[name], places[""]):
                if own and own[-1] == at:
                    own.pop()
            if aside and at >= kept:
                change[begin] += 1
                change[token] -= 1
            kept = min(kept, at)

    for i, (tag, attributes, _) in enumerate(tokens):
        if not tag:
            continue
        if tag[0] == "/":
            name = tag[1:]
            at = last((name,))
            if at <= last(WITHIN.get(name, CELLS)):
                continue
            if name in INLINE and at < last(("",)):  # blocks inside it go on
                _, begin, aside = opened[at]
                if aside and at >= kept:
                    change[begin] += 1
                    change[i] -= 1
                opened[at] = (name, begin, False)
                places[name].pop()
            else:
                end(at, i)
            continue
        if tag in IMPLIED:
            limit = last(WITHIN.get(tag, CELLS))
            ended = [own[at] for own in (places[n] for n in IMPLIED[tag]) if (at := bisect_right(own, limit)) < len(own)]
            if ended:
                end(min(ended), i)
        if tag in EMPTY or attributes.rstrip().endswith("/"):
            continue
        if tag in ("html", "body", "main") or tag == "article" and not places[tag]:
            kept = len(opened) + 1
        places[tag].append(len(opened))
        if tag not in INLINE:
            places[""].append(len(opened))
        opened.append((tag, i, _aside(tag, attributes)))
    end(0, len(tokens))
    return [depth == 0 for depth in accumulate(change[:-1])]


def main_text(page: str | None, weights: dict[str, float]) -> str:
    tokens = _tokens(page or "")
    shown = _shown(tokens)
    low, high = _marked(tokens) or (0, 0)
    # Where the page marks its main text, tags within it say nothing against it.
    costs = [0.0 if low <= i < high else weights.get(t[0], 0.0) for i, t in enumerate(tokens)]
    begin, end = best_stretch([c if t[0] else float(s and len(t[2].split())) for t, s, c in zip(tokens, shown, costs)])
    blocks, line = [], []
    for (tag, _, text), s in zip(tokens[begin:end], shown[begin:end]):
        if not tag and s:
            line.append(text)
        elif tag and tag.lstrip("/") not in INLINE:
            blocks.append("".join(line))
            line = []
    blocks.append("".join(line))
    return " ".join(x for b in blocks if (x := " ".join(html.unescape(b).split())))


def _tag_counts(batches):
    inside, outside, sizes = Counter(), Counter(), Counter()
    for batch in batches:
        for page in batch.column(0).to_pylist():
            tokens = _tokens(page or "")
            if found := _marked(tokens):
                for i, (tag, _, text) in enumerate(tokens):
                    (inside if found[0] <= i < found[1] else outside)[tag] += 1 if tag else len(text.split())
                sizes["pages"] += 1
    tags = sorted(set(inside) | set(outside))
    yield pa.RecordBatch.from_pydict({
        "tag": pa.array([*tags, None], pa.string()), "inside": pa.array([*(inside[t] for t in tags), sizes["pages"]], pa.int64()), "outside": pa.array([*(outside[t] for t in tags), 0], pa.int64()),
    })


def tag_weights(pages: DataFrame, sample_rows: int = 2000) -> dict[str, float]:
    """Scores of tags, from at most ``sample_rows`` pages that mark their main text.

    A tag found only outside costs as many words as usually stand outside on a
    page, so no stretch gains by crossing it; one found inside costs nothing.
    Elements that only hold others (``GROUPS``) cost little wherever they stand.
    Without marked pages, the elements named above count as outside.
    """
    marks = pages.filter(F.col("html").rlike(r"(?i)<(article|main)\b"))
    chosen = saved(fixed_sample(marks.select("page_id"), "page_id", sample_rows), "marked-pages")
    rows = marks.join(F.broadcast(chosen.distinct()), "page_id", "left_semi").select("html").mapInArrow(_tag_counts, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside")).collect()
    count = {r[0]: (r[1], r[2]) for r in rows}
    marked, words_outside = count.pop(None, (0, 0))[0], count.pop("", (0, 0))[1]
    if not marked:
        return {f"{slash}{t}": -50.0 for t in (*ASIDE, "header", "li") for slash in ("", "/")}
    cost = 2.0 + 4.0 * words_outside / marked
    # Links and emphasis are part of prose, wherever the sample has them.
    costs = {**dict.fromkeys(INLINE, 2.0), **dict.fromkeys(GROUPS, 0.4)}  # a group of one word still gains
    return {tag: -costs.get(tag.lstrip("/"), cost) * max(0.0, 1 - 2 * i / (i + o)) for tag, (i, o) in count.items()}


def main_texts(pages: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; a null or
    empty page, and one without words, has an empty text."""
    weights = tag_weights(pages, sample_rows)

    def extract(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                text = pa.array([main_text(p, weights) for p in part.column(2).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), text], names=["page_id", "url", "text"])

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {key}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))

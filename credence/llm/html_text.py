"""Extract the main text of web pages by their line-block distribution.

A page is cut into lines where its markup breaks them. Markup is stripped and
each line weighs as many characters as it has text of its own: none for menus,
footers, adverts, forms and other furniture. Sums over a sliding window of
lines surge where a part of the article begins and dive where it ends; the text
between such points is kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from credence.llm.text import slices

# A comment, or a tag with its attributes; quoted attribute values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.S)
# Elements whose content is not text at all.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "canvas", "annotation", "annotation-xml"}
RAW_END = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in RAW}
# Elements that hold page furniture.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
# The same by class, id or role.
FURNITURE_NAMES = re.compile(
    r"""(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|footer|
    header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|replies|responses|sidebar|sponsored|sponsor|subscribe|toolbar|widget|complementary|contentinfo|alert|
    reader-?comments)(?=$|[\s_-])""",
    re.I | re.X,
)
# Names that furniture and parts of an article have alike; such a block is furniture if it is mostly links.
BROAD_NAMES = re.compile(r"(?:^|[\s_-])(?:related|search|share|sharing|social)(?=$|[\s_-])", re.I)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr",
    # Formulas
    "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mstyle", "mfrac", "msqrt", "mroot", "msub", "msup",
    "msubsup", "munder", "mover", "munderover", "mmultiscripts", "mpadded", "mphantom", "menclose", "mtable", "mtr", "mtd",
}
# Elements that may stay open: which tags end them, and the elements beyond which those have no effect.
BLOCKS = {
    "address", "article", "aside", "blockquote", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "dd", "dt", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
ENDED_BY = [
    ({"p"}, BLOCKS, None),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dd", "dt"}, {"dd", "dt"}, {"dl"}),
    ({"td", "th"}, {"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    ({"tr"}, {"tr", "tbody", "tfoot"}, {"table"}),
]
MAIN = {"article", "main"}
# Lines in a sliding window, and the characters in a window that make it part of an article.
WINDOW = 3
SURGE = 86


class Line:
    __slots__ = ("parts", "linked", "furniture", "main", "doubt")

    def __init__(self, furniture: bool, main: bool, doubt: int):
        self.parts, self.linked, self.furniture, self.main, self.doubt = [], 0, furniture, main, doubt

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def end_open(open_tags: list[tuple], name: str) -> None:
    """End the elements that the opening tag ``name`` ends, as browsers do."""
    for ended, enders, limits in ENDED_BY:
        if name in enders:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] in ended:
                    del open_tags[k:]
                    break
                # Without limits, only text-level elements are looked through.
                if open_tags[k][0] in limits if limits else open_tags[k][0] not in INLINE:
                    break


def page_lines(page: str) -> list[Line]:
    """Cut a page into lines at its block-level tags, noting which lie in furniture or in the main element."""
    # Name, in furniture, in the main element, and the number of the doubtful block around (0: none).
    open_tags: list[tuple[str, bool, bool, int]] = []
    furniture = main = linked = False
    doubt = doubts = 0
    lines, line, at = [], Line(False, False, 0), 0

    def add(text: str) -> None:
        if text:
            line.parts.append(text)
            if linked and not text.isspace():
                line.linked += len(text)

    while match := MARKUP.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not match[1] and not match[3].endswith("/"):
                end = RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "br":
            line.parts.append("\n")
            continue
        if name not in VOID:
            if match[1]:
                at_tag = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
                if at_tag is not None:
                    del open_tags[at_tag:]
            elif not match[3].endswith("/"):
                end_open(open_tags, name)
                furniture, main, doubt = open_tags[-1][1:] if open_tags else (False, False, 0)
                names = [" ".join(n) for n in NAMING.findall(match[3])] if match[3] else []
                named = any(map(FURNITURE_NAMES.search, names))
                if not doubt and name not in MAIN | {"body", "html"} and any(map(BROAD_NAMES.search, names)):
                    doubt = doubts = doubts + 1
                is_furniture = name in FURNITURE or (named and name not in MAIN | {"body", "html"})
                # An article's own header holds its headline.
                is_furniture &= not (name == "header" and main)
                open_tags.append((name, furniture or is_furniture, main or name in MAIN, doubt))
            furniture, main, doubt = open_tags[-1][1:] if open_tags else (False, False, 0)
            linked = any(t[0] == "a" for t in open_tags[-4:])
        if name not in INLINE or (furniture, doubt) != (line.furniture, line.doubt):
            lines.append(line)
            line = Line(furniture, main, doubt)
    add(page[at:])
    lines.append(line)
    if doubts:
        judge_doubtful(lines, doubts)
    return [x for x in lines if x.parts]


def judge_doubtful(lines: list[Line], doubts: int) -> None:
    """Make the lines of those doubtful blocks furniture whose text is mostly links."""
    own = [0] * (doubts + 1)
    for x in lines:
        own[x.doubt] += sum(len(part) for part in x.parts if not part.isspace()) - 2 * x.linked
    for x in lines:
        x.furniture |= x.doubt > 0 and own[x.doubt] < 0


def surges(weights: np.ndarray, surge: int, window: int = WINDOW) -> list[tuple[int, int]]:
    """First and end line of each stretch whose window sums stay above zero and reach ``surge`` somewhere.

    A stretch begins where text sets in and ends where ``window`` lines in a row
    have none. If none reaches ``surge``, the heaviest one is returned.
    """
    with_text = np.flatnonzero(weights)
    if not len(with_text):
        return []
    parts = np.split(with_text, np.flatnonzero(np.diff(with_text) > window) + 1)
    sums = np.convolve(weights, np.ones(window, dtype=np.int64))
    high = [part for part in parts if sums[part[0] : part[-1] + 1].max() >= surge]
    high = high or [max(parts, key=lambda part: weights[part].sum())]
    return [(int(part[0]), int(part[-1]) + 1) for part in high]


def main_text(page: str | None) -> str:
    """The article of one page: its blocks in page order, joined by an empty line; "" if there is none."""
    lines = [x for x in page_lines(page or "") if not x.furniture]
    # A page that marks its article leaves only those lines to weigh, and any text there is a surge.
    marked = any(x.main for x in lines)
    texts = [(x.text(), x.linked) for x in lines if x.main or not marked]
    texts = [(t, linked) for t, linked in texts if t]
    if not texts:
        return ""
    weights = np.array([len(t) if marked or 2 * linked <= len(t) else 0 for t, linked in texts], dtype=np.int64)
    return "\n\n".join(t for start, end in surges(weights, 1 if marked else SURGE) for t, _ in texts[start:end])


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep``, ``text`` (the page's main text) and ``n_chars`` (its code points), one row per page.

    Null and empty pages have the text "". Broken markup is read as far as it
    can be: a tag that never closes is text, a comment that never closes ends
    the page.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            text = pa.array([main_text(p) for p in batch.column(html_col).to_pylist()], pa.string())
            n_chars = pc.utf8_length(text).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), text, n_chars], [*keep, "text", "n_chars"])

    kept = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return pages.select(*keep, html_col).mapInArrow(extract, f"{kept}, text string, n_chars long")

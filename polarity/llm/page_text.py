"""Main text of web pages, selected by tag-path ratios.

Every block of text has a path of tags from the root.  Text length and punctuation are
summed over each path of a page and multiplied.  The best path leads to the element that
holds the article, and every block in there is main text, however short.  On pages without
an ``article`` or ``main`` element so are blocks elsewhere whose path, smoothed with the paths
beside it in the same container, reaches a share of the page's best score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame

from polarity.llm.arrow import small_batches

#: Elements whose text runs on with the text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
    "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold main text.
EXCLUDED = frozenset(
    "aside button canvas datalist dialog embed footer head header iframe map menu nav "
    "noscript object script select style svg template textarea".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names in a class, id or role that mark text beside the article, as a part of a longer name
#: or, for those that articles have too, alone or with a word for the page.
ASIDE = re.compile(
    r"(?<![^\s])(?!(?:has|no|with|without)[-_])(?:(?:\S*[^a-z\s])?(?:ads?|advert[a-z]*|breadcrumbs?|"
    r"comments?|consent|cookies?|disqus|login|masthead|menu|modal|nav[a-z]*|newsletter|notices?|"
    r"outbrain|popup|promo[a-z]*|related|repl(?:y|ies)|responses|share|sharing|sidebar|signup|skip|"
    r"social|sponsor[a-z]*|subscribe|taboola|toc|toolbar|widget)(?![a-z])"
    r"|(?:(?:site|page|global|main|top|blog)[-_]?)?(?:banner|footer|header)(?!\S))")
#: An open element of the first kind ends where one of the second starts.
ENDS_WITH = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split())
#: Most open elements, so that broken pages take no more than their length in time.
DEEPEST = 512
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")
#: Share of the best path's score from which a path outside the article counts as content.
THRESHOLD = 0.1


@dataclass(frozen=True)
class _Open:
    """An open element: its step in a path, its number and the side parts that it lies in."""

    tag: str
    step: str
    number: int
    beside: tuple[int, ...]
    excluded: bool


@dataclass(frozen=True)
class _Block:
    """A run of text, with the steps and the numbers of the elements around it."""

    path: tuple[str, ...]
    numbers: tuple[int, ...]
    beside: tuple[int, ...]
    text: str


class _Blocks(HTMLParser):
    """Collects the blocks of text outside the excluded elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Open] = []
        self.text: list[str] = []
        self.blocks: list[_Block] = []
        self.elements = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self.flush()
            return
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        excluded = tag in EXCLUDED or any(k == "hidden" or (k, v) == ("aria-hidden", "true")
                                          for k, v in attrs)
        aside = tag == "form" or bool(
            named and tag not in HEADINGS and tag not in ("html", "body", "main", "article")
            and ASIDE.search(named.lower()))
        around = self.stack[-1] if self.stack else None
        # Within a part that may go, inline elements are kept count of too, to find its end.
        if tag in INLINE and not (excluded or aside) and not (
                around and around.tag in INLINE):
            return
        if tag not in INLINE or excluded or aside:
            self.flush()
        while self.stack and (tag in ENDS_WITH.get(self.stack[-1].tag, ())
                              or self.stack[-1].tag == "p" and tag in ENDS_PARAGRAPH):
            self.stack.pop()
        if tag == "body":
            self.stack = [entry for entry in self.stack if entry.tag == "html"]
        del self.stack[DEEPEST - 1:]  # what lies deeper becomes a neighbour, as in browsers
        around = self.stack[-1] if self.stack else None
        self.elements += 1
        beside = around.beside if around else ()
        self.stack.append(_Open(
            tag, f"{tag}.{named}" if named and tag in ("div", "section") else tag, self.elements,
            (*beside, self.elements) if aside else beside,
            excluded or bool(around and around.excluded)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at].tag == tag:
                self.flush()
                del self.stack[at:]
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def flush(self) -> None:
        """End the current block."""
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text and not (self.stack and self.stack[-1].excluded):
            self.blocks.append(_Block(tuple(entry.step for entry in self.stack),
                                      tuple(entry.number for entry in self.stack),
                                      self.stack[-1].beside if self.stack else (), text))


def _without_asides(blocks: list[_Block]) -> list[_Block]:
    """Leave out forms and parts with the name of a side part.

    One that holds most of the page's text and its top heading or main element is a wrapper
    and stays.  So do all of them where nothing else has text.
    """
    total = sum(len(block.text) for block in blocks)
    held: Counter = Counter()
    leading = set()
    for block in blocks:
        held.update(dict.fromkeys(block.beside, len(block.text)))
        if {"h1", "main"} & set(block.path):
            leading.update(block.beside)
    wrappers = {part for part in leading if 2 * held[part] > total}
    return [block for block in blocks if wrappers.issuperset(block.beside)] or blocks


def _article(blocks: list[_Block], best: tuple[str, ...]) -> int | None:
    """Number of the outermost ``article``, else ``main``, with the most text on the best path."""
    for tag in ("article", "main"):
        if tag in best:
            held: Counter = Counter()
            for block in blocks:
                if block.path == best:
                    held[block.numbers[best.index(tag)]] += len(block.text)
            return held.most_common(1)[0][0]
    return None


def _container(best: tuple[str, ...], headings: list[tuple[str, ...]]) -> tuple[str, ...]:
    """Path of the lowest element around the best path and all top headings.

    Pages without a heading have the article in a part of the body.
    """
    if headings:
        return commonprefix([best, *headings])
    body = sum(step in ("html", "body") for step in best)
    return best[:body] + tuple(step for step in best[body:body + 1]
                               if step.split(".")[0] in ("div", "section"))


def main_text(html: str | None) -> str:
    """The page's article text, blocks in page order joined by one space; empty if none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks = _without_asides(parser.blocks)
    length: dict[tuple, int] = defaultdict(int)
    marks: dict[tuple, int] = defaultdict(int)
    around: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    for block in blocks:
        length[block.path] += len(block.text)
        marks[block.path] += 1 + len(PUNCTUATION.findall(block.text))
    best = max(length, key=lambda path: length[path] * marks[path], default=())
    article = _article(blocks, best)
    if article is not None:
        return " ".join(block.text for block in blocks if article in block.numbers)
    for path in length:
        for beside in {path, path[:-1]}:
            around[beside][0] += length[path]
            around[beside][1] += marks[path]
    # A heading has little text of its own but stands beside the paragraphs of its container.
    score = {path: max(length[path] * marks[path], around[path[:-1]][0] * around[path[:-1]][1],
                       around[path][0] * around[path][1]) ** 0.5 for path in length}
    least = THRESHOLD * max(score.values(), default=0)
    container = _container(best, [path for path in length if path[-1:] == ("h1",)])
    return " ".join(block.text for block in blocks
                    if block.path[:len(container)] == container or score[block.path] >= least)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every page.

    Reads ``page_id``, ``url`` and the whole ``html``; null and empty pages have an empty
    text.  Repeated rows are extracted each.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    return (pages.select("page_id", "url", "html")
            .mapInArrow(extract, "page_id long, url string, text string"))

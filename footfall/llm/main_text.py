"""Main text of web pages by tag-path ratios.

Text that belongs together sits under the same path of tags.  For every path from the root to
a text the mean length and punctuation of its texts are taken; both are smoothed over the
page, fused into one score and cut at a threshold.  The texts above it are content wherever
they stand, and so is all else in the elements that hold them, with the headings and sentences
next to these.  What the markup calls something else is left out: menus, adverts, forms,
comments and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: A score counts as content from this share of the page's mean score on.
THRESHOLD = 0.5
SMOOTHING = np.array([1, 2, 1]) / 4

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp noembed noframes".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr""".split())
#: Elements that hold other blocks, so that one of them can be the article or a part of it.
HOLDERS = set("html body main article section div td center table tbody tr".split())
#: An opening tag closes an open element of the tags named, unless one of HOLDERS lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

NOT_CONTENT = set("""head script style noscript template nav menu aside footer form fieldset button select textarea iframe object svg
    canvas audio video dialog""".split())
NOT_CONTENT_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Words in class names and ids that say what an element is if not part of the article.  They count
#: only where FRAME_WORDS make up the rest of the name: related-links is a widget, related-work a topic.
NOT_CONTENT_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation
    breadcrumb breadcrumbs sidebar footer masthead topbar toolbar notice notices cookie cookies consent gdpr popup modal overlay comment comments
    disqus respond replies newsletter subscribe signup login share sharing social related recommended recommendations widget pagination pager
    copyright disclaimer""".split())
FRAME_WORDS = set("""site page global top bottom left right upper lower primary secondary inner outer box bar container wrapper wrap area block
    list item items section group panel unit slot row column col line link links icon icons button buttons header title heading posts articles
    stories form window x main""".split())
#: Readers' comments are never part of the article, whoever else the name mentions.
COMMENT_WORDS = set("comment comments disqus respond replies".split())
COMMENT_FRAME = FRAME_WORDS | set("user users reader readers visitor visitors post article entry blog content".split())
#: In an article these are taken at their word only if most of the text is links: a table of dishes is a menu, too.
LINK_WORDS = set("menu nav navbar navigation breadcrumb breadcrumbs topbar toolbar pagination pager".split())
CONTENT_WORDS = set("content article post entry story main body text has with without no".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE = re.compile(r"""[.!?…。！？]["'”’»)\]]*$""")
_PUNCTUATION = re.compile(r"[,.;:!?。，、；：！？]")


class Page:
    """The elements of a page and its blocks of text, with what each lies in."""

    def __init__(self, html: str):
        self.tag, self.parent, self.path, self.dropped = [""], [0], [0], [False]
        self.blocks: list[tuple[int, str]] = []
        #: Elements whose name may mislead, with the name; their text tells once it is known.
        self._doubtful: dict[int, str] = {}
        self._links, self._linked = [], 0
        self._paths: dict[tuple[int, str], int] = {}
        self._open, self._opened, self._said = [0], {}, []
        at = 0
        while m := _MARKUP.search(html, at):
            self._say(html[at:m.start()])
            at = m.end()
            if not (tag := (m[2] or "").lower()):
                continue
            if m[1]:
                self._close(tag)
            else:
                self._start(tag, m[3])
                if tag in RAW:
                    end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                    at = end.start() if end else len(html)
        self._say(html[at:])
        self._end_block()
        self._settle_doubts()

    def _say(self, text: str) -> None:
        self._said.append(text)
        if self._opened.get("a"):
            self._linked += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE and tag != "br":
            self._end_block()
            self._close_before(CLOSES.get(tag, set()) | {"p"})
        elif tag == "br":
            self._said.append(" ")
        if tag in VOID:
            return
        above = self._open[-1]
        self.tag.append(tag)
        self.parent.append(above)
        key = self.path[above], tag
        self.path.append(self.path[above] if tag in INLINE else self._paths.setdefault(key, len(self._paths) + 1))
        self.dropped.append(self.dropped[above] or self._is_other(tag, attributes))
        if self.dropped[-1] and not self.dropped[above]:
            self._end_block()
        self._open.append(len(self.tag) - 1)
        self._opened[tag] = self._opened.get(tag, 0) + 1

    def _is_other(self, tag: str, attributes: str) -> bool:
        """Whether the tag, role or names of an element that begins say that it isn't part of the article.

        Where a name may mislead, the element is kept in doubt until all its text is known.
        """
        inside = bool(self._opened.get("article") or self._opened.get("main"))
        if tag in NOT_CONTENT or tag == "header" and not inside:
            return True
        if tag in ("html", "body", "main") or "=" not in attributes:
            return False
        for kind, *values in _NAMES.findall(attributes):
            names = "".join(values)
            if kind.lower() == "role":
                if names.lower() in NOT_CONTENT_ROLES:
                    return True
                continue
            words = [[w.lower() for w in _WORDS.findall(name)] for name in names.split()]
            of_id = kind.lower() == "id"
            if of_id and (tag in HEADINGS or any(self._opened.get(h) for h in HEADINGS)):
                continue  # made from the heading
            if any(COMMENT_WORDS.intersection(w) and (COMMENT_WORDS | COMMENT_FRAME).issuperset(w) for w in words):
                return True
            other = [w for w in words if NOT_CONTENT_WORDS.intersection(w) and (NOT_CONTENT_WORDS | FRAME_WORDS).issuperset(w)]
            if other and not any(CONTENT_WORDS.issuperset(w) for w in words if w):
                if tag in INLINE or not (of_id or inside and all((LINK_WORDS | {"banner"}).intersection(w) for w in other)):
                    return True
                self._doubtful[len(self.tag) - 1] = names
        return False

    def _settle_doubts(self) -> None:
        """Drop the doubtful elements whose text bears out their name.

        An element is kept if it begins with a heading of that name, as generated ids do; in an
        article also if it holds the title, or bears the name of a menu and isn't mostly links.
        """
        if not self._doubtful:
            return
        inside, nearest = [False] * len(self.tag), [0] * len(self.tag)  # the innermost doubtful element about each
        for element, above in enumerate(self.parent):
            inside[element] = self.tag[element] in ("article", "main") or inside[above]
            nearest[element] = element if element in self._doubtful else nearest[above]
        size, links, title = ([0] * len(self.tag) for _ in range(3))
        first = [len(self.blocks)] * len(self.tag)
        for i, (element, text) in enumerate(self.blocks):
            holder = nearest[element]
            size[holder] += len(text)
            links[holder] += self._links[i]
            title[holder] |= self.tag[self._block_element(element)] == "h1"
            first[holder] = min(first[holder], i)
        other = set()
        for element in sorted(self._doubtful, reverse=True):
            holder, name = nearest[self.parent[element]], self._doubtful[element]
            for part in (size, links):
                part[holder] += part[element]
            title[holder], first[holder] = title[holder] | title[element], min(first[holder], first[element])
            begins, text = self.blocks[first[element]] if first[element] < len(self.blocks) else (0, "")
            named = self._is_heading(begins) and _letters(text) in (_letters(name), _letters(name).rstrip("0123456789")) and _letters(text)
            of_links = LINK_WORDS.intersection(w.lower() for w in _WORDS.findall(name))
            if not (named or inside[element] and (title[element] or of_links and 2 * links[element] < size[element])):
                other.add(element)
        gone = self._inside(other) if self.blocks else []
        self.blocks = [b for b, g in zip(self.blocks, gone) if not g]

    def _close_before(self, tags: set[str]) -> None:
        for element in reversed(self._open[1:]):
            if self.tag[element] in tags:
                self._close(self.tag[element])
                return
            if self.tag[element] not in INLINE:
                return

    def _close(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        while self._opened.get(tag):
            element = self._open[-1]
            if self.dropped[element] and not self.dropped[self.parent[element]]:
                self._end_block()
            self._open.pop()
            self._opened[self.tag[element]] -= 1
            if self.tag[element] == tag:
                return

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._said)).split())
        self._said = []
        if text and not self.dropped[self._open[-1]]:
            self.blocks.append((self._open[-1], text))
            self._links.append(self._linked)
        self._linked = 0

    def well_scored(self) -> np.ndarray:
        """Whether the fused length and punctuation ratio of a block's tag path reaches the threshold, both smoothed over the page and as it is."""
        paths = np.array([self.path[e] for e, _ in self.blocks])
        size = np.array([len(t) for _, t in self.blocks], float)
        marks = np.array([len(_PUNCTUATION.findall(t)) for _, t in self.blocks], float)
        texts = np.bincount(paths)[paths]
        ratios = [np.bincount(paths, x)[paths] / texts for x in (size, marks)]
        length, punctuation = (np.convolve(np.pad(r, 1, mode="edge"), SMOOTHING, "valid") for r in ratios)
        score = length * (1 + punctuation)
        well = score >= THRESHOLD * score.mean()
        alone = well & (ratios[0] * (1 + ratios[1]) >= THRESHOLD * score.mean())  # without short neighbours of long texts
        return alone if alone.any() else well

    def content(self) -> list[str]:
        """The blocks that make up the main text."""
        well = self.well_scored()
        size = np.array([len(t) for _, t in self.blocks])
        for wanted in ("article", "main"):
            taken = self._inside({e for e, tag in enumerate(self.tag) if tag == wanted})
            if taken.any() and 2 * size[taken & well].sum() >= size[well].sum():
                # what scores well beside them belongs to the text too, with all that its own holder has
                around = self._above(e for e, tag in enumerate(self.tag) if tag == wanted)
                beside = {self.blocks[i][0] for i in np.flatnonzero(well & ~taken)}
                taken |= well | self._inside({self._holder(e, around) for e in beside - around})
                break
        else:
            taken = self._inside({self._smallest_with(well)})
        return [text for (_, text), t in zip(self.blocks, self._with_neighbours(taken)) if t]

    def _inside(self, elements: set[int]) -> np.ndarray:
        """Whether each block lies in one of the elements."""
        inside = [False] * len(self.tag)
        for element, above in enumerate(self.parent):
            inside[element] = element in elements or inside[above]
        return np.array([inside[e] for e, _ in self.blocks])

    def _above(self, elements: Iterable[int]) -> set[int]:
        """All elements that hold one of those given."""
        found = {0}
        for element in elements:
            while (element := self.parent[element]) not in found:
                found.add(element)
        return found

    def _holder(self, element: int, around: set[int]) -> int:
        """The innermost of HOLDERS about an element, or the outermost element below ``around`` if that comes first."""
        while self.tag[element] not in HOLDERS and self.parent[element] not in around:
            element = self.parent[element]
        return element

    def _smallest_with(self, well: np.ndarray) -> int:
        """The smallest of HOLDERS that has all well-scored blocks."""
        held = np.bincount([e for e, _ in self.blocks], well, len(self.tag))
        for element in range(len(self.tag) - 1, 0, -1):
            held[self.parent[element]] += held[element]
        return max(e for e, tag in enumerate(self.tag) if not e or tag in HOLDERS and held[e] == held[0])

    def _with_neighbours(self, taken: np.ndarray) -> np.ndarray:
        """Add the headings and sentences directly beside the blocks taken, and the heading that stands above them all."""
        heading = np.array([self._is_heading(e) for e, _ in self.blocks])
        said = np.array([bool(_SENTENCE.search(t)) for _, t in self.blocks])
        taken, first = taken.copy(), int(taken.argmax())
        above = self._above([self.blocks[first][0]])
        for i in range(first - 1, -1, -1):
            if heading[i] and self.parent[self._block_element(self.blocks[i][0])] in above:
                taken[i:first] |= (heading | said)[i:first]
                break
        for i in range(len(taken) - 2, -1, -1):
            taken[i] |= taken[i + 1] and (heading[i] or said[i])
        for i in range(1, len(taken)):
            taken[i] |= taken[i - 1] and (said[i] or heading[i] and said[i + 1:i + 2].any())
        return taken

    def _block_element(self, element: int) -> int:
        while self.tag[element] in INLINE:
            element = self.parent[element]
        return element

    def _is_heading(self, element: int) -> bool:
        return self.tag[self._block_element(element)] in HEADINGS


def _letters(text: str) -> str:
    return "".join(c for c in text.lower() if c.isalnum())


def main_text(html: str | None) -> str:
    """The article of a page, one line a block; empty for a null, empty or textless page."""
    page = Page(html or "")
    if not page.blocks:
        return ""
    return "\n".join(page.content())


def extract(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Replace the column ``html`` by the page's main text; rows, repeats and other columns stay."""
    kept = [f for f in pages.schema if f.name not in (html, into)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(x.as_py()) for x in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), found], [*(f.name for f in kept), into])

    return pages.mapInArrow(run, StructType([*kept, StructField(into, StringType())]))

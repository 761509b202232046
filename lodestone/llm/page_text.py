"""Main text of web pages by two passes over their text blocks.

The first pass decides a block by where it stands in the markup, its share of linked text, its length and its
share of stop words, which does not count on pages in other languages. Blocks too short to judge stay open; the second
pass gives them the label of the nearest decided blocks of the same section.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestone.llm.batches import text_slices

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by can do for from had has have he her his i if in is it its not of on or our she
so that the their them there they this to was we were what when which who will with would you your
als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einen einer er es für hat ich im ist
mit nach nicht noch nur oder sich sie sind um und uns von vor war wie wir wird zu zum zur über
au aux avec ce ces dans de du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui
sa se ses son sont sur un une vous
al como con del el ella entre era ese esta este fue hay las lo los más me muy no para pero por se si sin su sus
también una y ya
""".split())

#: Elements without text of the page, and those whose text is never an article's.
SILENT = "script|style|noscript|template|iframe|svg|canvas|object|textarea|select|title"
ASIDE = frozenset("nav footer aside button menu dialog label fieldset legend datalist".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td
tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is left out of the block that they stand in.
MUTED = ASIDE - BLOCKS
#: Words of class, id and role that mark menus, adverts, notices, comments and the like.
ASIDE_NAMES = frozenset("""advert adverts advertisement advertising breadcrumb breadcrumbs comment comments cookie
cookies disqus footer gdpr menu nav navbar navigation newsletter pagination popup sidebar toolbar widget""".split())
#: Words that do so only by themselves or beside words for parts of a page: "share-buttons", but not "share-price".
PART_ASIDE_NAMES = frozenset("""ad ads alert banner consent modal notice pager promo promotion related respond share
sharing social sponsor sponsored subscribe""".split())
PART_NAMES = frozenset("""area articles bar block body bottom box button buttons card container content form group icons
inner items left links list media outer panel posts right row section slot stories top unit wrap wrapper""".split())
#: Words that make a name tell of a page's layout: "has-sidebar", "comments-open".
LAYOUT_NAMES = frozenset("closed disabled enabled has no open with without".split())

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{SILENT})\b[^<>]*>.*?(?:</(?P=silent)\s*>|\Z)|<[!?][^<>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<names>(?:[^<>\"']++|\"[^<\"]*\"|'[^<']*')*+|[^<>]*)>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TARGET = re.compile(r"(?<![^\s\"'/])href\s*=", re.I)
LETTERS = re.compile(r"[a-z]+")

SHORT, STOP_SHARE, LINK_SHARE = 70, 0.15, 0.5
#: Where no more of a page's long blocks hold function words, its language is taken as unknown.
KNOWN_SHARE = 0.1


@dataclass
class Block:
    """A run of text between block elements; ``section`` is true inside an article element."""

    text: str
    linked: int
    aside: bool
    section: bool
    heading: bool

    def stop_words(self) -> bool:
        """Whether enough of the words are known function words."""
        words = self.text.lower().split()
        return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words)

    def decided(self, known: bool = True) -> bool | None:
        """True for main text, false for the rest, None where the block is too short to tell.

        ``known`` tells whether the page is in a language whose function words are known.
        """
        if self.aside or self.linked > LINK_SHARE * len(self.text):
            return False
        if self.heading or len(self.text) < SHORT:
            return None
        return self.section or not known or self.stop_words()


def _is_aside(name: str, in_article: bool) -> bool:
    """Whether one class, id or role names something beside the main text."""
    words = set(LETTERS.findall(name))
    if words & LAYOUT_NAMES:
        return False
    return bool(words & ASIDE_NAMES or words & PART_ASIDE_NAMES and words <= PART_ASIDE_NAMES | PART_NAMES
                or not in_article and words & {"header", "masthead"})


def _marks(tag: str, names: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether an element sets its content aside, whether it does unless it wraps the main text, and whether it opens
    an article. An article with the name of a comment is one."""
    if tag in ("html", "body", "main"):
        return False, False, tag == "main"
    found = [n for m in NAMES.finditer(names) for n in (m[1] or m[2] or m[3] or "").lower().split()] if names else []
    if tag == "article":
        comment = any(_is_aside(n, True) and "comment" in n for n in found)
        return False, comment, not comment
    certain = tag in ASIDE or tag == "header" and not in_article
    return certain, not certain and (tag == "form" or any(_is_aside(n, in_article) for n in found)), False


def _set_wrapped_aside(found: list[Block], wrappers: list[tuple[int, int]]) -> None:
    """Set aside the blocks of the wrappers ``(first, stop)``, but for those that hold all the page has to say.

    Something must be left outside: a block of an article, a heading, or a text long enough to be judged as main text.
    Where nothing is, the largest wrappers are spared, as few as will do.
    """
    wrappers = sorted(wrappers, key=lambda w: w[0] - w[1])
    says = [not b.aside and b.linked <= LINK_SHARE * len(b.text) and (b.section or b.heading or b.decided() is True) for b in found]

    def covered(spared: int) -> list[bool]:
        change = [0] * (len(found) + 1)
        for first, stop in wrappers[spared:]:
            change[first] += 1
            change[stop] -= 1
        return [depth > 0 for depth in accumulate(change[:-1])]

    few, many = 0, len(wrappers)
    while few < many:  # sparing more leaves more outside
        middle = (few + many) // 2
        if any(s and not c for s, c in zip(says, covered(middle))):
            many = middle
        else:
            few = middle + 1
    if few == len(wrappers) and not any(says):
        few = 0 if any(not (b.aside or c) for b, c in zip(found, covered(0))) else few
    for block, c in zip(found, covered(few)):
        block.aside = block.aside or c


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single."""
    out: list[Block] = []
    stack: list[tuple[str, bool, bool, int | None]] = []
    wrappers: list[tuple[int, int]] = []
    open_tags: Counter = Counter()
    parts: list[str] = []
    linked = aside = article = 0
    link: int | None = None  # number of open elements around the open link
    heading = False

    def flush() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            out.append(Block(text, linked, aside > 0, article > 0, heading))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not any(open_tags[t] for t in MUTED):
            parts.append(text := html.unescape(raw))
            if link is not None:
                linked += len("".join(text.split()))

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in BLOCKS:
            flush()
            heading = tag[0] == "h" and tag[1:].isdigit() and not token["end"]
        elif tag == "br":
            parts.append(" ")
        if not tag or tag in VOID:
            continue
        if tag == "a":  # links do not nest, and an anchor without a target is none
            link = len(stack) if not token["end"] and TARGET.search(token["names"]) else None
        elif not token["end"]:
            set_aside, wraps, opens = _marks(tag, token["names"], article > 0)
            stack.append((tag, set_aside, opens, len(out) if wraps else None))
            open_tags[tag] += 1
            aside, article = aside + set_aside, article + opens
        elif open_tags[tag]:
            while True:
                last, set_aside, opens, first = stack.pop()
                if first is not None:
                    wrappers.append((first, len(out)))
                open_tags[last] -= 1
                aside, article = aside - set_aside, article - opens
                if last == tag:
                    break
            if link is not None and len(stack) < link:
                link = None
    add(page[at:])
    flush()
    wrappers += [(first, len(out)) for *_, first in stack if first is not None]
    _set_wrapped_aside(out, wrappers)
    return out


def main_text(page: str) -> str:
    """The blocks of the main text, joined by an empty line."""
    found = blocks(page)
    long = [b.stop_words() for b in found if b.decided(known=False)]
    first = [b.decided(known=sum(long) > KNOWN_SHARE * len(long)) for b in found]
    after: list[tuple[int, bool] | None] = [None] * len(found)
    near = None
    for i in range(len(found) - 1, -1, -1):
        if i + 1 < len(found) and found[i].section != found[i + 1].section:
            near = None
        near = near if first[i] is None else (i, first[i])
        after[i] = near
    kept, before = [], None
    for i, block in enumerate(found):
        if i and block.section != found[i - 1].section:
            before = None
        label = first[i]
        if label is None:
            sides = [s for s in (before, after[i]) if s and (s[1] or not block.section)]
            # A heading belongs to what follows; of two equally near blocks the main text wins.
            sides = [after[i]] if block.heading and after[i] in sides else sides
            alone = (0, not block.section and True in first)
            label = not min(((abs(i - at), not good) for at, good in sides), default=alone)[1]
        else:
            before = (i, label)
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract(page: Column) -> Column:
    """Main text of an HTML page; empty where it has none, also for a null page."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for a, b in text_slices(pages) for p in pages[a:b].to_pylist()], pa.string())

    return texts(F.coalesce(page, F.lit("")))

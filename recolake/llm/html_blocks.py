"""Parse a web page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

# HTML elements grouped by role. All others are treated as inline.
VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
PROSE_TAGS = {
    *"p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address".split(),
    *"figure figcaption table caption thead tbody tfoot tr th details summary".split(),
}
CONTAINER_TAGS = {
    *"main article section div center td".split(),
    *"form header footer nav aside dialog menu".split(),
}
IGNORED_TAGS = {
    *"noscript template svg canvas iframe object audio video".split(),
    *"button label select".split(),
}

# Keywords in a tag, class, id or role that indicate boilerplate or article content.
COMMENT_WORDS = {*"comment comments reply replies".split()}
BOILERPLATE_WORDS = {
    *"nav navbar navigation menu breadcrumb breadcrumbs pager pagination search".split(),
    *"header masthead banner footer contentinfo aside sidebar complementary widget related".split(),
    *"notice cookie cookies consent alert dialog modal popup newsletter subscribe".split(),
    *"ad ads advert adverts advertisement promo sponsor sponsored share social".split(),
    *COMMENT_WORDS,
}
ARTICLE_WORDS = {*"article main content entry post story".split()}
# Names containing one of these (e.g. has-sidebar) describe the page and do not mark boilerplate.
QUALIFYING_WORDS = {*"has with no without layout category tag".split()}

# Path weight multipliers for names made up entirely of boilerplate keywords, and for forms.
# Forms are penalized less because they can also wrap a whole page.
BOILERPLATE_WEIGHT = 1 / 16
FORM_WEIGHT = 1 / 4

_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Every alternative can also stop at end of input, so malformed markup is parsed in linear time.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class DomContext(NamedTuple):
    """An element's position in the DOM and the state inherited from its ancestors.

    ``path`` identifies the chain of block tags and their classes from the root. ``container``
    identifies the nearest element that groups blocks, and ``outer`` its parent container.
    ``named`` is set if the container has a class or is an ``<article>`` or ``<main>``.
    ``article`` is 1 inside an element with an article keyword, and 2 inside an ``<article>``.
    ``weight`` is below 1 if names on the path suggest boilerplate, and ``part`` identifies the
    nearest element with such a name. ``heading`` is the level of the enclosing heading.
    """

    tag: str = ""
    path: int = 0
    container: int = 0
    outer: int = 0
    named: bool = False
    article: int = 0
    weight: float = 1.0
    part: int = 0
    heading: int = 0
    link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """The text between two block tags, with its link character count and DOM context."""

    text: str
    link_chars: int
    place: DomContext


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [DomContext()]
        self._open_tags = Counter()
        self._paths: dict[tuple, int] = {}
        self._containers = count(1)
        self._pieces: list[str] = []
        self._link_chars = 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in VOID_TAGS:
            self._pieces += [" "] * (tag in ("br", "hr"))
        elif tag not in ("html", "head", "body"):
            if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
                self.close("p")
                while (parent_tag := self._open[-1].tag) in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    self.close(parent_tag)
            self._open.append(self._place(tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            current_tag = self._open[-1].tag
            if current_tag != tag and (
                current_tag in PROSE_TAGS or current_tag in CONTAINER_TAGS
            ):
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if current_tag == tag:
                break

    def add_text(self, data: str) -> None:
        if data and not self._open[-1].unseen:
            self._pieces.append(data := unescape(data))
            self._link_chars += len(data.strip()) * self._open[-1].link

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._open[-1])
            )
        self._pieces, self._link_chars = [], 0

    def _place(self, tag: str, attributes: dict[str, str]) -> DomContext:
        parent = self._open[-1]
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        updates = {
            "tag": tag,
            "unseen": bool(parent.unseen or is_hidden or tag in IGNORED_TAGS),
        }
        if tag not in PROSE_TAGS and tag not in CONTAINER_TAGS:
            return parent._replace(**updates, link=parent.link or "href" in attributes)

        path_key = parent.path, tag, attributes.get("class")
        updates["path"] = self._paths.setdefault(path_key, len(self._paths) + 1)
        updates["heading"] = parent.heading or _HEADING_LEVELS.get(tag, 0)
        # Ignore ids on headings and paragraphs: they are anchors derived from the text.
        name_attrs = (
            ("class", "id", "role") if tag in CONTAINER_TAGS else ("class", "role")
        )
        names = " ".join(filter(None, map(attributes.get, name_attrs))).split()
        is_article = not ARTICLE_WORDS.isdisjoint([tag, *names])
        weight = min(
            _name_weight(name, parent.article == 2, is_article)
            for name in [tag, *names]
        )
        # Reset the weight at <main>: a page has only one, so its ancestors are just wrappers.
        updates["weight"] = 1.0 if tag == "main" else parent.weight * weight
        updates["part"] = next(self._containers) if weight < 1 else parent.part
        # Inside an article, these tags mark subsections and do not start a new container.
        subsection_tags = [set(), {"section"}, CONTAINER_TAGS - {"article"}][
            parent.article
        ]
        if tag in CONTAINER_TAGS - subsection_tags:
            words = {tag, *map(str.lower, _NAME_WORDS.findall(" ".join(names)))}
            has_article_hint = not words.isdisjoint(ARTICLE_WORDS)
            updates |= {
                "container": next(self._containers),
                "outer": parent.container,
                "named": "class" in attributes or tag in ("article", "main"),
                "article": (
                    2 if tag == "article" else int(parent.article or has_article_hint)
                ),
            }
        return parent._replace(**updates)


def _name_weight(name: str, in_article: bool, is_article: bool) -> float:
    """Return a path weight that decreases with the name's fraction of boilerplate keywords."""
    words = {word.lower() for word in _NAME_WORDS.findall(name)}
    # An article's header contains its headline, so it is not boilerplate.
    exempt_words = (
        {"header"} if in_article or words & (ARTICLE_WORDS - {"main"}) else set()
    )
    if (
        not (hints := words & BOILERPLATE_WORDS - exempt_words)
        or words & QUALIFYING_WORDS
    ):
        return FORM_WEIGHT if name == "form" else 1.0
    # Text ratios cannot tell user comments from an article, so one keyword gets the full penalty.
    if hints & COMMENT_WORDS and not is_article:
        return BOILERPLATE_WEIGHT
    return BOILERPLATE_WEIGHT ** ((len(hints) / len(words)) ** 3)


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    html = _OVERLONG_REFERENCE.sub("\ufffd", html)
    offset = 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[offset : match.start()])
        offset = match.end()
        tag = (match["tag"] or "").lower()
        raw_attrs = match["rest"]
        if match["end"]:
            parser.close(tag)
        elif tag and not (tag in IGNORED_TAGS and raw_attrs.endswith("/")):
            attributes = _ATTRIBUTE.findall(raw_attrs)
            parser.open(
                tag, {name.lower(): value.strip("\"'") for name, value in attributes}
            )
    parser.add_text(html[offset:])
    parser.end_block()
    return parser.blocks

"""Parse an HTML page into its DOM leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import count

# HTML elements, grouped by how they affect surrounding and enclosed text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_PAGE_LEVEL_TAGS = frozenset(["html", "head", "body"])
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Maps each semantic role to the tag names and class, id or role keywords that indicate it.
ROLE_KEYWORDS = {
    "comments": "comment comments commentlist discussion reply replies respond responses",
    "advert": "ad ads adv advert advertisement advertising adsense promo sponsor sponsored",
    "notice": "alert announcement consent cookie cookies dialog gdpr modal notice popup",
    "form": "form login newsletter search signup subscribe subscription",
    "related": "popular recommended related share sharing social tags trending",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner head header logo masthead top topbar",
    "byline": "author byline dateline meta",
    "article": "article entry post story",
    "main": "content main",
}
_ROLE_BY_KEYWORD = {
    word: role for role, words in ROLE_KEYWORDS.items() for word in words.split()
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as `has-sidebar` or `tag-social` do not describe the element's own role.
_IGNORED_NAME_PREFIXES = (
    "has-",
    "with-",
    "no-",
    "tag-",
    "category-",
    "margin-",
    "padding-",
    "border-",
)
_ROLE_ATTRIBUTES = ("class", "id", "role", "itemprop", "itemtype")

# Matches a tag with its name and attributes, a comment, or a declaration. There is no backtracking,
# and unterminated markup consumes the rest of the input, so any page is parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True, slots=True, eq=False)
class Ancestry:
    """A text's block-level ancestors: the innermost tag, all tags, and roles (outermost first).

    `marks` pairs each role with the sequential id of the innermost element that has it. `article`
    is the id of the innermost article element, or 0 if there is none.
    """

    tag: str = "body"
    tags: frozenset[str] = frozenset()
    marks: tuple[tuple[str, int], ...] = ()
    article: int = 0

    @property
    def roles(self) -> tuple[str, ...]:
        return tuple(role for role, _ in self.marks)

    def within(self, tag: str, roles: list[str], element_id: int) -> "Ancestry":
        """Return the ancestry for text inside the given child element."""
        inherited = (mark for mark in self.marks if mark[0] not in roles)
        marks = (
            (*inherited, *((role, element_id) for role in roles))
            if roles
            else self.marks
        )
        return Ancestry(
            tag,
            self.tags | {tag},
            marks,
            element_id if tag == "article" else self.article,
        )


@dataclass(slots=True)
class Block:
    """A block of whitespace-normalized text and its link density (`link_share`)."""

    text: str
    link_share: float
    ancestry: Ancestry


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in document order, with character references decoded.

    Scripts, styles, controls and hidden elements are skipped. Any string is accepted: missing end
    tags are inferred and unmatched end tags are ignored.
    """
    parser, pos = _PageParser(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            parser.add_text(html[pos : markup.start()])
        (slash, tag, attributes), pos = markup.groups(), markup.end()
        if slash:
            parser.close(tag.lower())
        elif tag and tag.lower() in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag.lower()].search(html, pos).start()
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Tracks the stack of open elements and accumulates blocks while parsing a page."""

    def __init__(self):
        self.blocks: list[Block] = []
        # Stack of open elements as (tag, ancestry, is_hidden).
        self._open = [("", Ancestry(), False)]
        self._open_tags = Counter()
        self._numbers = count(1)
        self._parts = []
        self._linked = 0
        self._ancestry = None

    def open(self, tag: str, raw_attributes: str) -> None:
        if is_block := _is_block(tag):
            self.end_block()
            while self._open[-1][1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close(self._open[-1][1].tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a" and self._open[-1][0] == "a":
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or tag in _PAGE_LEVEL_TAGS
            or (tag in _NON_TEXT_TAGS and raw_attributes.endswith("/"))
        ):
            return
        _, ancestry, is_hidden = self._open[-1]
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if is_block:
            block_tag = tag if tag in _BLOCK_TAGS else "div"
            ancestry = ancestry.within(
                block_tag, _infer_roles(tag, attributes), next(self._numbers)
            )
        self._open.append(
            (
                tag,
                ancestry,
                is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes),
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if is_block := _is_block(tag):
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
        closes_blocks = (
            is_block or tag in _NON_TEXT_TAGS or tag == "a" or self._open[-1][2]
        )
        while self._open_tags[tag] and (
            closes_blocks or not _is_block(self._open[-1][0])
        ):
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, data: str) -> None:
        _, ancestry, is_hidden = self._open[-1]
        if not is_hidden:
            if "&" in data:
                data = unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", data))
            self._parts.append(data)
            self._ancestry = self._ancestry or ancestry
            if self._open_tags["a"]:
                self._linked += len(data.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(self._linked / len(text), 1), self._ancestry)
                )
            self._parts, self._linked, self._ancestry = [], 0, None


def _is_block(tag: str) -> bool:
    """Check for a block-level tag or a custom element named after a role, e.g. `cookie-notice`."""
    return tag in _BLOCK_TAGS or (
        "-" in tag and not _ROLE_BY_KEYWORD.keys().isdisjoint(tag.split("-"))
    )


def _infer_roles(tag: str, attributes: dict) -> list[str]:
    """Return the first matching role in `ROLE_KEYWORDS`, plus "article" for an article element.

    Attributes cannot override the role of a main element. `aria-label` is used only if it is a
    single word.
    """
    words = tag.split("-")
    if attributes and tag != "main":
        names = " ".join(attributes.get(name, "") for name in _ROLE_ATTRIBUTES).split()
        label_words = attributes.get("aria-label", "").split()
        names += label_words if len(label_words) == 1 else []
        words += _NAME_WORD_PATTERN.findall(
            " ".join(n for n in names if not n.startswith(_IGNORED_NAME_PREFIXES))
        )
    matched_roles = {_ROLE_BY_KEYWORD.get(word.lower()) for word in words}
    roles = [role for role in ROLE_KEYWORDS if role in matched_roles][:1]
    return [*roles, tag] if tag == "article" and tag not in roles else roles


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )

"""The main text of web pages, found by classifying blocks of text twice.

A page is cut at its block-level tags. The first pass judges each block by its
length, its share of stop words and its share of link text: good, bad, or
undecided because it is short. The second pass gives undecided blocks the
label of their nearest decided neighbours. Elements that never hold the
article (menus, comment sections, adverts) are left out beforehand, and so are
forms, unless a form holds most of the page's good text.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dealbook.llm.texts import map_texts, read

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body br button caption center dd details dialog dir div dl dt
fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hr html iframe legend li link main menu
nav noscript ol optgroup option p pre search section select summary table tbody td textarea tfoot th thead title tr
ul""".split())
#: Elements whose content is no part of the article.
LEFT_OUT = frozenset("""aside button dialog footer form head header iframe menu nav noscript object search select
svg template textarea""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Roles and parts of class names and ids that mark elements as no part of the article.
LEFT_OUT_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
LEFT_OUT_NAMES = re.compile(
    r"(?<![a-z])(?<!with[-_])(?<!has[-_])(?<!no[-_])(ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|breadcrumbs?|comments?|replies|respond|disqus|cookies?|consent|"
    r"gdpr|notice|newsletter|subscribe|signup|login|menu|nav\w*|sidebar|footer|header|masthead|related|share|sharing|"
    r"social|popup|modal|overlay|widget|pagination|toolbar)(?![a-z])", re.I)
#: Words beside such names that only say what kind of element it is. With others, an id in the article is a topic.
PLAIN_NAMES = frozenset("""area bar block bottom box buttons container content inner item items left links list main
page post posts right section site top wrap wrapper""".split())
#: Elements that may hold teasers, which are articles of their own.
WITH_TEASERS = frozenset("aside dialog footer header menu nav".split())
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""a an and are as at be by for from has he in is it its not of on or she that the they this to
was were which with you als auch auf aus bei das dem den der des die du ein eine einen er es für hat ich im ist mit
nicht sich sie sind und von war wie wir zu zum zur au aux avec ce cette dans de elle en est et il ils je la le les ne
nous ou par pas pour qui que se son sur un une vous al como con del el ella ellos era esta fue las lo los más no para
pero por se ser sin su sus una y""".split())

#: A comment, a raw-text element whole, or a tag. Text is what lies between.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"
    r"<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+[^<>]*)>", re.I | re.S)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    link_chars: int     #: characters in links
    article: bool       #: within <article> or <main>


def is_left_out_name(value: str, kind: str, in_article: bool) -> bool:
    """Whether a class or id (``kind``) names an element that is no part of the article.

    Within the article, headers are its own, and ids are often anchors made
    from headlines: such an id counts only if nothing in it tells a topic.
    """
    value = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value)
    names = {m[1].lower() for m in LEFT_OUT_NAMES.finditer(value)} - ({"header"} if in_article else set())
    if in_article and kind == "id":
        return bool(names) and set(re.findall(r"[^\W\d_]+", value.lower())) <= names | PLAIN_NAMES
    return bool(names)


def names_left_out(attributes: str, in_article: bool) -> bool:
    """Whether a start tag's attributes say that it holds no part of the article, or hide it."""
    for match in ATTRIBUTE.finditer(attributes):
        name, value = match[1].lower(), (match[2] or match[3] or match[4] or "")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" \
                or name == "role" and value.lower() in LEFT_OUT_ROLES \
                or name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I) \
                or name in ("class", "id") and is_left_out_name(value, name, in_article):
            return True
    return False


def ends_later(page: str, tag: str, at: int) -> bool:
    """Whether the element ``tag`` that is open at ``at`` has its end tag before another one starts."""
    following = re.compile(rf"<(/?){tag}\b", re.I).search(page, at)
    return bool(following and following[1])


def blocks(page: str, forms: bool = False) -> list[Block]:
    """The page's blocks of text in order, without elements that are left out; with ``forms``, those are read too.

    A left-out element whose end tag is missing ends where the page's body or
    first article starts.
    """
    found: list[Block] = []
    parts: list[str] = []
    link_chars = links = articles = at = 0
    skipped, depth = "", 0      # the left-out element that is open, and how many of its name
    seen: set[str] = set()      # of body, main and article

    def end_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(parts).split()):
            found.append(Block(text, link_chars, articles > 0))
        parts.clear()
        link_chars = 0

    def take(raw: str) -> None:
        nonlocal link_chars
        if raw and not depth:
            parts.append(html.unescape(raw))
            link_chars += len(parts[-1]) if links else 0

    for match in MARKUP.finditer(page):
        take(page[at:match.start()])
        at = match.end()
        if not (tag := (match[3] or "").lower()):
            continue
        step = -1 if match[2] else 1
        first_body = step > 0 and tag in ("body", "main", "article") and tag not in seen
        if first_body and tag == "article" and depth and skipped in WITH_TEASERS and ends_later(page, skipped, at):
            continue
        if first_body:
            seen.add(tag)
            depth = 0
        if depth:
            depth += step * (tag == skipped)
            continue
        if tag in BLOCK_TAGS:
            end_block()
        if step > 0 and tag not in VOID and not first_body and (
                tag in LEFT_OUT and not (forms and tag == "form" or articles and tag == "header")
                or match[4].strip() and names_left_out(match[4], articles > 0)):
            skipped, depth = tag, 1
        elif tag == "a":
            links = max(0, links + step)
        elif tag in ("article", "main"):
            articles = max(0, articles + step)
    take(page[at:])
    end_block()
    return found


def first_label(block: Block, short: int = 70, long: int = 200, stop_words: float = 0.1,
                link_share: float = 0.5) -> bool | None:
    """Whether a block is good by itself; None if it is too short to tell."""
    if block.link_chars > link_share * len(block.text):
        return False
    if len(block.text) < short:
        return None
    words = block.text.lower().split()
    share = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    return True if share >= stop_words or len(block.text) >= long and block.article else None


def labels(found: list[Block]) -> list[bool]:
    """The final label of each block.

    An undecided block is good if it stands in the article or neither of the
    nearest decided blocks, before and after it, is bad.
    """
    first = [first_label(b) for b in found]
    before, last = [], None
    for label in first:
        before.append(last)
        last = label if label is not None else last
    after, last = [], None
    for label in reversed(first):
        after.append(last)
        last = label if label is not None else last
    after.reverse()
    return [own if own is not None else b.article or False not in (left, right)
            for b, own, left, right in zip(found, first, before, after)]


def main_text(page: str | None) -> str:
    """The article's blocks, joined by spaces; empty if there are none."""
    def good_chars(found: list[Block]) -> int:
        return sum(len(b.text) for b in found if first_label(b))

    found = blocks(page or "")
    if re.search("<form", page or "", re.I):
        # some sites wrap the whole page in a form
        whole = blocks(page, forms=True)
        found = whole if good_chars(whole) > 2 * good_chars(found) else found
    return " ".join(b.text for b, good in zip(found, labels(found)) if good)


def extract(pages: DataFrame, id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Per row its id and URL, the page's main ``text`` and its length ``n_chars``.

    A null or empty page gives an empty text. Other columns are ignored, and
    repeated rows stay repeated.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(p) for p in batch["h"].to_pylist()]
        return pa.record_batch([batch["i"], batch["u"], pa.array(texts, pa.string()),
                                pa.array(map(len, texts), pa.int64())], [id, url, "text", "n_chars"])

    rows = pages.select(pages[id].alias("i"), pages[url].alias("u"), pages[page].cast("string").alias("h"))
    return map_texts(rows, "h", run, f"`{id}` {pages.schema[id].dataType.simpleString()}, `{url}` string, "
                                     "text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, folder, "pages"))

"""Main text of web pages, found with a conditional random field.

A page is cut into leaf blocks: runs of text between block-level tags.  Each is
described by the tags, classes and ids around it and by its own text.  A
linear-chain CRF labels the blocks in page order as main text or not, so a
block's neighbours count too.  It is trained on labelled pages; ``example_pages``
composes a set of them from the usual parts of a page.

Null and empty pages, and pages without main text, give an empty text.  Broken
markup is read as far as it goes; nothing is capped.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Container, Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import prepare_workers
from millrace.llm.crf import ChainModel, fit_chain
from millrace.runtime import read_table

TAG = re.compile(r"</?([a-z][^\s/>]*)", re.IGNORECASE)
ATTRIBUTES = re.compile(r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+")
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template textarea select svg iframe title object".split())
SECTIONS = frozenset("article main header footer nav aside section form dialog".split())
MAIN = "data-main"  # in labelled pages: an attribute of the elements that hold main text


class Element(NamedTuple):
    """An open element: its tag, what is known of it and all around it, and whether it is marked as main text."""

    tag: str
    around: frozenset[str]
    near: frozenset[str]  # names of the innermost element that has any
    section: str
    marked: bool


class Block(NamedTuple):
    text: str
    element: Element
    linked: float  # share of link text


OUTSIDE = Element("", frozenset(), frozenset(), "", False)


def tags(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, lower-case name, whether it closes, and attributes of each tag; comments have no name.

    Every character is looked at a fixed number of times, also in broken markup.  A tag that never ends
    by the rules for quotes ends at the next ``>``, as do all tags after it.
    """
    at, quotes, missing = html.find("<"), True, set()
    while at >= 0:
        match = TAG.match(html, at)
        if not match:
            if html.startswith("<!--", at):
                end = html.find("-->", at + 4)
                end = len(html) if end < 0 else end + 3
            elif html.startswith(("<!", "<?"), at):
                end = html.find(">", at) + 1
            else:
                at = html.find("<", at + 1)
                continue
            if not end:
                return
            yield at, end, "", False, ""
            at = html.find("<", end)
            continue
        end = 0
        if quotes:
            ended = ATTRIBUTES.match(html, match.end())
            end, quotes = (ended.end(), True) if ended else (0, False)
        end = end or html.find(">", match.end()) + 1
        if not end:
            return
        name, attributes = match[1].lower(), html[match.end():end - 1]
        closes = html[at + 1] == "/"
        if name in HIDDEN and not closes and name not in missing and not (name == "svg" and attributes.endswith("/")):
            closing = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(html, end)
            if closing:
                yield at, closing.end(), name, False, ""
                at = html.find("<", closing.end())
                continue
            missing.add(name)
        yield at, end, name, closes, attributes
        at = html.find("<", end)


def _inside(parent: Element, tag: str, attributes: str, known: Container[str] | None) -> Element:
    names = {part.lower() for value in (NAMES.findall(attributes) if "=" in attributes else ())
             for part in NAME_PART.findall("".join(value))}
    new, near = {f"in:{tag}", *(f"name:{name}" for name in names)}, {f"near:{name}" for name in names}
    if known is not None:
        new, near = {name for name in new if name in known}, {name for name in near if name in known}
    around = parent.around if new <= parent.around else parent.around | new
    section = parent.section
    if tag in SECTIONS:
        # A header in an article is not the header of the page.
        section = f"{tag} in article" if "article" in section or "main" in section else tag
    return Element(tag, around, frozenset(near) or parent.near, section, parent.marked or MAIN in attributes)


def blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The leaf blocks of a page; of the names around them only those in ``known`` are kept."""
    found, open_tags, counts, text, linked, in_link = [], [OUTSIDE], Counter(), [], 0, 0

    def finish() -> None:
        nonlocal text, linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            found.append(Block(joined, open_tags[-1], min(1.0, linked / len(joined))))
        text, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += len(piece) if in_link else 0

    at = 0
    for start, end, tag, closes, attributes in tags(html):
        add(html[at:start])
        at = end
        if not tag or tag in HIDDEN:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if closes else 1
            elif tag == "br":
                text.append(" ")
            continue
        finish()
        in_link = 0
        if closes:  # closes the nearest such element and all in it
            while counts[tag]:
                last = open_tags.pop().tag
                counts[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID and not attributes.endswith("/"):
            if open_tags[-1].tag == tag and tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
                open_tags.pop()  # these end where the next one starts
                counts[tag] -= 1
            open_tags.append(_inside(open_tags[-1], tag, attributes, known))
            counts[tag] += 1
    add(html[at:])
    finish()
    return found


def features(page: list[Block]) -> list[set[str]]:
    """What the model sees of each block."""
    described = []
    for text, element, linked in page:
        own = {"any", f"tag:{element.tag}", f"section:{element.section}", *element.around, *element.near}
        words = text.count(" ") + 1
        own.add("long" if words > 25 else "middling" if words > 6 else "short")
        if linked > 0.5:
            own.add("links")
        if "©" in text:
            own.add("copyright")
        if text[-1] in ".!?…:\"”»":
            own.add("sentence")
        described.append(own)
    return described


# Elements and class names that usually enclose main text, and those that enclose other parts.
MAIN_TAGS = "article main article main section div".split()
MAIN_NAMES = "article body content post entry story text main page single hentry blog prose".split()
# Names of what encloses a whole page, or the main part along with others.
FRAME_NAMES = "page site wrapper container content main primary row layout inner app root area".split()
OTHER_TAGS = "nav header footer aside form dialog".split()
OTHER_NAMES = """menu navbar nav navigation header top masthead footer bottom sidebar side widget ad ads advert
advertisement banner sponsored promo cookie cookies consent notice gdpr popup modal newsletter subscribe signup
comments comment reply replies discussion related recommended share social breadcrumb breadcrumbs login search
pagination pager tags meta disclaimer alert colophon secondary info credits powered branding toolbar tools
topbar bar links footnav sitemap legal widgets promoted feedback respond survey shop offers archive categories
latest popular trending more also""".split()


def example_pages(count: int = 500, seed: int = 5) -> list[str]:
    """Labelled pages composed at random; main text is marked with the attribute ``data-main``.

    Words are invented.  Other parts also occur inside the main part, as
    adverts, forms and comments do.
    """
    rng = random.Random(seed)

    def sentence(words: int) -> str:
        return " ".join("".join(rng.choices("aeionrstlm", k=rng.randint(2, 9))) for _ in range(words)).capitalize() + "."

    def part(tags: list[str], names: list[str], named: float, inner: str) -> str:
        if rng.random() < named:
            tag = rng.choice(("div", "div", "section", "ul"))
            attribute = rng.choice(("class", "class", "id"))
            return f'<{tag} {attribute}="{rng.choice("- ").join(rng.sample(names, rng.randint(1, 2)))}">{inner}</{tag}>'
        tag = rng.choice(tags)
        return f"<{tag}>{inner}</{tag}>"

    def boilerplate() -> str:
        kind = rng.random()
        if kind < 0.35:
            inner = "<ul>" + "".join(f'<li><a href="/">{sentence(2)[:-1]}</a></li>' for _ in range(rng.randint(2, 6))) + "</ul>"
        elif kind < 0.6:
            inner = sentence(rng.randint(1, 12))
            inner = inner[:-1] if rng.random() < 0.5 else inner
        else:
            inner = "".join(f"<p>{sentence(rng.randint(3, 45))}</p>" for _ in range(rng.randint(1, 4)))
        heading = rng.choice(("h1", "h2", "h3", "h4"))
        title = f"<{heading}>{sentence(rng.randint(1, 4))[:-1]}</{heading}>" * (rng.random() < 0.3)
        return part(OTHER_TAGS, OTHER_NAMES, 0.7, title + "&copy; " * (rng.random() < 0.1) + inner)

    def heading() -> str:
        """A title, as it is or in a header of its own."""
        named = rng.choice(("", "", *(f' class="{name}{rng.choice("-_")}{kind}"' for name in MAIN_NAMES
                                      for kind in ("title", "header", "heading", "headline"))))
        title = f"<h1 {MAIN}{named}>{sentence(rng.randint(2, 10))[:-1]}</h1>"
        around = rng.choice(("", "", "header", "div", "hgroup"))
        return f"<{around}{named}>{title}</{around}>" if around else title

    def article() -> str:
        parts = [heading()] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 9)):
            tag = rng.choice(["p"] * 8 + ["h2", "blockquote", "li", "pre", "td", "div", "figcaption"])
            parts.append(f"<{tag} {MAIN}>{sentence(rng.choice((1, 4, 12, 30, 60)))}</{tag}>")
            if rng.random() < 0.25:
                parts.append(boilerplate())
        return part(MAIN_TAGS, MAIN_NAMES, 0.4, "".join(parts) + boilerplate() * (rng.random() < 0.25))

    def framed(inner: str) -> str:
        """Sometimes an element around it all, whose name says nothing of its parts."""
        if rng.random() < 0.5:
            return inner
        names = rng.choice("- ").join(rng.sample(FRAME_NAMES, rng.randint(1, 2)))
        if rng.random() < 0.3:
            inner = f'<a href="#">{sentence(rng.randint(1, 4))[:-1]}</a>' + inner
        return f'<{rng.choice(("div", "div", "main", "section"))} {rng.choice(("class", "id"))}="{names}">{inner}</div>'

    def several() -> str:
        return "".join(boilerplate() for _ in range(rng.randint(0, 3)))

    return [f"<html><body>{framed(several() + framed(several() + article() + several()) + several())}</body></html>"
            for _ in range(count)]


def train(labelled: list[str]) -> ChainModel:
    """Fit the model to pages whose main text is marked with ``data-main``."""
    read = [blocks(page) for page in labelled]
    return fit_chain([(features(page), [int(block.element.marked) for block in page]) for page in read if page])


def main_text(html: str | None, model: ChainModel) -> str:
    page = blocks(html or "", model.names)
    return " ".join(block.text for block, label in zip(page, model.decode(features(page))) if label)


def extracted(html: Column, model: ChainModel) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, shared.value) for page in pages], dtype=object)

    return text(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    prepare_workers(spark)
    pages = read_table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url", extracted(F.col("html"), train(example_pages())).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages, found with a wrapper inferred from each site's own pages.

A wrapper is a regular expression without alternatives over the elements of a site's pages. It
starts as one page and is aligned with the next ones: where two pages differ, the elements up to the
next point of agreement become optional, equal neighbours become a repeated group, and text becomes
a slot, while text that all pages have there is the site's own. Slots count the text that went through them, which
shows the part of the page that carries the article. Extraction takes that part of every page, less what is marked as
something else and, where no element marks the article, less the site's own text, such as a notice on every page. Marks by
a mere word in a class, and those of forms, are overruled where the site has most of its text.
"""

from __future__ import annotations

import html as markup
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcart.session import checkpoint_root

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
             "time tt u var wbr".split())
CONTAINERS = set("html body div section main article table tbody tr td center".split())
#: Elements that never hold article text.
ASIDE_TAGS = set("head title nav footer aside button select textarea noscript template iframe object svg canvas dialog menu".split())
#: Words in an element's class, id or role that hint at menus, notices, adverts, comments and the like.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo|related|share|sharing|sidebar|site-header|social|sponsor\w*|subscribe|"
    r"toolbar|widget|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
#: An element of the first kind ends when one of the second kind starts.
ENDED_BY = {"p": CONTAINERS | set("p ul ol dl h1 h2 h3 h4 h5 h6 blockquote pre form nav footer header aside hr figure address".split()),
            "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "tr": {"tr"}, "option": {"option"}, "head": {"body"}}
#: As in browsers, a quote opens a value only right after ``=``; elsewhere it is a character like any other.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s\"'>][^\s>]*|))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
OPEN, TEXT, CLOSE = 1, 0, -1
DEEPEST = 100
ALIKE_PAGES = 5  # different pages that must have a text in the same place before it is the site's own


def parts(page: str) -> Iterator[tuple[int, str]]:
    """A page as properly nested parts: an element's label when it opens, text, and the label again
    when it closes. Labels have the tag and the first class without digits; ``!`` marks what can't
    hold article text, ``~`` forms and what only a word in its names speaks against. Elements within a line have no part of their own unless marked so, nor have
    elements nested deeper than ``DEEPEST``; their text has."""
    open_: list[tuple[str, str]] = []
    counts: Counter[str] = Counter()

    def closed() -> Iterator[tuple[int, str]]:
        tag, label = open_.pop()
        counts[tag] -= 1
        if len(open_) < DEEPEST:
            yield CLOSE, label

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            yield TEXT, page[at:token.start()]
        at = token.end()
        tag = (token[3] or "").lower()
        if token[2] and counts[tag]:
            while counts[tag] and open_[-1][0] != tag:
                yield from closed()
            yield from closed()
        if not tag or token[2]:
            continue
        names = " ".join(a or b or c for a, b, c in NAMES.findall(token[4])) if "=" in token[4] else ""
        aside = "!" if tag in ASIDE_TAGS or (tag == "header" and not counts["article"] + counts["main"]) else \
            "~" if tag == "form" or (tag not in ("html", "body", "article", "main") and ASIDE_WORDS.search(names)) else ""
        if tag in INLINE and not aside:
            continue
        if open_ and tag in ENDED_BY.get(open_[-1][0], ()):
            yield from closed()
        open_.append((tag, aside + tag + ("." + re.sub(r"\d+", "", names.split()[0]) if names.split() else "")))
        counts[tag] += 1
        if len(open_) <= DEEPEST:
            yield OPEN, open_[-1][1]
        if tag in VOID:
            yield from closed()
    if at < len(page):
        yield TEXT, page[at:]
    while open_:
        yield from closed()


def text_key(text: str) -> int:
    """A hash of a text that ignores how its words are spaced; 0 if it has none."""
    plain = " ".join(text.split()).encode("utf-8", "surrogatepass")
    return zlib.crc32(plain) << 20 | len(plain) & 0xFFFFF if plain else 0


# A wrapper's element is a list: label, "1" once, "?" optional, "+" repeated or "*" both, characters of text, children,
# keys of the texts that every page has there, and up to ALIKE_PAGES keys of different pages that have the element.
def page_wrapper(page: str) -> list:
    """The wrapper that matches one page."""
    seen = [zlib.crc32(page.encode("utf-8", "surrogatepass"))]
    root = ["", "1", 0, [], [], seen]
    path, block = [root], []
    for kind, value in parts(page):
        if kind != TEXT and block:
            if key := text_key("".join(block)):
                path[-1][4].append(key)
            block = []
        if kind == OPEN:
            path.append([value, "1", 0, [], [], seen])
        elif kind == CLOSE:
            element = path.pop()
            element[3] = folded(element[3])
            path[-1][3].append(element)
            path[-1][2] += 0 if value.startswith("!") else element[2]
        else:
            path[-1][2] += len(value.strip())
            block.append(value)
    if key := text_key("".join(block)):
        root[4].append(key)
    root[3] = folded(root[3])
    return root


def folded(elements: list, one_page: bool = True) -> list:
    """Equal neighbours, single or in groups of up to three, as one repeated group. Within ``one_page`` the group has the
    texts of all; in a wrapper of several pages only those that its members share."""
    for size in (1, 2, 3):
        out: list = []
        for element in elements:
            out.append(element)
            if len(out) >= 2 * size and all(out[-k][0] == out[-k - size][0] for k in range(1, size + 1)):
                again = [out.pop() for _ in range(size)][::-1]
                for k, one in enumerate(again):
                    out[k - size] = merged(out[k - size], one, one_page)
                    out[k - size][1] = "*" if "?" in out[k - size][1] or "*" in out[k - size][1] else "+"
        elements = out
    return elements


def merged(a: list, b: list, one_page: bool = False) -> list:
    """The wrapper of an element that matches whatever either of two wrappers matches. ``a`` is used up."""
    if one_page:
        a[4].extend(b[4])
        texts, pages = a[4], a[5]
    else:
        shared = set(b[4])
        texts, pages = [key for key in a[4] if key in shared], sorted({*a[5], *b[5]})[:ALIKE_PAGES]
    many, optional = {a[1], b[1]} & {"+", "*"}, {a[1], b[1]} & {"?", "*"}
    return [a[0], "*" if many and optional else "+" if many else "?" if optional else "1", a[2] + b[2], aligned(a[3], b[3], one_page), texts, pages]


def aligned(a: list, b: list, one_page: bool = False) -> list:
    """Two lists of children as one. At a mismatch, the nearest element on which both agree again is
    looked for; what comes before it on either side is optional."""
    out, i, j = [], 0, 0
    labels_a, labels_b = [x[0] for x in a], [x[0] for x in b]
    while i < len(a) and j < len(b):
        if labels_a[i] != labels_b[j]:
            in_a = labels_a.index(labels_b[j], i) if labels_b[j] in labels_a[i:] else None
            in_b = labels_b.index(labels_a[i], j) if labels_a[i] in labels_b[j:] else None
            if in_a is not None and (in_b is None or in_a - i <= in_b - j):
                out += [optional(x) for x in a[i:in_a]]
                i = in_a
            elif in_b is not None:
                out += [optional(x) for x in b[j:in_b]]
                j = in_b
            else:
                out += [optional(a[i]), optional(b[j])]
                i, j = i + 1, j + 1
                continue
        out.append(merged(a[i], b[j], one_page))
        i, j = i + 1, j + 1
    return folded(out + [optional(x) for x in a[i:] + b[j:]], one_page)


def optional(element: list) -> list:
    return [element[0], {"1": "?", "+": "*"}.get(element[1], element[1]), *element[2:]]


def overruled(wrapper: list) -> set[str]:
    """Labels with ``~`` that hold article text after all: their elements have most of the text of the
    site, or most of what it has in ``article`` and ``main`` elements."""
    texts: Counter[str] = Counter()
    articles: Counter[str] = Counter()

    def visit(element: list, around: frozenset[str], within: bool) -> int:
        within = within or element[0].split(".")[0] in ("article", "main")
        inside = around | {element[0]}
        found = sum([visit(child, inside, within) for child in element[3] if not child[0].startswith("!")])
        found = element[2] if within else found
        if element[0] not in around:
            texts[element[0]] += element[2]
            articles[element[0]] += found
        return found

    in_articles = visit(wrapper, frozenset(), False)
    return {label for label in texts if label.startswith("~") and (2 * texts[label] > wrapper[2] or 2 * articles[label] > in_articles)}


def without_asides(wrapper: list, kept: set[str]) -> list:
    """The wrapper with ``!`` on every element with ``~`` that isn't ``kept``, and without their text."""
    children = [["!" + x[0], *x[1:]] if x[0].startswith("~") and x[0] not in kept else x if x[0].startswith("!") else without_asides(x, kept)
                for x in wrapper[3]]
    lost = sum(old[2] - (0 if new[0].startswith("!") else new[2]) for old, new in zip(wrapper[3], children) if not old[0].startswith("!"))
    return [*wrapper[:2], wrapper[2] - lost, children]


def own_texts(wrapper: list) -> set[int]:
    """Keys of the texts that enough different pages of the site have in the same place, and none lacks there."""
    found = set(wrapper[4]) if len(wrapper[5]) >= ALIKE_PAGES else set()
    return found.union(*(own_texts(child) for child in wrapper[3] if not child[0].startswith("!")))


def site_rule(wrapper: list) -> tuple[list[str], list[str], list[int]]:
    """What extraction needs of a wrapper: the path to the article, the overruled labels and the site's own texts. Those
    inside an element that marks the article belong to it."""
    kept = overruled(wrapper)
    path = content_path(without_asides(wrapper, kept))
    marked = path and path[-1].split(".")[0] in ("article", "main")
    return path, sorted(kept), [] if marked else sorted(own_texts(wrapper))


def content_path(wrapper: list) -> list[str]:
    """Labels of the elements that lead to the article: down to ``article`` or ``main`` if the site has
    one with text, else down the containers as long as one child has nearly all of the text."""
    def marked(element: list) -> list[str] | None:
        for child in sorted(element[3], key=lambda x: -x[2]):
            if child[0].split(".")[0] in ("article", "main") and child[2]:
                return [child[0]]
            if not child[0].startswith("!") and (rest := marked(child)):
                return [child[0], *rest]
        return None

    if path := marked(wrapper):
        return path
    path = []
    while True:
        inside = [x for x in wrapper[3] if x[0].lstrip("~").split(".")[0] in CONTAINERS and x[2] > 0.9 * wrapper[2]]
        if not inside:
            return path
        wrapper = inside[0]
        path.append(wrapper[0])


def main_text(page: str, path: list[str], kept: list[str], own: list[int]) -> str:
    """Text of the elements at ``path``, or of the whole page if it has none there, less that of marked
    elements whose label isn't ``kept``: blocks in page order with single spaces inside and between them,
    and character references decoded. Blocks that are the site's ``own`` are left out if they are the smaller part."""
    blocks, every, depth, followed, skipped = [[]], [[]], 0, 0, 0
    for kind, value in parts(page):
        tag = value.lstrip("!~").split(".")[0] if kind != TEXT else ""
        aside = kind != TEXT and (value.startswith("!") or (value.startswith("~") and value not in kept))
        if kind != TEXT and tag not in INLINE:
            blocks.append([])
            every.append([])
        if kind == OPEN:
            skipped += aside
            followed += followed == depth < len(path) and value == path[depth]
            depth += 1
        elif kind == CLOSE:
            depth -= 1
            skipped -= aside
            followed = min(followed, depth)
        elif not skipped:
            every[-1].append(value)
            if followed == len(path):
                blocks[-1].append(value)
    found = blocks if any(blocks) else every
    if own:
        rest = [block for block in found if block and text_key("".join(block)) not in own]
        if 2 * sum(len(text) for block in rest for text in block) > sum(len(text) for block in found for text in block):
            found = rest
    return " ".join(filter(None, (" ".join(markup.unescape("".join(block)).split()) for block in found if block)))


def page_text(page: str, rule: str | None) -> str:
    """Main text of a page by its site's rule; by its own if there is none or the site's finds nothing."""
    text = main_text(page, *json.loads(rule)) if rule else ""
    return text or main_text(page, [], site_rule(page_wrapper(page))[1], [])


def extract_main_text(pages: DataFrame, broadcast_hosts: int = 100_000) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of the page and its length ``n_chars``.

    Every page takes part in its site's wrapper: tasks merge their own pages first, then the tasks'
    wrappers are merged. A null or empty page has an empty text; a page without a host in its url is
    read as a site of its own. Repeated rows are each read; other columns are ignored."""
    checkpoint_root(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")) \
        .withColumn("host", F.lower(F.regexp_extract("url", r"^\w[\w+.-]*://([^/?#]*)", 1)))

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                if page.is_valid and host.as_py():
                    wrapper = page_wrapper(page.as_py())
                    found[host.as_py()] = merged(found[host.as_py()], wrapper) if host.as_py() in found else wrapper
        yield pa.record_batch({"host": pa.array(list(found), pa.string()), "wrapper": pa.array(map(json.dumps, found.values()), pa.string())})

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        wrapper, *others = map(json.loads, sorted(group.wrapper))
        for other in others:
            wrapper = merged(wrapper, other)
        return pd.DataFrame({"host": group.host[:1], "rule": json.dumps(site_rule(wrapper))})

    wrappers = rows.select("host", "html").mapInArrow(infer, "host string, wrapper string") \
        .groupBy("host").applyInPandas(combine, "host string, rule string").checkpoint()
    if wrappers.count() <= broadcast_hosts:
        wrappers = F.broadcast(wrappers)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(page.as_py() or "", rule.as_py()) for page, rule in zip(batch["html"], batch["rule"])]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(map(len, texts), pa.int64())})

    return rows.join(wrappers, "host", "left").select("page_id", "url", "html", "rule") \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))

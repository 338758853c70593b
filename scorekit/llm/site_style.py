"""Main text of web pages, with each site's repeated parts removed.

Pages of one host are merged into a site style tree: every container element,
named by its path of tags and classes, collects the layouts and the contents
it has on the site's pages.  A branch that looks and reads the same everywhere
has low entropy, so it belongs to the site rather than to the page.  Branches
that markup declares as navigation, advertising and the like go as well.  What
it declares as the article is the main text, without the branches in it that
the site's other articles have too.
"""

from __future__ import annotations

import html
import re

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.common import stored, table, texts_of

IMPORTANCE = 0.1        # branches below it are the site's own
MIN_PAGES = 5           # fewer pages tell nothing about a site
DAMPING = 0.9           # weight of contents against layouts, per layout seen

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                     r"""|</?[a-zA-Z!?][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe")}
CONTAINERS = set("body div section main article ul ol dl table tbody thead tfoot tr td th nav header footer aside form "
                 "fieldset figure details dialog menu center".split())
BLOCKS = CONTAINERS | set("html head p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre address figcaption hr caption summary".split())
MAIN = {"article", "main"}
DECLARED_NOISE = set("head nav header footer aside form menu dialog select button".split())
WHOLE = MAIN | {"html", "body"}     # hold the text, whatever they are called
# names in class, id or role that declare an element to be no part of the text
NOISE_WORDS = set("""ad ads advert adverts advertisement advertising banner promo sponsor sponsored nav navbar navigation menu
 sidebar footer header masthead breadcrumb breadcrumbs cookie cookies consent notice gdpr comment comments disqus reply replies
 respond share sharing social related recommended newsletter subscribe popup modal overlay toolbar pagination pager search
 complementary contentinfo user-comments comment-list comments-area comments-section related-posts related-articles
 social-links share-buttons cookie-banner cookie-notice cookie-consent newsletter-signup ad-banner ad-container ad-slot
 ad-wrapper main-nav main-menu nav-bar nav-menu site-nav site-navigation site-header site-footer page-footer search-form
 search-box""".split())

# compounds of those with these words are such names too: "comment-thread", but not "has-sidebar"
BOX_WORDS = set("area bar block box button buttons container form inner links list panel section slot thread top bottom unit widget wrapper".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())      # elements without an end


def _names_noise(name: str) -> bool:
    parts = name.split("-")
    return name in NOISE_WORDS or not NOISE_WORDS.isdisjoint(parts) and all(p in NOISE_WORDS or p in BOX_WORDS for p in parts)


def _declared(tag: str, attrs: str) -> tuple[str, bool]:
    """An element's name in paths, and whether markup calls it noise."""
    values = [v.strip("\"'").lower() for _, v in _ATTRIBUTE.findall(attrs)] if "=" in attrs else []
    words = {w for v in values for w in re.findall(r"[a-z]+", v)}
    # whole names only: "has-sidebar" and "no-menu" are no sidebar and no menu
    names = {n.replace("_", "-").rstrip("-0123456789") for v in values for n in v.split()}
    return ".".join([tag, *sorted(words)]), tag in DECLARED_NOISE or tag not in WHOLE and any(map(_names_noise, names))


def _element_end(page: str, tag: str, at: int) -> int | None:
    """Where the element ends whose start tag ends at ``at``, if it does."""
    depth = 1
    for m in re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])[^>]*>", re.I).finditer(page, at):
        depth += -1 if m[1] else 1
        if not depth:
            return m.end()
    return None


def page_blocks(page: str) -> tuple[list[tuple[tuple[str, ...], bool, str]], list[tuple[tuple[str, ...], str]]]:
    """The text blocks of a page in order as (path of containers, in the main
    part, text) without declared noise, and the containers as (path, name of
    the element that holds them).  Unclosed and stray tags are tolerated."""
    blocks, opened, stack, text, at, unclosed = [], [], [], [], 0, set()

    def flush():
        if text:
            if not any(e[2] for e in stack) and (joined := " ".join(html.unescape("".join(text)).split())):
                blocks.append((tuple(e[1] for e in stack if e[0] in CONTAINERS), any(e[0] in MAIN for e in stack), joined))
            text.clear()

    while m := _MARKUP.search(page, at):
        text.append(page[at:m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if tag in _RAW and not m["end"]:
            close = _RAW[tag].search(page, at)
            at = close.end() if close else len(page)
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            flush()
            if m["end"]:
                if any(e[0] == tag for e in stack):
                    while stack.pop()[0] != tag:
                        pass
                continue
            while stack and stack[-1][0] not in CONTAINERS and (tag != "li" or stack[-1][0] == "li"):
                stack.pop()             # a new block ends an open paragraph
            name, noise = _declared(tag, m["attrs"])
            if tag == "header" and any(e[0] in MAIN for e in stack):
                noise = False           # an article's own heading
            if tag in CONTAINERS and not any(e[2] for e in stack) and not noise:
                opened.append((tuple(e[1] for e in stack if e[0] in CONTAINERS) + (name,), name))
            if tag != "hr":
                stack.append((tag, name, noise))
        elif tag and not m["end"] and tag not in VOID and tag not in unclosed and _declared(tag, m["attrs"])[1]:
            if end := _element_end(page, tag, at):      # an advert or a control within a line
                at = end
            else:
                unclosed.add(tag)
    text.append(page[at:])
    flush()
    return blocks, opened


def _key(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\x1f".join(parts).encode("utf-8", "replace")) - (1 << 63)


def _main_depth(path: tuple[str, ...]) -> int:
    """Containers down to the article or main element, 0 if there is none."""
    return next((n for n, e in enumerate(path, 1) if e.split(".")[0] in MAIN), 0)


def style_nodes(pages: DataFrame) -> DataFrame:
    """(host, path, kind, value, article): what each container shows on each
    page; kind 0 is its layout (the containers in it), kind 1 its contents.
    ``article`` stands for the text of the main part that holds it, if any."""
    def run(batches):
        for b in batches:
            rows = []
            for host, page in zip(b["host"], texts_of(b["html"])):
                blocks, opened = page_blocks(page)
                article = _key(*[t for _, main, t in blocks if main])
                for path in dict.fromkeys(p for p, _ in opened):
                    n = len(path)
                    if path[-1].split(".")[0] in WHOLE:
                        continue
                    own = article if _main_depth(path) else None
                    rows.append((host, _key(*path), 0, _key(*[name for p, name in opened if p[:n] == path]), own))
                    rows.append((host, _key(*path), 1, _key(*[t for p, _, t in blocks if p[:n] == path]), own))
            yield pd.DataFrame(rows, columns=["host", "path", "kind", "value", "article"], dtype=object)   # keys stay exact next to nulls
    return pages.filter("host is not null").select("host", "html").mapInPandas(run, "host string, path long, kind int, value long, article long")


def site_noise(pages: DataFrame, importance: float = IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, noise): paths of the branches whose importance is too low.

    Importance is the entropy of a branch's layouts and contents over its
    pages, each from 0 (always the same) to 1 (never the same twice).  Counts
    are summed before the shuffle, so a large site costs no more than others.
    An article posted many times is still an article, so it counts once.
    """
    node = ["host", "path", "kind", "value"]
    seen = (style_nodes(pages).groupBy(*node, "article").count()
            .groupBy(*node).agg(F.sum(F.when(F.col("article").isNull(), F.col("count")).otherwise(1)).alias("count")))
    entropy = seen.groupBy("host", "path").pivot("kind", [0, 1]).agg(
        F.sum("count").alias("n"), F.sum(F.col("count") * F.log("count")).alias("s"), F.count("value").alias("k"))
    def part(k):
        return (F.log(f"{k}_n") - F.col(f"{k}_s") / F.col(f"{k}_n")) / F.log(f"{k}_n")
    contents = F.pow(F.lit(DAMPING), F.col("0_k"))
    low = entropy.filter(F.col("0_n") >= min_pages).filter((1 - contents) * part(0) + contents * part(1) < importance)
    return low.groupBy("host").agg(F.collect_set("path").alias("noise"))


def main_text(page: str, noise: frozenset = frozenset()) -> str:
    """The page's blocks, one a line, without branches in ``noise``.  Where
    the page marks an article or main part, only that part counts, and it
    stays whole if nothing else would be left of it."""
    blocks, _ = page_blocks(page)
    marked = [b for b in blocks if b[1]]
    kept = marked or blocks
    if noise:
        kept = [b for b in kept if not any(_key(*b[0][:n]) in noise for n in range(_main_depth(b[0]) + 1, len(b[0]) + 1))]
    return "\n".join(t for _, _, t in kept or marked)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    Null and empty pages have an empty text; pages without a url are read on
    their own; repeated rows are kept and other columns ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"),
                        F.when(host != "", host).alias("host"))
    # few sites have such branches; Spark sends them to all tasks if the stored table is small
    noise = stored(site_noise(rows), "site-noise")

    def run(batches):
        for b in batches:
            text = [main_text(page, frozenset(n) if n is not None else frozenset())
                    for page, n in zip(texts_of(b["html"]), b["noise"])]
            yield b[["page_id", "url"]].assign(text=text, n_chars=list(map(len, text)))
    ids = dict(rows.dtypes)["page_id"]
    return rows.join(noise, "host", "left").select("page_id", "url", "html", "noise").mapInPandas(
        run, f"page_id {ids}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract_pages(table(spark, folder, "pages"))

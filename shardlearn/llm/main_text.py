"""Main text of web pages: the stretch of a page with the highest total score.

Every word scores positive and every tag negative. Menus, lists of links and forms
have many tags for few words, so the best contiguous stretch is the article. One
linear scan finds it.

How much a tag costs is learned from labelled pages: those whose publishers mark
their main text with ``<article>`` or ``<main>``. A tag's cues are its element name
and the words of its class, id and role. Cues that stand mostly outside main texts
cost most. A container with such a cue is furniture, like a menu, an advert or
reader comments: it scores by its opening tag alone, and its text is never returned,
not even from the middle of an article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled pages from which the cues' weights are learned.
LABELLED_PAGES = 1000
#: A cue needs this many tags in labelled pages for a weight of its own.
MIN_TAGS = 5
#: Score of a word.
WORD_SCORE = 1.0
#: Score of a tag without a telling cue, and the lowest score of any tag.
TAG_SCORE, LOWEST_SCORE = -0.05, -4.0
#: Score for entering or leaving an element that marks a main text.
BORDER_SCORE = -20.0
#: Containers with a cue that scores no more than this are furniture, and score this as a whole. Neighbours score once.
FURNITURE_SCORE = -1.5
#: Before pages are seen, furniture and links count like this many tags outside main texts.
PRIOR_TAGS, PRIOR_LINKS = 50, 10

#: Names of elements and classes that usually hold no part of an article.
FURNITURE = frozenset("""
    ad ads advert advertisement advertising adverts alert aside author-box banner breadcrumb breadcrumbs button comment
    comments consent contentinfo cookie cookies dialog discussion disqus footer form gdpr header login masthead menu modal
    nav navbar navigation newsletter notice notification pagination popup promo promotion recommended related reply search
    select share sharing sidebar signup skip social sponsor sponsored subscribe svg template toolbar widget
    """.split())
#: Elements that mark a main text.
MAIN = frozenset(["article", "main"])
#: Elements whose names say nothing about their text. They only cost a tag's score.
PLAIN = frozenset("""
    b body br center div em font h1 h2 h3 h4 h5 h6 html i main article p section small span strong table tbody td th tr u
    """.split())
#: Elements that furniture is made of, but that articles have as well: they cost, and keep their text.
SHARED = frozenset("a abbr blockquote code dd dl dt figcaption figure img li ol picture pre ul video".split())
#: The elements of which menus are made.
LINKS = frozenset(["a", "li"])
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end a block of text.
INLINE = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q ruby s samp small source
    span strike strong sub sup time tt u var wbr
    """.split())
#: Elements that count as white space.
SPACE = frozenset(["br", "td", "th"])

MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)                                                                   # comments
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])                   # elements without text of the page
      .*?(?:</(?P=raw)(?=[\s/>])[^>]*(?:>|\Z)|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)                                               # tags; > may stand in quotes
      (?P<attributes>(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    """, re.IGNORECASE | re.DOTALL | re.VERBOSE)
CUE_VALUES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])(?!\s*=\s*["']?false)|display\s*:\s*none""", re.IGNORECASE)
CUE_WORD = re.compile("[a-z]+")

RESULT = "page_id long, url string, text string, n_chars long"


def cues(name: str, attributes: str, in_main: bool) -> list[str]:
    """What a tag says about its text. The header of an article is part of it, that of a page isn't."""
    found = [] if name in PLAIN else [name]
    if attributes and not attributes.isspace():
        for value in CUE_VALUES.findall(attributes):
            found += CUE_WORD.findall(value.lower())
        if HIDDEN.search(attributes):
            found.append("dialog")
    return [c for c in found if c != "header"] if in_main else found


def parts(html: str) -> Iterator[tuple[str, str, list[str], int]]:
    """Texts and tags of a page in order: (kind, text or element name, cues, number of open main elements).

    The kind is "text", "open", "close" (once for every element that a tag closes) or "void".
    """
    stack, opened, place, mains = [], Counter(), 0, 0
    for match in MARKUP.finditer(html):
        if match.start() > place:
            yield "text", html[place:match.start()], [], mains
        place = match.end()
        name = match["name"]
        if name is None:
            continue
        name = name.lower()
        if match["end"]:
            while opened[name]:
                last = stack.pop()
                opened[last] -= 1
                mains -= last in MAIN
                yield "close", last, [], mains
                if last == name:
                    break
        elif name in VOID:
            yield "void", name, [], mains
        else:
            yield "open", name, cues(name, match["attributes"], mains > 0), mains
            stack.append(name)
            opened[name] += 1
            mains += name in MAIN
    if place < len(html):
        yield "text", html[place:], [], mains


def count_cues(html: str) -> Counter:
    """Tags with each cue inside and outside a page's main text."""
    counts = Counter()
    for kind, name, found, mains in parts(html):
        if kind == "open" and name not in MAIN:
            counts.update((cue, mains > 0) for cue in set(found))
    return counts


def tag_scores(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Scores of cues from their numbers of tags inside and outside main texts."""
    scores = {}
    for cue in FURNITURE | LINKS | set(counts):
        inside, outside = counts.get(cue, (0, 0))
        outside += PRIOR_TAGS * (cue in FURNITURE) + PRIOR_LINKS * (cue in LINKS)
        scores[cue] = min(TAG_SCORE, max(LOWEST_SCORE, math.log((inside + 1) / (outside + 1))))
    return scores


def main_text(html: str | None, scores: dict[str, float]) -> str:
    """The text of the blocks in which the page's best stretch lies, two line breaks apart."""
    total, best, start, region = 0.0, 0.0, 0, (0, 0)
    pieces = []  # texts of the page, with None between blocks
    depth = furniture = 0
    after_text = True
    for kind, value, found, _ in parts(html or ""):
        score = TAG_SCORE
        if kind == "close":
            depth -= 1
            if furniture > depth:
                furniture = 0
                continue
        elif kind == "open":
            depth += 1
        if furniture:
            continue
        if kind == "text":
            value = unescape(value)
            score = WORD_SCORE * len(value.split())
            after_text |= score > 0
            pieces.append(value)
        elif value in SPACE:
            pieces.append(" ")
        elif value not in INLINE:
            pieces.append(None)
        if kind == "open":
            score = min([score] + [scores.get(c, 0.0) for c in found])
            if any(scores.get(c, 0.0) <= FURNITURE_SCORE for c in found if c not in SHARED):
                furniture, score, after_text = depth, FURNITURE_SCORE * after_text, False
        elif kind == "close" and value in LINKS:
            score = scores.get(value, TAG_SCORE)
        if kind != "text" and value in MAIN:
            score = BORDER_SCORE
        total += score
        if total <= 0:
            total, start = 0.0, len(pieces)
        elif total > best:
            best, region = total, (start, len(pieces))
    start, end = region
    while 0 < start < end and pieces[start - 1] is not None:
        start -= 1
    while start < end < len(pieces) and pieces[end] is not None:
        end += 1
    blocks = [[]]
    for piece in pieces[start:end]:
        if piece is None:
            blocks.append([])
        else:
            blocks[-1].append(piece)
    texts = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)


def learn_tag_scores(pages: DataFrame, labelled_pages: int = LABELLED_PAGES, html_column: str = "html") -> dict[str, float]:
    """Scores of cues, from up to ``labelled_pages`` different pages that mark their main text.

    The pages are those with the smallest hashes, so a run can be repeated. Without
    labelled pages, the scores come from ``FURNITURE`` alone.
    """
    html = F.col(f"`{html_column}`").cast("string")
    labelled = pages.select(html.alias("html"), F.xxhash64(html).alias("order")).where(
        F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    last = labelled.select("order").distinct().orderBy("order").limit(labelled_pages).agg(F.max("order")).first()[0]

    def count(batches):
        for batch in batches:
            counts = Counter()
            for page in batch.column("html").to_pylist():
                counts.update(count_cues(page))
            names, insides = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(insides, pa.bool_()), pa.array(counts.values(), pa.int64())],
                names=["cue", "inside", "tags"])

    counts = {}
    if last is not None:
        sample = labelled.where(F.col("order") <= last).groupBy("order").agg(F.first("html").alias("html")).select("html")
        summed = sample.mapInArrow(count, "cue string, inside boolean, tags long").groupBy("cue").agg(
            F.sum(F.when(F.col("inside"), F.col("tags")).otherwise(0)).alias("inside"), F.sum("tags").alias("tags"))
        counts = {r.cue: (r.inside, r.tags - r.inside) for r in summed.where(F.col("tags") >= MIN_TAGS).collect()}
    return tag_scores(counts)


def extract_main_text(pages: DataFrame, scores: dict[str, float] | None = None, id_column: str = "page_id",
                      url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Character references are decoded. White space within a block of text becomes one
    space. Without ``scores``, they are learned from ``pages``.

    A page that is null, or has no words outside furniture, has an empty text. An
    unfinished tag ends with the page. Repeated rows are pages of their own. Other
    columns play no part. An empty table gives an empty one.
    """
    scores = learn_tag_scores(pages, html_column=html_column) if scores is None else scores

    def extract(batches):
        for batch in batches:
            texts = [main_text(html, scores) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    columns = [F.col(f"`{c}`").cast(kind).alias(name) for c, kind, name in
               ((id_column, "long", "page_id"), (url_column, "string", "url"), (html_column, "string", "html"))]
    return pages.select(*columns).mapInArrow(extract, RESULT)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))

"""Main text of web pages by the template that the pages of a host share.

Tokens of a page are its elements, told apart by the tags around them, and its
texts.  Tokens that occur equally often in the same pages of a host form an
equivalence class.  Elements of a class nest in those of another where their paths
do.  The article is found by going from the outermost class inwards, for as long as
one element, not repeated within its page, holds most of the host's running text.
A text that is there exactly as often as an element around it belongs to the
template.  What the article holds besides is the page's text.

Occurrence vectors are never collected: a sum of page hashes, weighted by count,
stands for each vector, so a host with a third of all pages is summed up in parts.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.batches import map_texts
from platewatch.session import shared_dir

# Different pages of a host that must hold a text before it can belong to the template.
MIN_PAGES = 5

# A template has no tokens that fewer than one page in so many of its host holds, which bounds its size.
RAREST = 1000

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)>?|<[!?][^>]*>?",
                    re.S)
ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Stands for the page itself, around all of its tags.
PAGE = "#page."

VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr math mfrac mi mn mo mroot mrow msqrt mstyle msub msubsup msup mtext".split())
RAW_TAGS = frozenset("script style textarea title noscript template iframe svg".split())
RAW_ENDS = {name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?", re.I) for name in RAW_TAGS}
# Tags that a new one of their kind closes, as authors leave out their end tags.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# Tags whose classes say nothing about what they are.
NAMED_TAGS = frozenset("html body main article".split())
ARTICLE_TAGS = frozenset(["main", "article"])
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
LIST_TAGS = frozenset("li dd".split())
FURNITURE_TAGS = frozenset("head nav header footer aside form button select dialog menu".split())
# Names of adverts, notices and reader comments, whatever tag bears them.
REMARKS = re.compile(
    r"(?:^|\s)(?:ads?|ad[-_]\S+|advert\S*|sponsor\S*|cookies?|cookie[-_]\S+|consent\S*|comments?|comments?[-_]\S+|disqus\S*|"
    r"feedback|replies|respond)(?=\s|$)", re.I)
# Names of other parts around an article; a paragraph or heading may bear them too.
FRAMES = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top)[-_])?(?:banner|promo|nav|navbar|navigation|menu|breadcrumbs?|header|footer|sidebar|notice|"
    r"popup|modal|newsletter|subscribe|share|sharing|social|related|login|search|widget)(?=\s|$)", re.I)


def _role(attributes: str) -> str:
    return re.sub(r"\d\d+", "#", " ".join(next(filter(None, m), "") for m in ROLE.findall(attributes))).strip()


def blocks(html: str) -> Iterator[tuple[tuple[str, ...], tuple[int, ...], str]]:
    """(path, elements, text) of each block of text in page order.

    A path has the page and the open block tags with their classes, outermost first;
    ``elements`` has the place of each in the page.  Text is decoded, its white space made single
    blanks.  Inline tags don't end a block, unless they hold an advert or the like.
    """
    path = [PAGE]
    elements = [-1]
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[tuple[str, ...], tuple[int, ...], str]]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(path), tuple(elements), text

    while tag := MARKUP.search(html, at):
        name = (tag[2] or "").lower()
        parts.append(html[at:tag.start()])
        at = tag.end()
        own = [depth for depth, open_ in enumerate(path) if open_.split(".", 1)[0] == name] if tag[1] else []
        role = "" if tag[1] or not tag[3] or name in NAMED_TAGS else _role(tag[3]).replace("/", " ")
        if not name or name in INLINE_TAGS and not own and not REMARKS.search(role):
            continue
        yield from block()
        if tag[1]:
            if own:
                del path[own[-1]:], elements[own[-1]:]
        elif name in RAW_TAGS:
            # What looks like markup inside is none: only the element's own end tag counts.
            end = RAW_ENDS[name].search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID_TAGS:
            if name in SELF_CLOSING and path and path[-1].split(".", 1)[0] == name:
                path.pop()
                elements.pop()
            path.append(f"{name}.{role}")
            elements.append(tag.start())
    parts.append(html[at:])
    yield from block()


def page_tokens(html: str) -> tuple[list[tuple], list[tuple]]:
    """(slots, tokens) of a page, without its adverts, comments, menus, forms and the like.

    Slots are (path, text hash, text) in page order.  Tokens are (path, text hash, count,
    chars, total, beside): for an element the hash is None, ``chars`` of the page's
    ``total`` running text are inside, and ``beside`` is the depth of the innermost
    element around it that directly holds paragraphs or text.  Lists, which menus are
    made of, don't count as running text.  A tag that holds most of it wraps the page,
    whatever its name, unless the page has an article elsewhere.
    """
    found = []
    held: Counter[int] = Counter()
    around_articles: set[int] = set()
    for path, elements, text in blocks(html):
        tags = [token.partition(".") for token in path]
        if any(REMARKS.search(role) for _, _, role in tags):
            continue
        running = 0 if any(tag in LIST_TAGS or tag == "nav" for tag, _, _ in tags) else len(text)
        found.append((path, elements, tags, running, text))
        for element in elements:
            held[element] += running
        around_articles.update(*(elements[:depth] for depth, (tag, _, _) in enumerate(tags) if tag in ARTICLE_TAGS))
    slots, direct, inside = [], set(), defaultdict(lambda: [set(), 0])
    texts: Counter[tuple[str, int]] = Counter()
    wrappers = {element for element, chars in held.items() if 2 * chars > held[-1]}
    if around_articles:
        wrappers &= around_articles
    total = 0
    for path, elements, tags, running, text in found:
        if any((tag in FURNITURE_TAGS or tag not in TEXT_TAGS and FRAMES.search(role)) and element not in wrappers
               for (tag, _, role), element in zip(tags, elements, strict=True)):
            continue
        name, key = "/".join(path), xxhash.xxh64_intdigest(text) - 2 ** 63
        slots.append((name, key, text))
        texts[name, key] += 1
        total += running
        if running:
            direct.add(path)
            if tags[-1][0] in TEXT_TAGS:
                direct.add(path[:-1])
        for depth, element in enumerate(elements, 1):
            inside[path[:depth]][0].add(element)
            inside[path[:depth]][1] += running
    tokens = [("/".join(path), None, len(places), chars, total, max((d for d in range(1, len(path)) if path[:d] in direct), default=0))
              for path, (places, chars) in inside.items()]
    return slots, tokens + [(path, key, count, 0, 0, 0) for (path, key), count in texts.items()]


def _token_rows(pages: list[str]) -> list[pa.Array]:
    slot = pa.struct([("path", pa.string()), ("key", pa.int64()), ("text", pa.string())])
    token = pa.struct([("path", pa.string()), ("key", pa.int64()), ("n", pa.int64()), ("chars", pa.int64()),
                       ("total", pa.int64()), ("beside", pa.int32())])
    found = [page_tokens(html) for html in pages]
    return [pa.array([[dict(zip(kind.names, row, strict=True)) for row in page[part]] for page in found], pa.list_(kind))
            for part, kind in enumerate((slot, token))]


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without port and user; the empty string where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _within(path: Column, element: Column) -> Column:
    return F.startswith(F.concat(path, F.lit("/")), F.concat(element, F.lit("/")))


def host_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, regions, fixed): elements that may hold the article, and the texts of the template.

    ``pages`` has host, page (a hash of the row), content (a hash of its texts) and tokens.
    """
    # Copies of a page tell nothing about its template, so pages with different texts are counted.
    vectors = (pages.select("host", "page", "content", F.explode("tokens").alias("token")).select("host", "page", "content", "token.*")
               .groupBy("host", "path", "key")
               .agg(F.sum(F.col("page").cast("decimal(38,0)") * F.col("n").cast("decimal(10,0)")).alias("vector"),
                    F.count_distinct("content").alias("different"), F.count(F.lit(1)).alias("pages"),
                    F.count_if(F.col("n") == 1).alias("alone"), F.sum("chars").alias("chars"), F.sum("total").alias("total"),
                    F.max("beside").alias("beside"))
               .where(F.col("key").isNull() | (F.col("different") >= min_pages)))
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    tags = F.split("path", "/")
    main = F.array_position(F.transform(tags, lambda tag: tag.isin("main.", "article.")), True)
    region = (F.col("key").isNull() & (2 * F.col("alone") > F.col("pages")) & (2 * F.col("chars") > F.col("total"))
              & ((F.col("beside") == 0) | (F.col("beside") < main)))
    # Members of a class occur in the same pages, so a class is no larger than a page.
    classes = (vectors.join(sizes, "host").where(F.col("pages") * RAREST >= F.col("host_pages"))
               .groupBy("host", "vector").agg(F.collect_list(F.struct("path", "key", region.alias("region"))).alias("tokens")))
    fixed = F.filter("tokens", lambda text: text["key"].isNotNull() & F.exists(
        "tokens", lambda element: element["key"].isNull() & _within(text["path"], element["path"])))
    return (classes.select("host", F.transform(F.filter("tokens", lambda t: t["region"]), lambda t: t["path"]).alias("regions"),
                           F.transform(fixed, lambda t: F.struct(t["path"], t["key"])).alias("fixed"))
            .groupBy("host").agg(F.flatten(F.collect_list("regions")).alias("regions"), F.flatten(F.collect_list("fixed")).alias("fixed")))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 min_pages: int = MIN_PAGES) -> DataFrame:
    """(id, url, text): the article of each page, its blocks joined by single blanks.

    A NULL or empty page, and one without text besides its template, gives the empty
    string; an empty table gives an empty one.  Pages without a host share one;
    repeated rows each give a row; other columns are not read.  A page is parsed once
    and whole, however long, and its parts are written below ``spark.checkpoint.dir``.
    """
    spark = pages.sparkSession
    folder = f"{shared_dir(spark)}/pages-{uuid.uuid4().hex}"
    row = F.struct(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"))
    (map_texts(pages.select(row.alias("row"), F.col(f"`{html_col}`").alias("html")), "row", "html",
               "slots array<struct<path:string,key:bigint,text:string>>, "
               "tokens array<struct<path:string,key:bigint,n:bigint,chars:bigint,total:bigint,beside:int>>", _token_rows)
     .select("row", "slots", "tokens", url_host(F.col("row.url")).alias("host"), F.xxhash64("row").alias("page"),
             F.xxhash64(F.transform("slots", lambda slot: slot["key"])).alias("content"))
     .write.option("compression", "zstd").parquet(f"{folder}/parsed"))
    parsed = spark.read.parquet(f"{folder}/parsed")
    # Hosts with over a thousandth of all pages, a thousand at most, are dealt to parts of about that size.
    share = F.ceil(F.col("count") * 1000 / max(parsed.count(), 1))
    parts = F.broadcast(parsed.groupBy("host").count().select("host", share.alias("parts")).where("parts > 1"))
    # Written, the templates have a known size: Spark broadcasts them only if they are small, and then pages aren't shuffled.
    (host_templates(parsed, min_pages).join(parts, "host", "left")
     .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
     .write.parquet(f"{folder}/templates"))
    templates = spark.read.parquet(f"{folder}/templates")
    here = F.filter("regions", lambda region: F.exists("slots", lambda slot: _within(slot["path"], region)))
    innermost = F.array_max(F.transform(here, lambda region: F.struct(F.size(F.split(region, "/")).alias("depth"), region.alias("path"))))
    kept = F.filter("slots", lambda slot: (F.col("region").isNull() | _within(slot["path"], F.col("region")))
                    & ~F.array_contains("fixed", F.struct(slot["path"], slot["key"])))
    return (parsed.select("row", "slots", "host", "page").join(parts, "host", "left")
            .withColumn("part", F.pmod("page", F.coalesce("parts", F.lit(1))))
            .join(templates, ["host", "part"], "left")
            .withColumn("region", innermost["path"])
            .withColumn("fixed", F.coalesce("fixed", F.array().cast("array<struct<path:string,key:bigint>>")))
            .select(F.col("row.id").alias(id_col), F.col("row.url").alias(url_col),
                    F.array_join(F.transform(kept, lambda slot: slot["text"]), " ").alias("text")))

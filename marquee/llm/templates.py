"""Main text of web pages, by deducing the template that the pages of a host share.

The tokens of a page are its text blocks, each told apart by the tags around it
and by how often it stood on the page before.  Tokens on the same pages of a host
form an equivalence class.  Classes on most pages, whose tokens keep their order
and lie within one slot of the classes around them, are the host's template.
What stands in its slots is content, unless the slot lies in a part of the page
that is marked as a menu, a footer, a comment and the like.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import load, saved

#: Elements without content of their own, and those whose content is no text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas textarea select button".split())
#: Elements that are no part of an article wherever they stand.
APART = frozenset("nav footer aside form menu dialog".split())
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_OTHERS = (
    "ad|ads|advert|adverts|advertisement|advertising|sponsor|sponsored|promo|promotion|related|recommended|"
    "comment|comments|reply|replies|respond|disqus"
)
_MARKS = (
    _OTHERS + "|nav|navbar|navigation|menu|breadcrumb|breadcrumbs|footer|masthead|banner|sidebar|widget|share|sharing|social|"
    "cookie|cookies|consent|notice|notices|alert|popup|modal|newsletter|subscribe|signup|login|pagination|pager|skip|"
    "complementary|contentinfo"
)
#: Words in class, id or role that mark a part as no article.
MARKS = re.compile(rf"(?<![a-z])(?:{_MARKS}|search)(?![a-z])")
#: Of these, words for parts whose articles are comments, advertisements or teasers of other pages.
OTHERS = re.compile(rf"(?<![a-z])(?:{_OTHERS})(?![a-z])")
#: Whole names that mark a part within an article; ``share-price`` and the like may be what the article is about.
INNER = re.compile(
    r"(?:(?:post|entry|article|page|site|content|inline|in|top|bottom|left|right|wp|js)-)*"
    rf"(?:{_MARKS}|search(?=-))"
    r"(?:-(?:bar|box|button|buttons|link|links|icons|list|form|section|area|block|slot|unit|wrapper|container|body|item|"
    r"thread|widget|post|posts|article|articles|content|text|message|\d+))*"
)
#: Names that describe the layout around a part, not the part.
LAYOUT = re.compile(r"(?<![\w-])(?:(?:has|with|no|without)-[\w-]+|elementor-widget)")
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>?|<[!?][^>]*>?",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Opening one of these ends an open one of the same kind.
_ENDS_ITSELF = frozenset("p li dt dd tr td th option".split())


#: Where a block stands: in an article element, in one that a marked part such as a widget wraps, or in the main element.
ARTICLE, WRAPPED, MAIN = 1, 2, 3
#: How a part is set apart: by a mark that may also wrap the article, or with all it holds.
MARKED, CLOSED = 1, 2


def blocks(page: str) -> Iterator[tuple[str, str, int, int]]:
    """The text blocks of a page: path of tags, text, in which kind of article element (or 0), and how set apart (or 0)."""
    stack: list[tuple[str, int, int]] = []  # tag, in an article, apart
    held: list[str] = []
    at = 0

    def block():
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            _, inside, apart = stack[-1] if stack else ("", 0, 0)
            yield "/".join(t for t, _, _ in stack if t not in INLINE), text, inside, apart

    for token in _TOKEN.finditer(page):
        held.append(page[at : token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield from block()
        elif tag == "br":
            held.append(" ")
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None and (tag not in INLINE or depth == len(stack) - 1 or all(t in INLINE for t, _, _ in stack[depth:])):
                del stack[depth:]
        elif tag not in VOID:
            if tag not in INLINE:
                while stack and (stack[-1][0] in INLINE or stack[-1][0] == tag and tag in _ENDS_ITSELF):
                    stack.pop()
            _, inside, apart = stack[-1] if stack else ("", 0, 0)
            marks = " ".join(a or b or c for a, b, c in _NAMED.findall(token[4] or ""))
            marks = LAYOUT.sub(" ", re.sub(r"([a-z])([A-Z])", r"\1-\2", marks).lower().replace("_", "-"))
            if tag == "main":
                inside, apart = MAIN, 0 if apart == MARKED else apart
            elif tag == "article" and any(map(INNER.fullmatch, marks.split())):
                apart = CLOSED
            elif tag == "article":
                if not inside:
                    inside = WRAPPED if apart == MARKED else ARTICLE
                    apart = 0 if apart == MARKED else apart
            elif tag in APART or tag in HIDDEN or tag == "header" and not inside:
                apart = CLOSED
            elif inside:
                apart = CLOSED if any(map(INNER.fullmatch, marks.split())) else apart
            elif tag not in ("html", "body") and MARKS.search(marks):
                apart = max(apart, CLOSED if OTHERS.search(marks) else MARKED)
            stack.append((tag, inside, apart))
    held.append(page[at:])
    yield from block()


def _tokens(found: list[tuple[str, str, int]]) -> list[int]:
    """A number for each block, from its path, its text and how often both stood on the page before."""
    seen: Counter[tuple[str, str]] = Counter()
    numbers = []
    for path, text, _ in found:
        body = f"{seen[path, text]}\n{path}\n{text}".encode()
        seen[path, text] += 1
        numbers.append(int.from_bytes(hashlib.blake2b(body, digest_size=8).digest(), "little", signed=True))
    return numbers


def host_templates(pages: DataFrame, least_pages: int = 8, least_share: float = 0.8, least_tokens: int = 2) -> DataFrame:
    """``host`` and ``classes``: the equivalence classes on most pages of the host, each in the order of its tokens.

    The pages of a token show in a sum of the pages' hashes, so no list of
    occurrences is ever gathered.  All tokens of a class stand on the page with
    its smallest hash, which gives their order.  Pages with equal text count once.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host, page, tokens, places = [], [], [], []
            for h, body in zip(*(c.to_pylist() for c in batch.columns)):
                found = [(path, text, inside) for path, text, inside, apart in blocks(body) if not apart]
                own = [0, *_tokens(found)]  # 0 stands for the page itself
                text = "\n".join(text for _, text, _ in found).encode()
                key = int.from_bytes(hashlib.blake2b(text, digest_size=5).digest(), "little")
                host += [h] * len(own)
                page += [key] * len(own)
                tokens += own
                places += range(len(own))
            columns = [pa.array(host, pa.int64()), pa.array(page, pa.int64()), pa.array(tokens, pa.int64()), pa.array(places, pa.int32())]
            yield pa.record_batch(columns, names=["host", "page", "token", "place"])

    occurrences = pages.select("host", "html").mapInArrow(rows, "host long, page long, token long, place int")
    vectors = (
        occurrences.groupBy("host", "token", "page").agg(F.min("place").alias("place"))
        .groupBy("host", "token")
        .agg(F.count("*").alias("pages"), F.sum("page").alias("vector"), F.min(F.struct("page", "place")).alias("first"))
    )
    vectors = saved(vectors.where((F.col("pages") >= least_pages) | (F.col("token") == 0)), "vectors")
    hosts = vectors.where("token = 0").select("host", F.col("pages").alias("all_pages"))
    common = vectors.where("token <> 0").join(hosts, "host").where(F.col("pages") >= least_share * F.col("all_pages"))
    classes = common.groupBy("host", "vector", "pages", "all_pages").agg(
        F.array_sort(F.collect_list(F.struct("first.place", "token")))["token"].alias("tokens")
    )
    valid = (F.size("tokens") >= least_tokens) | (F.col("pages") >= 0.95 * F.col("all_pages"))
    ranked = F.struct((-F.col("pages")).alias("pages"), (-F.size("tokens")).alias("size"), "tokens")
    return classes.where(valid).groupBy("host").agg(F.array_sort(F.collect_list(ranked))["tokens"].alias("classes"))


def template_places(tokens: list[int], classes: list[list[int]]) -> set[int]:
    """Places of a page's tokens that belong to the template.

    A class counts if it is on the page as a whole and in order, and if it and every class
    before it nest: one of the two lies within a single slot of the other.
    """
    at = {token: place for place, token in enumerate(tokens)}
    nested: list[list[int]] = []
    for tokens_of_class in classes:
        places = [at[t] for t in tokens_of_class if t in at]
        if len(places) == len(tokens_of_class) and all(a < b for a, b in zip(places, places[1:])) and all(
            bisect(other, places[0]) == bisect(other, places[-1]) or bisect(places, other[0]) == bisect(places, other[-1])
            for other in nested
        ):
            nested.append(places)
    return {place for places in nested for place in places}


def main_text(page: str, classes: list[list[int]] | None = None) -> str:
    """Content of a page: what stands in the slots of its template, given by the ``classes`` of its host.

    Of the slots, those in the main element count, else those in article elements, unless more text outside
    of lists stands beside them: then they are teasers.  An article in a marked part may be the page's own
    or a teaser, so it counts as any slot.  An article of which the template would take most, and more than 300
    characters, is a copy of others on its host and stays whole.
    """
    found = [(path, text, inside) for path, text, inside, apart in blocks(page) if not apart]
    taken = template_places(_tokens(found), classes) if classes else set()

    def size(places: list[int]) -> int:
        return sum(len(found[k][1]) for k in places)

    for kind in (MAIN, ARTICLE):
        marked = [k for k, (_, _, inside) in enumerate(found) if inside == kind]
        free = [k for k in marked if k not in taken]
        if size(marked) - size(free) > max(300, size(free)):
            free = marked
        beside = [k for k, (_, _, inside) in enumerate(found) if not inside and k not in taken]
        if free and (kind == MAIN or size([k for k in beside if "li" not in found[k][0].split("/")]) <= size(free)):
            return "\n".join(found[k][1] for k in free)
        if free:
            return "\n".join(found[k][1] for k in beside)
    return "\n".join(text for k, (_, text, _) in enumerate(found) if k not in taken)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null page gives an empty text.  Pages without a host share one template;
    hosts with fewer than eight different pages have none.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", F.xxhash64(host).alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    # At most 200 hosts hold 0.5 % of all pages each; their pages, and copies of their template, go to many tasks.
    sizes = hosted.groupBy("host").count()
    least = sizes.agg(F.sum("count")).first()[0] or 0
    large = F.col("host").isin([r.host for r in sizes.where(F.col("count") * 200 > least).select("host").collect()])
    parts = F.when(large, F.sequence(F.lit(0), F.lit(63))).otherwise(F.array(F.lit(0)))
    templates = saved(host_templates(hosted), "templates").withColumn("part", F.explode(parts))
    hosted = hosted.withColumn("part", F.when(large, F.pmod(F.xxhash64("page_id"), F.lit(64)).cast("int")).otherwise(0))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(body.as_py(), classes.as_py()) for body, classes in zip(batch.column("html"), batch.column("classes"))]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(templates, ["host", "part"], "left").select("page_id", "url", "html", "classes").mapInArrow(
        rows, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(load(spark, data_dir, "pages"))

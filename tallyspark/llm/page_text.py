"""The main text of web pages by site style trees.

The pages of one host are built from the same templates. Merging their element trees shows which branches carry
content and which are furniture: what a branch says is important if it differs from page to page, and so is the way
it is laid out. In branches of low importance, the texts that many pages share are removed from every page of the host.

1. Every page is read once into blocks of text, each with the branches that it stands in. Elements that are
   furniture by their meaning (navigation, forms, adverts, comments, ...) are left out here, however varied their
   text may be. If the page marks its article, only that counts.
2. Per host and branch, the entropy of texts and layouts over the distinct pages gives the importance. These are
   sums over hashes with partial aggregation, so a host with very many pages is no burden to any one task.
3. In an unimportant branch each text is judged by the pages that share it: articles of their own stay on a host
   where most pages are copies of each other.
4. A page that would lose at least half of its text is itself such a copy. What it shares stays where it stands beside
   text of its own. The blocks that are left are joined.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import map_batches, rows_to_batches, table, written

MIN_PAGES = 8  # distinct pages that must share a branch before it is judged
MIN_IMPORTANCE = 0.3
MAX_BROADCAST = 500_000  # texts in branches, as hashes of eight bytes, that are sent to all tasks; with more, pages are shuffled by host
CONTENT_WEIGHT = 0.9  # of the texts in a branch, against its layouts

# Elements without content, elements whose content is not text of the page, and furniture by meaning.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset(
    "aside button datalist dialog footer form head iframe menu nav noscript object select svg template textarea".split()
)
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Words in a class, id or role that mark furniture.
FURNITURE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "commentlist complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted promotion related remark respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words by which a class name tells a state or topic of an element (with-sidebar, comments-open) and not what it is.
STATE_WORDS = frozenset("with without has no category tag open closed enabled disabled".split())
# Which open elements a start tag closes, and the containers that it looks no further than.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "body": ({"head"}, set()),
}
PARAGRAPH = ({"p"}, {"button", "table", "td", "th", "li", "div", "article", "section"})

MAX_DEPTH = 512  # as in browsers, what is nested deeper belongs to the element at this depth
MAX_QUOTED = 2000  # characters of a start tag in which a quoted ">" doesn't end it

# Elements whose content is no markup and no text of the page.
RAW = {tag: re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE) for tag in ("script", "style", "xmp", "noembed", "noframes")}
_TAG_NAME = re.compile(r"<(/?)([a-z][^\s/>]*)", re.IGNORECASE)
_ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
_MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HOST = re.compile(r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", re.IGNORECASE)


def _hash(*parts) -> int:
    return xxhash.xxh3_64_intdigest("\x1f".join(map(str, parts))) - (1 << 63)


def host_of(url: str | None) -> str | None:
    """The host of an absolute URL in lower case, without user and port."""
    found = _HOST.match(url.strip()) if url else None
    return found[1].lower().rstrip(".") if found else None


def _marks(attributes: str) -> tuple[str, bool, bool]:
    """(class and id as written, whether a name in them or the role may mark furniture, whether one surely does).

    A name is sure if it is or begins with a word for furniture.
    """
    found = [(name.lower(), a or b or c) for name, a, b, c in _MARKS.findall(attributes)]
    maybe = sure = False
    for name in " ".join(value for _, value in found).split():
        words = [w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if w]
        if not FURNITURE_WORDS.isdisjoint(words) and STATE_WORDS.isdisjoint(words):
            maybe, sure = True, sure or words[0] in FURNITURE_WORDS
    return " ".join(value for name, value in found if name != "role"), maybe, sure


def tokens(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """(text, whether it is an end tag, tag, attributes) of a page in order; either the text or the tag is empty.

    No place is looked at more than a few times, however broken the page is. A "<" that begins no tag is text.
    """
    at, size, last = 0, len(page), page.rfind(">")
    after = lambda found, length: size if found < 0 else found + length
    while at < size:
        if page[at] != "<":
            stop = after(page.find("<", at), 0)
            yield page[at:stop], False, "", ""
            at = stop
        elif page.startswith("<!--", at):
            at = after(page.find("-->", at + 4), 3)
        elif page.startswith(("<!", "<?"), at):
            at = after(page.find(">", at), 1)
        elif at > last or not (name := _TAG_NAME.match(page, at)):
            yield "<", False, "", ""
            at += 1
        else:
            stop = _ATTRIBUTES.match(page, name.end(), name.end() + MAX_QUOTED).end()
            if page[stop : stop + 1] != ">":
                stop = page.find(">", name.end())
            at, tag = stop + 1, name[2].lower()
            if tag in RAW and not name[1]:
                closing = RAW[tag].search(page, at)
                at = after(page.find(">", closing.end()), 1) if closing else size
            else:
                yield "", bool(name[1]), tag, page[name.end() : stop]


def page_blocks(page: str) -> tuple[list[tuple[str, list[int]]], list[tuple[int, int]]]:
    """(blocks, layouts) of a page outside its furniture.

    A block is its text and the branches it stands in, outermost first. A layout is a branch and a hash of the
    children that one of its elements has.

    Forms and elements with the class of furniture can hold the article too. They are judged at the end: one with at
    least half of the page's text stays, but if its class is sure, only with an article element inside.
    """
    blocks, layouts, text = [], [], []
    doubtful = []  # [characters, whether they are enough to stay] of each such element
    # Open elements: tag, branches from the outermost on, hidden, inside an article, children, places in doubtful.
    stack = [("", (), False, False, [], ())]
    depths = defaultdict(list)  # of the open elements by tag
    skipped = Counter()  # open elements beyond the greatest depth by tag

    def flush() -> None:
        said = " ".join(html.unescape("".join(text)).split()) if text else ""
        text.clear()
        if said:
            blocks.append((said, list(stack[-1][1]), stack[-1][3], stack[-1][5]))
            for i in stack[-1][5]:
                doubtful[i][0] += len(said)

    def close(depth: int) -> None:
        while len(stack) > depth:
            tag, branches, hidden, _, children, within = stack[-1]
            if tag in BLOCKS:
                flush()
            if branches and children and not hidden:
                layouts.append((branches[-1], _hash(*children), within))
            stack.pop()
            depths[tag].pop()

    def innermost(tags, within=()) -> int | None:
        deepest = lambda names: max((depths[t][-1] for t in names if depths[t]), default=0)
        found = deepest(tags)
        return found if found > deepest(within) else None

    for said, end, tag, attributes in tokens(page):
        if said:
            if not stack[-1][2]:
                text.append(said)
            continue
        if tag == "br":
            text.append(" ")
            continue
        if end and skipped[tag]:
            skipped[tag] -= 1
            continue
        if end:
            depth = innermost({tag})
            if depth is not None:
                close(depth)
            continue
        if tag in BLOCKS:
            flush()
            depth = innermost(*CLOSED_BY.get(tag, PARAGRAPH))
            if depth is not None:
                close(depth)
        _, branches, hidden, in_article, children, within = stack[-1]
        children.append(tag)
        if tag in VOID:
            continue
        if len(stack) > MAX_DEPTH:
            skipped[tag] += not attributes.endswith("/") or tag in BLOCKS
            continue
        names, maybe, sure = _marks(attributes) if "=" in attributes else ("", False, False)
        article = tag in ("article", "main")
        if article and not maybe:
            for i in within:
                doubtful[i][1] = True
        maybe = maybe and not article and tag not in ("html", "body")
        furniture = tag in FURNITURE and tag != "form" or tag == "header" and not in_article or maybe and tag not in BLOCKS
        if not furniture and (maybe or tag == "form"):
            within = (*within, len(doubtful))
            doubtful.append([0, not (maybe and sure)])
        if tag in BLOCKS and tag not in ("html", "body"):
            branches = (*branches, _hash(branches[-1] if branches else 0, tag, names))
        if not attributes.endswith("/") or tag in BLOCKS:
            depths[tag].append(len(stack))
            stack.append((tag, branches, hidden or furniture, in_article or article, [], within))
    close(1)
    flush()
    total = sum(len(said) for said, *_ in blocks)
    stays = [enough and 2 * size >= total for size, enough in doubtful]
    if not any(all(stays[i] for i in within) for *_, within in blocks):
        stays = [True] * len(doubtful)  # nothing else would be left
    blocks = [b for b in blocks if all(stays[i] for i in b[3])]
    marked = any(inside for _, _, inside, _ in blocks)
    return (
        [(said, branches) for said, branches, inside, _ in blocks if inside or not marked],
        [(branch, layout) for branch, layout, within in layouts if all(stays[i] for i in within)],
    )


_PAGE_SQL = (
    "page_id long, url string, host string, page long, texts array<string>, branches array<array<long>>, "
    "said array<long>, layouts array<struct<branch:long,layout:long>>"
)
_PAGE = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("host", pa.string()),
        ("page", pa.int64()),
        ("texts", pa.list_(pa.string())),
        ("branches", pa.list_(pa.list_(pa.int64()))),
        ("said", pa.list_(pa.int64())),
        ("layouts", pa.list_(pa.struct([("branch", pa.int64()), ("layout", pa.int64())]))),
    ]
)


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, page = (c[i].as_py() for c in batch.columns)
                blocks, layouts = page_blocks(page or "")
                texts = [said for said, _ in blocks]
                seen = [{"branch": b, "layout": h} for b, h in layouts]
                yield page_id, url, host_of(url), _hash(*texts), texts, [b for _, b in blocks], [_hash(t) for t in texts], seen

    yield from rows_to_batches(rows(), _PAGE, 1000)


def _shares(rows: DataFrame, value: str) -> DataFrame:
    """(host, branch, value, n): the number of distinct pages with each value in a branch."""
    return rows.distinct().groupBy("host", "branch", value).agg(F.count(F.lit(1)).alias("n"))


def _evenness(rows: DataFrame, value: str) -> DataFrame:
    """(host, branch, pages, shared): the number of distinct pages with the branch, and the mean of log(pages that share
    the value) / log(pages) over its values. 0: every page has its own; 1: all pages have the same."""
    pages = rows.distinct().select("host", "branch", "page").distinct().groupBy("host", "branch").agg(F.count(F.lit(1)).alias("pages"))
    sums = _shares(rows, value).groupBy("host", "branch").agg((F.sum(F.col("n") * F.ln("n")) / F.sum("n")).alias("log_shared"))
    return (
        sums.join(pages.filter(F.col("pages") >= MIN_PAGES), ["host", "branch"])
        .select("host", "branch", "pages", (F.col("log_shared") / F.ln("pages")).alias("shared"))
    )


def _place(branch: Column, said: Column) -> Column:
    """A text in a branch as one number."""
    return F.xxhash64(branch, said)


def repeated_texts(pages: DataFrame) -> DataFrame:
    """(host, noise): what to remove from the pages of each host, as texts in branches."""
    known = pages.filter("host is not null")
    said = known.select("host", "page", F.explode(F.arrays_zip("branches", "said")).alias("b")).select(
        "host", "page", F.explode("b.branches").alias("branch"), F.col("b.said").alias("said")
    )
    laid = known.select("host", "page", F.explode("layouts").alias("l")).select("host", "page", "l.branch", "l.layout")
    texts = _evenness(said, "said")
    layouts = _evenness(laid, "layout").select("host", "branch", F.col("shared").alias("same_layout"))

    def importance(shared: Column) -> Column:
        # A branch without elements of its own is judged by its texts alone.
        layout = F.coalesce(1 - F.col("same_layout"), 1 - shared)
        return CONTENT_WEIGHT * (1 - shared) + (1 - CONTENT_WEIGHT) * layout

    branches = texts.join(layouts, ["host", "branch"], "left").filter(importance(F.col("shared")) < MIN_IMPORTANCE)
    return (
        _shares(said, "said")
        .filter("n > 1")
        .join(branches, ["host", "branch"])
        .filter(importance(F.ln("n") / F.ln("pages")) < MIN_IMPORTANCE)
        .groupBy("host")
        .agg(F.collect_list(_place(F.col("branch"), F.col("said"))).alias("noise"))
    )


def extract_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space and blocks are joined by line feeds. A null or empty page, or one
    without an article, has an empty text. Pages without a host in their url are judged by themselves. A page that shares
    at least half of its text with others keeps the shared blocks in elements that also hold a block of its own, or all
    of them if there is no such element. Repeated rows each give their own row but count once for their
    host; other columns are ignored and an empty table gives an empty result.
    """
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    read = written(map_batches(source, _read_pages, _PAGE_SQL), "page-blocks")
    noise = written(repeated_texts(read), "site-noise")
    listed = noise.agg(F.sum(F.size("noise"))).first()[0] or 0
    if listed <= MAX_BROADCAST:  # spares shuffling all texts by host
        noise = F.broadcast(noise)
    joined = read.select("page_id", "url", "host", "texts", "branches", "said").join(noise, "host", "left")
    places = lambda i: F.transform(F.get("branches", i), lambda branch: _place(branch, F.get("said", i)))
    shared = lambda i: F.arrays_overlap(places(i), F.coalesce("noise", F.array().cast("array<long>")))
    blocks = F.transform(
        "texts",
        lambda said, i: F.struct(
            said.alias("said"),
            shared(i).alias("shared"),
            # The element around the block's own one; 0 is the page.
            F.coalesce(F.get(F.get("branches", i), F.size(F.get("branches", i)) - 2), F.lit(0)).alias("around"),
        ),
    )
    size = lambda of: F.aggregate(of, F.lit(0), lambda sum_, b: sum_ + F.length(b["said"]))
    own = F.filter("blocks", lambda b: ~b["shared"])
    beside = F.filter("blocks", lambda b: ~b["shared"] | F.array_contains(F.col("around_own"), b["around"]))
    left = (
        F.when(2 * size(F.col("own")) > size(F.col("blocks")), F.col("own"))
        .when(F.size(beside) > F.size("own"), beside)
        .otherwise(F.col("blocks"))
    )
    joined = (
        joined.select("page_id", "url", blocks.alias("blocks"))
        .withColumn("own", own)
        .withColumn("around_own", F.transform("own", lambda b: b["around"]))
    )
    text = F.array_join(F.transform(left, lambda b: b["said"]), "\n")
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, source: str) -> DataFrame:
    """The article of every crawled page as plain text."""
    return extract_texts(table(spark, source, "pages"))

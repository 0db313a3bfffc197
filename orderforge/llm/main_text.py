"""Main text of web pages from templates deduced per host.

1. Containers and texts are tokens. Tokens that occur equally often on every page of a host form an equivalence class. An
   order-independent hash over (page, occurrences) stands for that vector, so a host of any size is summed before the
   shuffle and never gathered.
2. Containers nest, and so do their classes. In each class, the deepest container that holds nearly all text of its
   pages, and another text on each, is the slot of the main text. Only text in that slot counts.
3. Texts in the class of a container come and go with the markup: they are the template, and dropped.

Article and main elements say where a page's text is, so beside one no other text counts, and no slot lies deeper. Menus,
adverts and the like that their names give away never count. Copies of one page count once, as they tell nothing about
what changes between pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARTICLE, ASIDE, OPEN = "article", "aside", ""
#: Roles that elements have by their name.
ELEMENT_ROLES = dict.fromkeys(["article", "main"], ARTICLE) | dict.fromkeys(
    "head nav footer aside form button select textarea menu dialog iframe object noscript template svg".split(), ASIDE
)
#: Words in a class, id or role attribute that name something other than the article.
ASIDE_WORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    notices popup promo related replies respond search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
#: Words that may stand beside these in one name: main-nav is a menu, but no-sidebar and comments-open tell of the layout.
PART_WORDS = set("area bar block bottom box container global inner item items links list main page post section site slot top wrap wrapper".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that a stray end tag of a smaller one does not close.
CONTAINERS = set("body article main section div nav header footer aside form table td th ul ol dl figure blockquote".split()) | {""}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+", re.I)


def text_blocks(html: str) -> Iterator[tuple[str, str, str]]:
    """Container, role and text of each block of a page, and an empty text where a container starts.

    A container is the path of named elements around a block; those without a class, id or role are numbered. White space
    is not yet collapsed.
    """
    numbers: Counter[str] = Counter()
    stack = [("", "", OPEN)]
    run: list[str] = []
    at = 0
    for m in [*_MARKUP.finditer(html), None]:
        text = html[at : m.start() if m else len(html)]
        if text:
            run.append(unescape(text))
        at = m.end() if m else at
        name = (m[3] or "").lower() if m else ""
        if m and (not name or name in INLINE and not m[4]):
            if name and name not in VOID:
                stack = _moved(stack, name, bool(m[2]), stack[-1][1], stack[-1][2])
            continue
        if run and not (name in INLINE and m[2] and stack[-1][0] == name and len(stack) > 1 and stack[-2][1:] == stack[-1][1:]):
            yield *stack[-1][1:], "".join(run)
            run = []
        if not m or name in VOID:
            continue
        path, role = stack[-1][1:]
        if not m[2]:
            names = [_WORDS.findall(n.lower()) for found in _NAMES.findall(m[4]) for n in "".join(found).split()]
            words = [w for n in names for w in n]
            if name in CONTAINERS or words or name in ELEMENT_ROLES:
                path = f"{path}/{'.'.join([name, *words])}"
                if not words:
                    numbers[path] += 1
                    path = f"{path}:{numbers[path]}"
            role = ELEMENT_ROLES.get(name, role)
            # A page header is no part of an article, an article's own header is.
            if name == "header" and role != ARTICLE or name not in ("html", "body", "article", "main") and any(map(_names_aside, names)):
                role = ASIDE
            if stack[-1][2] == ASIDE:
                role = ASIDE
            if name == "body":
                stack, path, role = stack[:1], "/body", OPEN
        stack = _moved(stack, name, bool(m[2]), path, role)
        if not m[2] and path != stack[-2][1]:
            yield path, role, ""


def _names_aside(words: list[str]) -> bool:
    """Whether the words of one class, id or role name something other than the article."""
    return not ASIDE_WORDS.isdisjoint(words) and ASIDE_WORDS.union(PART_WORDS).issuperset(words)


def _token(path: str, text: str = "") -> int:
    """Key of a container, or of a text in it."""
    return int.from_bytes(blake2b(f"{path}\0{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _moved(stack: list, name: str, closes: bool, path: str, role: str) -> list:
    """The open elements after a start or end tag."""
    if not closes:
        stack.append((name, path, role))
        return stack
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth][0] == name:
            return stack[:depth]
        if stack[depth][0] in CONTAINERS and name not in CONTAINERS:
            break
    return stack


def _counted(blocks: list[tuple[str, str, str]]) -> tuple[str, list[tuple[str, str, str]]]:
    """The role that the main text of a page has, and the blocks with white space collapsed."""
    blocks = [(path, role, " ".join(text.split())) for path, role, text in blocks]
    return (ARTICLE if any(role == ARTICLE and text for _, role, text in blocks) else OPEN), blocks


def _contents(blocks: list[tuple[str, str, str]], counted: str) -> dict[str, tuple[int, int]]:
    """Characters in each container and those inside it, and a hash of these texts. Nothing within an article is listed."""
    inside = {path for path, role, _ in blocks if role == ARTICLE}
    found: dict[str, tuple[int, int]] = {}
    for path, role, text in blocks:
        if role == counted and text:
            chars, content = found.get(path, (0, 0))
            found[path] = chars + len(text), content ^ _token("", text)
    levels: dict[int, set[str]] = {}
    for path in found:
        levels.setdefault(path.count("/"), set()).add(path)
    for depth in range(max(levels, default=0), 0, -1):
        for path in levels.get(depth, ()):
            outer = path.rpartition("/")[0]
            chars, content = found.get(outer, (0, 0))
            found[outer] = chars + found[path][0], content ^ found[path][1]
            levels.setdefault(depth - 1, set()).add(outer)
    return {path: of for path, of in found.items() if path.rpartition("/")[0] not in inside}


TOKENS = pa.schema(
    [("host", pa.string()), ("copy", pa.int64()), ("token", pa.int64()), ("is_text", pa.bool_()), ("times", pa.int64())]
    + [(name, pa.int64()) for name in ("depth", "chars", "page_chars", "content")]
)


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each page, with what its containers hold."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            counted, blocks = _counted(list(text_blocks(html.as_py() or "")))
            copy = _token("", "\0".join(f"{path}\0{text}" for path, role, text in blocks if role != ASIDE))
            texts = Counter(_token(path, text) for path, role, text in blocks if role == OPEN and text)
            starts = Counter(path for path, role, text in blocks if role != ASIDE and not text)
            contents = _contents(blocks, counted)
            total = contents.get("", (0, 0))[0]
            rows += [(host, copy, token, True, times, 0, 0, 0, 0) for token, times in texts.items()]
            rows += [(host, copy, _token(path), False, times, path.count("/"), contents.get(path, (0, 0))[0], total, contents.get(path, (0, 0))[1]) for path, times in starts.items()]
            # The page is a container as well, for texts that stand on every one.
            rows.append((host, copy, PAGE, False, 1, 0, 0, total, 0))
        columns = list(zip(*rows, strict=True)) or [[]] * len(TOKENS)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TOKENS.types, strict=True)], schema=TOKENS)


#: Key of the page as a whole.
PAGE = _token("page")
#: Hosts with most pages, and the parts into which the pages of each are split. No other host has over 1 % of all pages.
LARGE_HOSTS, HOST_PARTS = 100, 64


@dataclass(frozen=True)
class MainText:
    """Settings: different pages, and share of a host's different pages, that a token class needs to be template, and the
    share of its pages' text that a container needs to be the slot of the main text."""

    min_pages: int = 3
    min_share: float = 0.1
    slot_share: float = 0.9

    def templates(self, pages: DataFrame) -> DataFrame:
        """Per host, the keys of the texts that belong to its template, and of the slots that hold main texts."""
        found = pages.select("host", "html").mapInArrow(
            _page_tokens,
            "host string, copy long, token long, is_text boolean, times long, depth long, chars long, page_chars long, content long",
        )
        slot = (F.max("times") == 1) & (F.min("content") != F.max("content")) & (F.sum("chars") >= self.slot_share * F.sum("page_chars"))
        tokens = (
            found.distinct()
            .groupBy("host", "token", "is_text")
            .agg(
                F.count("*").alias("pages"),
                F.bit_xor(F.xxhash64("copy", "times")).alias("vector"),
                F.max("depth").alias("depth"),
                slot.alias("is_slot"),
            )
            .where(F.col("pages") >= self.min_pages)
            .checkpoint()
        )
        hosts = tokens.where(F.col("token") == PAGE).select(F.col("host").alias("of"), F.col("pages").alias("most"))
        # A token on a tenth of the pages or more: a host has at most ten times as many as its pages have on average.
        frequent = tokens.join(hosts, (F.col("host") == F.col("of")) & (F.col("pages") >= self.min_share * F.col("most")))
        classes = (
            frequent.groupBy("host", "pages", "vector")
            .agg(
                F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"),
                F.max(F.when(F.col("is_slot") & ~F.col("is_text"), F.struct("depth", "token"))).alias("slot"),
                F.bool_or(~F.col("is_text")).alias("valid"),
            )
            .where("valid")
        )
        return classes.groupBy(F.col("host").alias("of")).agg(
            F.flatten(F.collect_list("texts")).alias("template"), F.collect_list("slot.token").alias("slots")
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """The main text of every page: page_id, url, text and n_chars, one row for each row of ``pages``.

        ``pages`` has page_id, url and html; other columns are ignored. A NULL or empty page gives an empty text, a page
        that ends early the text up to there. Pages without a host in their url share one template. On a page
        without a slot of its host's template, all text counts that no role and no template excludes.
        """
        host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1))
        pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))

        def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for html, template, slots in zip(*map(batch.column, ("html", "template", "slots")), strict=True):
                    counted, blocks = _counted(list(text_blocks(html.as_py() or "")))
                    skip, known = set(template.as_py() or ()), set(slots.as_py() or ())
                    kept = [(path, text) for path, role, text in blocks if role == counted and text]
                    if counted == OPEN:
                        kept = [(path, text) for path, text in kept if _token(path, text) not in skip]
                    slot = max((path for path in {path for path, _, _ in blocks} if _token(path) in known), key=lambda p: p.count("/"), default="")
                    inner = [text for path, text in kept if f"{path}/".startswith(f"{slot}/")] if slot else []
                    found.append(" ".join(inner or [text for _, text in kept]))
                columns = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

        large = pages.groupBy("host").count().orderBy(F.desc("count"), "host").limit(LARGE_HOSTS)
        large = F.broadcast(large.select(F.col("host").alias("large"), F.lit(HOST_PARTS).alias("parts")).checkpoint())
        parts = F.coalesce("parts", F.lit(1))
        templates = self.templates(pages).join(large, F.col("of") == F.col("large"), "left")
        templates = templates.select("of", "template", "slots", F.explode(F.sequence(F.lit(0), parts - 1)).alias("of_part"))
        split = pages.join(large, F.col("host") == F.col("large"), "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), parts).cast("int"))
        joined = split.join(templates, (F.col("host") == F.col("of")) & (F.col("part") == F.col("of_part")), "left")
        found = joined.select("page_id", "url", "html", "template", "slots").mapInArrow(texts, "page_id long, url string, text string")
        return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return MainText().extract(spark.read.parquet(f"{data_dir}/pages.parquet"))

"""Extract the main text of web pages as the best-scoring stretch of their markup.

A page is a row of words and tags.  Words score above zero and tags below it, with
weights learned from pages that mark their own main text; one linear scan finds the
contiguous stretch with the highest sum.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignflow.llm.sampling import hash_sample

# About this many labelled pages are used to learn the weights.
LABELLED_PAGES = 2000

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|</?[a-zA-Z][^>]*\Z|([^<]+|<)", re.S | re.I)
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no main text wherever they stand, by name, role or words in class and id.
ASIDE_TAGS = frozenset("nav footer aside form button dialog menu head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|login|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promoted|related|replies|respond|share|sharing|sidebar|"
    r"signup|social|sponsored|sponsor|subscribe|toolbar|widget)(?![a-z])")
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
SPACE = re.compile(r"\s+")
MAIN_TAGS = ("article", "main")


def extract_main_text(pages: DataFrame, labelled: DataFrame | None = None, id_cols: tuple[str, ...] = ("page_id", "url"),
                      html_col: str = "html", labelled_pages: int = LABELLED_PAGES) -> DataFrame:
    """Return ``id_cols``, ``text`` and ``n_chars`` (code points) for every page.

    Text blocks are joined by one line feed; white space inside a block is one space.
    Menus, footers, sidebars, notices, adverts, forms, comments, scripts and styles are left
    out also where they stand inside the main text.  A null, empty or textless page gives an
    empty text.  Every input row gives one row.

    ``labelled`` has pages (column ``html_col``) whose main text stands in an ``article`` or
    ``main`` element; by default ``pages`` itself, of which pages without one are ignored.  About
    ``labelled_pages`` of them, chosen by hash, set the weights.  Without any, fixed
    starting weights hold.
    """
    source = (pages if labelled is None else labelled).select(F.col(html_col).cast("string").alias("html"))
    sample = hash_sample(source.where(F.lower("html").rlike("<(article|main)[ >]")), "html", labelled_pages)
    counts = sample.mapInArrow(_count_batches, "feature string, inside bigint, outside bigint")
    rows = counts.groupBy("feature").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    weights = learned_weights({r["feature"]: (r["inside"], r["outside"]) for r in rows})

    rest = pages.select(*(F.col(c) for c in id_cols), F.col(html_col).cast("string").alias("page html"))
    kept = ", ".join(f"`{c}` {rest.schema[c].dataType.simpleString()}" for c in id_cols)
    return rest.mapInArrow(lambda batches: _text_batches(batches, weights), f"{kept}, text string, n_chars bigint")


def _text_batches(batches: Iterator[pa.RecordBatch], weights: dict[str, float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "", weights) for page in batch.column(batch.num_columns - 1)]
        names = batch.schema.names[:-1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=[*names, "text", "n_chars"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch.column("html").to_pylist():
            for feature, amount, _, _, main in tokens(page):
                (inside if main else outside)[feature] += amount
    features = sorted(inside | outside)
    yield pa.RecordBatch.from_arrays(
        [pa.array(features, pa.string()), pa.array([inside[f] for f in features], pa.int64()),
         pa.array([outside[f] for f in features], pa.int64())], names=["feature", "inside", "outside"])


def learned_weights(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Weight of each feature from how often it stands inside and outside marked main text.

    A word weighs more, and a tag costs less, the more often its kind is inside.  Words stay
    above zero and tags below it.  Kinds seen rarely stay near the starting weights.
    """
    weights = {}
    for feature, (inside, outside) in counts.items():
        share = (inside + 1) / (inside + outside + 2)
        weights[feature] = max(0.05, share) if feature.startswith("word") else -max(0.001, 8 * (1 - share) ** 2)
    return weights


def _weight(feature: str, weights: dict[str, float]) -> float:
    known = weights.get(feature)
    if known is not None:
        return known
    if feature.startswith("word"):
        return 0.3 if feature == "word a" else 0.8
    return -0.5 if feature == "tag a" else -0.1


def tokens(page: str) -> Iterator[tuple[str, int, str, bool, bool]]:
    """The page's words and tags in order.

    Yields the feature (``word`` or ``tag`` and an element name), how many (words of a text,
    or 1), the text (empty for a tag), whether a block starts here, and whether this is inside
    marked main text.  Text and tags of elements that never hold main text are passed over.
    """
    stack: list[str] = []
    hidden, main = 0, 0  # depths of the outermost hidden element and main element, from 1
    for match in TOKEN.finditer(page):
        raw, closing, name, attributes, text = match.groups()
        if text is not None:
            if not hidden:
                text = html.unescape(text)
                words = len(text.split())
                yield f"word {next((t for t in reversed(stack) if t != 'span'), '')}", words, text, False, bool(main)
            continue
        if name is None:
            continue
        name = name.lower()
        if closing:
            if name not in stack:
                continue
            inside = bool(main)
            while stack.pop() != name:
                pass
            if hidden > len(stack):
                hidden = 0
                yield f"tag {name}", 1, "", name in BLOCKS, inside
                continue
            if main > len(stack):
                main = 0
            if not hidden:
                yield f"tag {name}", 1, "", name in BLOCKS, inside and bool(main)
            continue
        if name == "p" or name in BLOCKS:
            _close_paragraph(stack, name, max(hidden, main))
        if not hidden and name in MAIN_TAGS and not main:
            yield f"tag {name}", 1, "", True, False
            stack.append(name)
            main = len(stack)
            continue
        if not hidden:
            yield f"tag {name}", 1, "", name in BLOCKS, bool(main)
        if name not in VOID and not attributes.endswith("/"):
            stack.append(name)
            if not hidden and is_aside(name, attributes, bool(main)):
                hidden = len(stack)


def _close_paragraph(stack: list[str], name: str, floor: int) -> None:
    """A new block ends an open paragraph, and a list item an open list item."""
    ends = ("p", "li") if name == "li" else ("p",)
    for depth in range(len(stack) - 1, floor - 1, -1):
        if stack[depth] in ends:
            del stack[depth:]
            return
        if stack[depth] in BLOCKS:
            return


def is_aside(name: str, attributes: str, in_main: bool) -> bool:
    """Whether an element holds no main text: by its name, its role, its class or id, or because it is hidden."""
    if name in ASIDE_TAGS or name == "header" and not in_main:
        return True
    if not attributes or name in ("html", "body", *MAIN_TAGS):
        return False
    values = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)}
    return bool("hidden" in values or values.get("aria-hidden") == "true" or values.get("role") in ASIDE_ROLES
                or re.search(r"display\s*:\s*none", values.get("style", ""))
                or ASIDE_NAMES.search(f"{values.get('class', '')} {values.get('id', '')}"))


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the best-scoring stretch of the page; of equal ones the first and longest."""
    row = list(tokens(page))
    best, best_from, best_to, total, start = 0.0, 0, 0, 0.0, 0
    for k, (feature, amount, _, _, _) in enumerate(row):
        if total <= 0:
            total, start = 0.0, k
        total += amount * _weight(feature, weights)
        if total > best:
            best, best_from, best_to = total, start, k + 1
    blocks, block = [], []
    for feature, _, text, starts_block, _ in row[best_from:best_to]:
        if starts_block:
            blocks.append("".join(block))
            block = []
        block.append(" " if feature == "tag br" else text)
    blocks.append("".join(block))
    return "\n".join(b for b in (SPACE.sub(" ", b).strip() for b in blocks) if b)

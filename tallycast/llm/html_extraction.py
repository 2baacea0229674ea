"""Extract the main text of web pages with two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density.
The second reclassifies ambiguous blocks from their nearest good or bad neighbours. Only HTML parsing
runs in Python; both passes are array expressions, linear in the block count, and need no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallycast.functions.generators import let
from tallycast.llm.html_blocks import BLOCK_TYPE, HEADING_TAGS, Zone, page_blocks
from tallycast.sources.workers import configure_executors

GOOD = "good"
NEAR_GOOD = "near-good"
SHORT = "short"
BAD = "bad"

# Common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be been but by for from had has have he her his i in is it its not of on or
    she that the their there they this to was we were which will with would you
    aber als auch auf aus bei das dem den der des die ein eine er es für hat ich im ist mit nach
    nicht sich sie sind und von war wie wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que
    qui se sont sur un une vous
    al como con del el está fue las lo los más no para pero por su sus una y
    """.split())
_PROSE_TAGS = (
    *HEADING_TAGS,
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "th",
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. A value equal to a threshold passes the check.

    A block is good if it has at least ``long_chars`` characters, a stop-word density of at least
    ``high_stop_words`` and a link density of at most ``low_links``. Inside a content zone,
    ``short_chars`` characters are enough. A block is bad if it is in boilerplate, is outside the
    page's marked-up article, has a link density above ``high_links``, or is a long keyword list
    (no sentence punctuation and a stop-word density below ``low_stop_words``).
    """

    short_chars: int = 70
    long_chars: int = 200
    low_stop_words: float = 0.1
    high_stop_words: float = 0.2
    low_links: float = 0.3
    high_links: float = 0.5
    stop_words: Sequence[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text`` (the main content of ``html``, one block per line) and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, hidden elements and user
    comments are removed. Character references are decoded, and whitespace or a single line break
    within a block is collapsed to one space.

    A null or empty page, or one without main content, yields an empty string. Pages are parsed in
    linear time without truncation, regardless of length, nesting depth or malformed markup. Rows
    are processed independently: duplicates are preserved, nulls in other columns pass through, and
    empty input gives empty output. Existing ``text`` and ``n_chars`` columns are overwritten.
    """
    configure_executors(pages.sparkSession)
    content_blocks = F.filter(
        label_blocks(F.col("html"), rules), lambda block: block["kept"]
    )
    text_df = pages.withColumn("text", F.array_join(content_blocks["text"], "\n"))
    return text_df.withColumn("n_chars", F.length("text").cast("bigint"))


def label_blocks(html: Column, rules: BlockRules = BlockRules()) -> Column:
    """Return a page's blocks, each with its first-pass ``label`` and final ``kept`` flag."""

    @F.arrow_udf(from_arrow_type(pa.list_(BLOCK_TYPE)))
    def parse_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(map(page_blocks, pages.to_pylist()), pa.list_(BLOCK_TYPE))

    blocks = parse_blocks(F.make_valid_utf8(F.coalesce(html, F.lit(""))))
    labelled = let(blocks, lambda blocks: _classify_blocks(blocks, rules))
    return let(let(labelled, _ensure_good_block), _reclassify_by_context)


def _classify_blocks(blocks: Column, rules: BlockRules) -> Column:
    def link_density(block: Column) -> Column:
        return block["link_chars"] / F.length(block["text"])

    def stop_word_density(words: Column) -> Column:
        n_stop_words = F.size(
            F.filter(words, lambda word: word.isin(*rules.stop_words))
        )
        return n_stop_words / F.greatest(F.size(words), F.lit(1))

    def classify(block: Column, stop_density: Column, best_zone: Column) -> Column:
        text = block["text"]
        zone = block["zone"]
        length = F.length(block["text"])
        in_content_zone = zone > Zone.PLAIN.value
        is_short = length < rules.short_chars
        prefer_best_zone = (best_zone >= Zone.MAIN.value) | (zone < Zone.PLAIN.value)
        is_headline = (block["tag"] == "h1") & (zone == Zone.MAIN.value)
        is_boilerplate = (zone == Zone.FURNITURE.value) | (
            (zone < best_zone) & prefer_best_zone & ~is_headline
        )
        has_non_link_content = in_content_zone & (
            length - block["link_chars"] >= rules.short_chars
        )
        is_keyword_list = (
            ~is_short & (stop_density < rules.low_stop_words) & ~text.rlike("[.!?;。]")
        )
        is_copyright = (length < rules.long_chars) & text.contains("©")
        is_prose = (stop_density >= rules.high_stop_words) & (
            link_density(block) <= rules.low_links
        )
        return (
            F.when(
                is_boilerplate
                | ((link_density(block) > rules.high_links) & ~has_non_link_content),
                BAD,
            )
            .when(
                ~in_content_zone
                & (block["tag"] != "pre")
                & (is_keyword_list | is_copyright),
                BAD,
            )
            .when(is_short, SHORT)
            .when(is_prose & (in_content_zone | (length >= rules.long_chars)), GOOD)
            .when(stop_density >= rules.low_stop_words, NEAR_GOOD)
            .otherwise(SHORT)
        )

    def add_label(block: Column, best_zone: Column) -> Column:
        words = F.regexp_extract_all(F.lower(block["text"]), F.lit(r"\p{L}+"), 0)
        density = let(words, stop_word_density)
        return block.withField(
            "label", let(density, lambda x: classify(block, x, best_zone))
        )

    best_zone = F.array_max(
        F.filter(blocks, lambda x: link_density(x) <= rules.high_links)["zone"]
    )
    return let(
        best_zone,
        lambda best: F.transform(blocks, lambda block: add_label(block, best)),
    )


def _ensure_good_block(blocks: Column) -> Column:
    """Promote the longest ambiguous blocks to good if the page has no good block.

    Without this fallback, short articles and those in languages missing from the stop-word list
    would be dropped entirely.
    """

    def is_eligible(block: Column) -> Column:
        return (block["label"] != BAD) & (block["zone"] >= Zone.PLAIN.value)

    def promote(block: Column, max_length: Column) -> Column:
        should_promote = is_eligible(block) & (F.length(block["text"]) == max_length)
        return block.withField(
            "label", F.when(should_promote, GOOD).otherwise(block["label"])
        )

    lengths = F.transform(
        F.filter(blocks, is_eligible), lambda block: F.length(block["text"])
    )
    promoted = let(
        F.array_max(lengths), lambda n: F.transform(blocks, lambda x: promote(x, n))
    )
    return F.when(F.array_contains(blocks["label"], GOOD), blocks).otherwise(promoted)


def _reclassify_by_context(blocks: Column) -> Column:
    """Set each block's ``kept`` flag, resolving ambiguous blocks from their neighbours.

    An ambiguous block is kept between two good neighbours and dropped between two bad ones. With
    one good neighbour, it is kept if it is near-good, is that neighbour's heading, or is prose in
    that neighbour's scope. Bad neighbours are ignored inside content zones and among a good block's
    siblings, so that an advert does not truncate an article. However, a block whose scope contains
    bad blocks and no good ones, such as the title of a link list, is dropped with them.
    """

    def scope_contains(block: Column, index: Column) -> Column:
        return F.coalesce(
            index.between(block["scope_start"], block["scope_end"] - 1), F.lit(False)
        )

    def should_keep(block: Column, index: Column, good: Column, bad: Column) -> Column:
        good_is_closer = {
            "before": good["before"] > bad["before"],
            "after": good["after"] < bad["after"],
        }
        in_content_zone = block["zone"] > Zone.PLAIN.value
        has_local_scope = block["scope_end"] - block["scope_start"] < F.size(blocks)

        def inherits_from(side: str) -> Column:
            neighbour = F.get(blocks, good[side])
            has_compatible_tag = block["tag"].isin(*_PROSE_TAGS) | block[
                "tag"
            ].eqNullSafe(neighbour["tag"])
            is_sibling = has_local_scope & scope_contains(block, good[side])
            is_related = (
                scope_contains(neighbour, index)
                & has_compatible_tag
                & (good_is_closer[side] | is_sibling)
            )
            return is_related | (good_is_closer[side] & (block["label"] == NEAR_GOOD))

        def any_in_scope(nearest: Column) -> Column:
            return scope_contains(block, nearest["before"]) | scope_contains(
                block, nearest["after"]
            )

        in_bad_scope = (
            any_in_scope(bad)
            & ~any_in_scope(good)
            & ~(in_content_zone & block["tag"].isin("p", "h1"))
        )
        has_good_context = good_is_closer["after"] & (
            good_is_closer["before"] | block["tag"].isin(*HEADING_TAGS)
        )
        return ~in_bad_scope & (
            in_content_zone
            | has_good_context
            | inherits_from("before")
            | inherits_from("after")
        )

    def add_kept_flag(block: Column, index: Column, nearest: Column) -> Column:
        kept_by_context = should_keep(
            block, index, nearest[GOOD][index + 1], nearest[BAD][index + 1]
        )
        is_kept = (block["label"] == GOOD) | ((block["label"] != BAD) & kept_by_context)
        return block.withField("kept", is_kept)

    nearest = F.struct(
        *(_nearest_label_indices(blocks, label).alias(label) for label in (GOOD, BAD))
    )
    return let(
        nearest,
        lambda lookup: F.transform(blocks, lambda x, i: add_kept_flag(x, i, lookup)),
    )


def _nearest_label_indices(blocks: Column, label: str) -> Column:
    """For each index starting at -1, find the nearest blocks with ``label`` on either side.

    ``before`` is inclusive and ``after`` is exclusive. If a side has no such block, the sentinel
    index -1 or ``size(blocks)`` is used.
    """

    def fill_gaps(indices: Column) -> Column:
        def repeat_bounds(before: Column, i: Column) -> Column:
            after = F.coalesce(F.get(indices, i + 1), before)
            bounds = F.struct(before.alias("before"), after.alias("after"))
            return F.array_repeat(bounds, after - before)

        return F.flatten(F.transform(indices, repeat_bounds))

    def has_label(index: Column) -> Column:
        return F.coalesce(F.get(blocks, index)["label"] == label, F.lit(True))

    return let(F.filter(F.sequence(F.lit(-1), F.size(blocks)), has_label), fill_gaps)

"""Extract the main text of web pages by inferring each host's template.

A token's *occurrence vector* holds its count in each page of a host. Tokens generated by the same
part of a template share a vector and form an *equivalence class*. A frequent class is *valid* if
its tokens always appear in the same order and always nest in the same slot of another class. The
valid classes make up the template, and the text between their tokens is the page content. Based on
Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).

The vectors are never materialized. Each is fingerprinted by its dot products with two vectors of
page hashes. These are sums, so a host of any size is aggregated in parallel across all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.llm.articles import PageSlots, Template
from fetchframe.llm.corpus import (
    flat_map_texts,
    text_bytes,
    unique_column_name,
    with_text_columns,
)
from fetchframe.llm.markup import N_KINDS, PAGE_TOKEN, TEXT, Page
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import release_materialized, materialize

_OUTLINES_SCHEMA = "site long, tokens array<long>, sizes array<int>"
_PLACEMENTS_SCHEMA = (
    "site long, class long, sequence array<long>, slot long, repeats boolean"
)
_RESULT_SCHEMA = "text string, n_blocks int, n_fixed_blocks int"


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the article ``text`` extracted from each row's ``html``, and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    removed. Character references are decoded, and blocks and words are separated by one space.
    ``n_blocks`` counts the page's text runs, and ``n_fixed_blocks`` those from the template.

    ``templates`` is the output of ``infer_templates`` and is inferred from ``pages`` by default. If
    a page's ``url`` is null or has no host, or its host has no template, only its markup is used.
    Returns one row per input row, including duplicates. Pages are parsed in full regardless of
    length or depth. A null or empty page yields empty text. If two blocks tie as the article, both
    are kept.
    """
    templates = infer_templates(pages) if templates is None else templates
    site_col = unique_column_name(pages, "site")
    classes_col = unique_column_name(pages, "classes")
    site_templates = templates.select(
        F.xxhash64("host").alias(site_col), F.col("classes").alias(classes_col)
    )
    joined = lookup(
        pages.withColumn(site_col, F.xxhash64(url_host("url"))),
        site_templates,
        site_col,
    )
    inputs = {
        "text": text_bytes("html"),
        "site": F.col(site_col),
        "classes": F.col(classes_col),
    }
    extracted = with_text_columns(joined, _extract, _RESULT_SCHEMA, **inputs).drop(
        site_col, classes_col
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Infer the valid ``classes`` of each ``host`` from all rows with a ``url`` and ``html``.

    A class must contain a tag and occur in at least ``min_pages`` pages and ``min_share`` of its
    host's pages. This bounds a template at ``1 / min_share`` times the token count of the host's
    average page. Pages with identical tokens are deduplicated.

    Each class lists its ``tokens`` in page order, and ``mean_sizes`` gives the mean per-page size
    of the text directly inside each token. ``slot`` is the token it follows in the enclosing class,
    and ``repeats`` is true if it occurs more than once in any page. The root class has no slot.
    """
    if min_pages < 2 or not 0 < min_share <= 1:
        raise ValueError("need min_pages >= 2 and 0 < min_share <= 1")
    host_pages = pages.select(
        url_host("url").alias("host"), text_bytes("html").alias("text")
    )
    host_pages = host_pages.filter(F.col("host").isNotNull()).withColumn(
        "site", F.xxhash64("host")
    )
    outlines = flat_map_texts(
        host_pages.drop("host"), _tokenize_pages, _OUTLINES_SCHEMA
    )
    outlines = outlines.withColumn("page", F.xxhash64("tokens", "sizes"))
    outlines = materialize(outlines.dropDuplicates(["site", "page"]))

    candidates = _find_frequent_classes(outlines, min_pages, min_share)
    valid_classes = _filter_valid_classes(outlines, candidates).join(
        candidates, ["site", "class"]
    )
    size_by_token = F.map_from_arrays("tokens", "mean_sizes")
    class_struct = F.struct(
        F.col("sequence").alias("tokens"),
        F.transform("sequence", lambda token: F.col("sizes")[token]).alias(
            "mean_sizes"
        ),
        "slot",
        "repeats",
    )
    classes = F.sort_array(F.collect_list(class_struct)).alias("classes")
    site_classes = (
        valid_classes.withColumn("sizes", size_by_token).groupBy("site").agg(classes)
    )
    hosts = host_pages.select("site", "host").distinct()
    templates = materialize(hosts.join(site_classes, "site").drop("site"))
    release_materialized(outlines, candidates)
    return templates


def url_host(url: str) -> Column:
    """Return a URL's lowercase host without credentials or port, or null if it has no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)", 1
    )
    return F.nullif(F.lower(F.regexp_replace(host, r":\d*$", "")), F.lit(""))


def _find_frequent_classes(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each frequent class's ``tokens`` and ``mean_sizes``, keyed by its smallest token."""
    exploded_tokens = F.inline(F.arrays_zip("tokens", "sizes")).alias("token", "size")
    by_token = outlines.select("site", "page", exploded_tokens).groupBy("site", "token")
    token_stats = by_token.agg(
        F.count("size").alias("n_pages"),
        F.count("*").alias("n_occurrences"),
        F.sum(F.hash("page")).alias("product"),
        F.sum(F.shiftright("page", 32)).alias("second_product"),
        F.avg("size").alias("mean_size"),
    )
    recurring_tokens = materialize(token_stats.filter(F.col("n_pages") >= min_pages))
    page_counts = recurring_tokens.filter(F.col("token") == PAGE_TOKEN).select(
        "site", "n_pages"
    )
    frequent_tokens = lookup(
        recurring_tokens, page_counts.toDF("site", "n_site_pages"), "site"
    ).filter(F.col("n_pages") >= min_share * F.col("n_site_pages"))
    fingerprint_cols = ("n_pages", "n_occurrences", "product", "second_product")
    members = F.sort_array(F.collect_list(F.struct("token", "mean_size"))).alias(
        "members"
    )
    classes = frequent_tokens.groupBy("site", *fingerprint_cols).agg(members)
    # Drop text-only classes: co-occurring text with no tags is a duplicated article, not layout.
    tagged_classes = classes.filter(
        F.exists("members.token", lambda token: token % N_KINDS != TEXT)
    )
    result = materialize(
        tagged_classes.select(
            "site",
            F.col("members")[0]["token"].alias("class"),
            "n_pages",
            "n_occurrences",
            F.col("members.token").alias("tokens"),
            F.col("members.mean_size").alias("mean_sizes"),
        )
    )
    release_materialized(recurring_tokens)
    return result


def _filter_valid_classes(outlines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the classes whose ``sequence`` and ``slot`` are consistent across their site's pages."""
    outermost_first = F.struct(-F.col("n_pages"), "n_occurrences", "tokens")
    classes = F.sort_array(F.collect_list(outermost_first))["tokens"].alias("classes")
    site_classes = materialize(candidates.groupBy("site").agg(classes))
    pages = lookup(outlines.select("site", "tokens"), site_classes, "site", "inner")

    def find_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = [
            pa.int64(),
            pa.int64(),
            pa.list_(pa.int64()),
            pa.int64(),
            pa.bool_(),
        ]
        for batch in batches:
            ranks, unique_outlines = (
                _prepare_classes_by_site(batch, _rank_by_token),
                set(),
            )
            for site, tokens in zip(
                batch["site"].to_pylist(), batch["tokens"].to_numpy(False)
            ):
                unique_outlines.add(
                    (site, *filter(ranks[site].__contains__, tokens.tolist()))
                )
            placements = {
                (site, *row)
                for site, *outline in unique_outlines
                for row in _places(outline, ranks[site])
            }
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*placements), arrow_types)
            ]
            yield pa.record_batch(
                columns, ["site", "class", "sequence", "slot", "repeats"]
            )

    placement = F.struct("sequence", "slot")
    return (
        pages.mapInArrow(find_placements, _PLACEMENTS_SCHEMA)
        .groupBy("site", "class")
        .agg(
            F.min(placement).alias("low"),
            F.max(placement).alias("high"),
            F.max("repeats").alias("any"),
        )
        .filter("low = high AND low.sequence IS NOT NULL")
        .select("site", "class", "low.*", F.col("any").alias("repeats"))
    )


def _places(tokens: list[int], ranks: dict[int, int]) -> Iterator[tuple]:
    """Yield ``(class, sequence, slot, repeats)`` for each placement of a class in one page.

    The sequence is None if the class's token order is inconsistent, or if it crosses a lower-ranked
    (outer) class instead of nesting in it. Text tokens are checked for order only, not nesting.
    """
    occurrences = defaultdict(list)
    for token in tokens:
        occurrences[ranks[token]].append(token)
    sequences = {
        rank: class_tokens[: len(set(class_tokens))]
        for rank, class_tokens in occurrences.items()
    }
    tags = {
        rank: [token for token in sequence if token % N_KINDS != TEXT]
        for rank, sequence in sequences.items()
        if occurrences[rank] == sequence * (len(occurrences[rank]) // len(sequence))
    }
    while True:
        slots, misnested = _resolve_nesting(tokens, ranks, tags)
        if not misnested:
            break
        tags = {
            rank: class_tags
            for rank, class_tags in tags.items()
            if rank not in misnested
        }
    for rank, class_tokens in occurrences.items():
        sequence = tuple(sequences[rank]) if rank in tags else None
        for slot in slots.get(rank, [None]):
            yield min(class_tokens), sequence, slot, len(class_tokens) > len(
                sequences[rank]
            )


def _resolve_nesting(
    tokens: list[int], ranks: dict[int, int], tags: dict[int, list[int]]
) -> tuple[dict[int, set], set[int]]:
    """Return the slots of each class in ``tags``, and the ranks that cross an outer class."""
    slots = defaultdict(set)
    misnested = set()
    last_tags = {}
    for token in tokens:
        rank = ranks[token]
        if token % N_KINDS == TEXT or rank not in tags or rank in misnested:
            continue
        if rank not in last_tags:
            slots[rank].add(next(reversed(last_tags.values()), None))
        while rank in last_tags and (inner_rank := next(reversed(last_tags))) != rank:
            misnested.add(max(inner_rank, rank))
            del last_tags[max(inner_rank, rank)]
        if rank not in misnested:
            last_tags[rank] = token
            if token == tags[rank][-1]:
                del last_tags[rank]
    return slots, misnested


def _rank_by_token(classes: list[list[int]]) -> dict[int, int]:
    return {token: rank for rank, tokens in enumerate(classes) for token in tokens}


def _prepare_classes_by_site(batch: pa.RecordBatch, prepare: Callable) -> dict:
    """Apply ``prepare`` to each site's ``classes``, reading only one row per site."""
    row_indices = {site: index for index, site in enumerate(batch["site"].to_pylist())}
    return {
        site: prepare(batch["classes"][index].as_py())
        for site, index in row_indices.items()
    }


def _parse_pages(block: pa.RecordBatch) -> Iterator[tuple[int, Page]]:
    for site, html in zip(block["site"].to_pylist(), block["text"].to_pylist()):
        yield site, Page(html.decode(errors="replace"))


def _tokenize_pages(block: pa.RecordBatch) -> Iterator:
    """Tokenize each page, recording a token's total text size on its first occurrence only."""
    rows = []
    for site, page in _parse_pages(block):
        size_by_token = dict.fromkeys(page.tokens, 0)
        for run in page.runs:
            size_by_token[run.block_token] += run.n_plain
        rows.append(
            (
                site,
                page.tokens,
                [size_by_token.pop(token, None) for token in page.tokens],
            )
        )
    return zip(*rows)


def _extract(block: pa.RecordBatch) -> Iterator:
    templates = _prepare_classes_by_site(block, Template)
    rows = []
    for site, page in _parse_pages(block):
        slots = PageSlots(page, templates[site])
        rows.append((" ".join(slots.article()), len(page.runs), sum(slots.is_fixed)))
    return zip(*rows)

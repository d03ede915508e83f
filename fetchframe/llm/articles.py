"""Extract a page's main article from the variable slots of its host's template."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

from fetchframe.llm.markup import (
    CONTAINERS,
    BOILERPLATE_TAGS,
    HEADINGS,
    N_KINDS,
    TEXT,
    Block,
    Page,
)

# Per-character weights for fixed template text and record text when scoring candidate blocks.
_FIXED_WEIGHT, _RECORD_WEIGHT = 0.05, 0.2
# Score multiplier for a block that is tagged ``article`` or ``main``, or contains the headline.
_HEADLINE_WEIGHT = 3
# A block is the article body if at least this fraction of its text is in its own paragraphs.
_OWN_TEXT_SHARE = 0.15
# A block with multiple text runs is a menu if at most this fraction of its text is outside links.
_MENU_PLAIN_SHARE = 0.1


class Template:
    """A host's valid token classes, as returned by ``infer_templates``, indexed by token.

    A *record* is a multi-token class that repeats within its slot, such as a user comment or a
    teaser. It is *labelled* if it contains fixed text, such as "Reply".
    """

    def __init__(self, classes: list[dict] | None):
        self.mean_sizes: dict[int, float] = {}
        self.records: set[int] = set()
        self.labelled_records: set[int] = set()
        for token_class in classes or ():
            tokens = token_class["tokens"]
            self.mean_sizes.update(zip(tokens, token_class["mean_sizes"]))
            if token_class["repeats"] and len(tokens) > 2:
                self.records.update(tokens)
                if any(token % N_KINDS == TEXT for token in tokens):
                    self.labelled_records.update(tokens)


class PageSlots:
    """A page's text runs, classified as either fixed template text or slot values.

    Values are weighted by their slot's mean size across the host's pages, so a short article is
    still found next to a long sidebar. Without a template, the page's own text lengths are used.
    """

    def __init__(self, page: Page, template: Template):
        self._page, self._template = page, template
        self.is_fixed = [run.token in template.mean_sizes for run in page.runs]
        self._plain = _prefix_sums(run.n_plain for run in page.runs)
        self._lengths = _prefix_sums(len(run.text) for run in page.runs)
        self._headlines = _prefix_sums(
            run.tag == "h1" and not is_fixed
            for run, is_fixed in zip(page.runs, self.is_fixed)
        )
        self._sizes = self._usual_sizes()
        self._bulk = _prefix_sums(
            size or run.n_plain for run, size in zip(page.runs, self._sizes)
        )
        self._is_furniture = [False] * len(page.runs)
        for block in _find_outermost_blocks(page.root, self._surrounds_the_article):
            self._is_furniture[block.start : block.end] = [True] * (
                block.end - block.start
            )
        self._weights = _prefix_sums(map(self._weight, range(len(page.runs))))

    def article(self) -> list[str]:
        """Return the headline, followed by the text runs of the block with the most slot text.

        Boilerplate, menus, labelled records and fixed text within that block are excluded. Fixed
        text is kept if it makes up the majority, since the host is then serving duplicates of the
        same article.
        """
        runs, path = self._page.runs, [self._page.root]
        while child := self._narrower(path[-1]):
            path.append(child)
        body = path[-1]
        selected = {i for i in range(body.start, body.end) if not self._is_furniture[i]}
        for block in _find_outermost_blocks(body, self._is_inserted):
            selected.difference_update(range(block.start, block.end))
        fixed = {i for i in selected if self.is_fixed[i]}
        if sum(runs[i].n_plain for i in fixed) < sum(self._sizes[i] for i in selected):
            selected -= fixed
        if selected and not any(runs[i].tag == "h1" for i in selected):
            selected.update(self._opening(path, min(selected)))
        return [runs[i].text for i in sorted(selected)]

    def _surrounds_the_article(self, block: Block) -> bool:
        """Return whether a block is boilerplate outside the article.

        A form or named block may wrap the whole page, including the article, and must then be kept.
        """
        if not block.is_furniture or block.tag in BOILERPLATE_TAGS:
            return block.is_furniture
        has_most_text = 2 * _block_sum(self._bulk, block) > self._bulk[-1]
        has_main = any(child.tag == "main" for child in block.children)
        return not (has_main or (has_most_text and _block_sum(self._headlines, block)))

    def _is_inserted(self, block: Block) -> bool:
        """Return whether a block within the article is a menu or a labelled record."""
        n_plain = _block_sum(self._plain, block)
        length = _block_sum(self._lengths, block)
        is_menu = block.end - block.start > 1 and n_plain <= _MENU_PLAIN_SHARE * length
        return (
            is_menu and block.tag != "p"
        ) or block.token in self._template.labelled_records

    def _usual_sizes(self) -> list[float]:
        """Return each run's length scaled to its slot's mean size, or 0 for fixed text."""
        runs = self._page.runs
        fixed_lengths = Counter()
        variable_lengths = Counter()
        for run, is_fixed in zip(runs, self.is_fixed):
            (fixed_lengths if is_fixed else variable_lengths)[
                run.block_token
            ] += run.n_plain
        scales = {
            token: max(self._template.mean_sizes[token] - fixed_lengths[token], 1)
            / n_plain
            for token, n_plain in variable_lengths.items()
            if n_plain and token in self._template.mean_sizes
        }
        return [
            0 if is_fixed else run.n_plain * scales.get(run.block_token, 1)
            for run, is_fixed in zip(runs, self.is_fixed)
        ]

    def _weight(self, run_index: int) -> float:
        run = self._page.runs[run_index]
        if self._is_furniture[run_index]:
            return 0
        if self.is_fixed[run_index]:
            return _FIXED_WEIGHT * run.n_plain
        is_in_record = run.block_token in self._template.records
        return self._sizes[run_index] * (_RECORD_WEIGHT if is_in_record else 1)

    def _narrower(self, block: Block) -> Block | None:
        """Return the child containing the article, or None if ``block`` is the article body."""

        def score_block(child: Block) -> float:
            has_headline = (
                _block_sum(self._headlines, child) and child.end - child.start > 1
            )
            is_boosted = has_headline or child.tag in ("article", "main")
            return _block_sum(self._weights, child) * (
                _HEADLINE_WEIGHT if is_boosted else 1
            )

        containers = [
            child
            for child in block.children
            if child.tag in CONTAINERS and score_block(child) > 0
        ]
        if block.tag == "article" or not containers:
            return None
        best = max(containers, key=score_block)
        excluded = (
            child
            for child in block.children
            if child.tag in CONTAINERS or child.tag in HEADINGS
        )
        own_score = _block_sum(self._weights, block) - sum(
            _block_sum(self._weights, child) for child in excluded
        )
        total_score = own_score + sum(map(score_block, containers))
        if (
            2 * score_block(best) <= total_score
            or own_score >= _OWN_TEXT_SHARE * total_score
        ):
            return None
        # Sibling blocks that share a token are paragraphs or sections of the same article.
        has_matching_sibling = any(
            child.token == best.token and child is not best for child in containers
        )
        is_section = (
            best.is_named
            or best.tag in ("article", "section")
            or best.end - best.start == 1
        )
        is_data_table = best.tag == "table" and own_score > 1
        return None if (has_matching_sibling and is_section) or is_data_table else best

    def _opening(self, path: list[Block], first_index: int) -> list[int]:
        """Return the run indices of the headline and lead that precede the body's first run.

        The lead is any text between the headline and the body, within the body's parent. A headline
        is an ``h1``, or any heading immediately before the body. One inside a header must be in the
        ``article`` or be known to vary across pages, since it could otherwise be the site name.
        """
        runs = self._page.runs
        is_boilerplate = self._is_furniture
        article_starts = [
            block.start for block in path if block.tag in ("article", "main")
        ]
        for i in reversed(range(first_index)):
            is_variable = runs[i].block_token in self._template.mean_sizes
            is_candidate = (
                not is_boilerplate[i]
                or is_variable
                or i >= min(article_starts, default=first_index)
            )
            is_adjacent_heading = (
                i == first_index - 1
                and runs[i].tag in HEADINGS
                and not is_boilerplate[i]
            )
            if (
                is_candidate
                and not self.is_fixed[i]
                and (runs[i].tag == "h1" or is_adjacent_heading)
            ):
                is_in_parent = (
                    len(path) > 2 and i >= path[-2].start and not is_boilerplate[i]
                )
                lead_indices = range(i + 1, path[-1].start) if is_in_parent else ()
                return [
                    i,
                    *(
                        j
                        for j in lead_indices
                        if self._sizes[j] and not is_boilerplate[j]
                    ),
                ]
        return []


def _prefix_sums(values) -> list[float]:
    return list(accumulate(values, initial=0))


def _block_sum(prefix_sums: list[float], block: Block) -> float:
    return prefix_sums[block.end] - prefix_sums[block.start]


def _find_outermost_blocks(block: Block, predicate) -> Iterator[Block]:
    """Yield descendants of ``block`` that match ``predicate``, skipping nested matches."""
    stack = block.children[:]
    while stack:
        if predicate(descendant := stack.pop()):
            yield descendant
        else:
            stack += descendant.children

"""Mixing sources to target weights by pivotal sampling, in built-in functions only.

A source that should give r times its words takes each document floor(r) times, and once more with
probability r - floor(r). Drawing these independently would miss the target by many documents.
Instead two undecided documents *duel*: words of probability mass pass from one to the other, at
random and without bias, until one of them is certain. The other goes on to the next duel, first in
a small group and then up a tree of such groups. The source's total never changes on the way. After
Deville and Tillé, "Unequal Probability Sampling without Replacement through a Splitting Method".
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.columns import int_div
from fetchframe.llm.corpus import (
    KEY,
    WORD_PATTERN,
    join_results,
    key_columns,
    unique_column_name,
)
from fetchframe.plans.lineage import release_materialized, materialize
from fetchframe.plans.ordered import count_before, with_running_aggregates

_UNIT_COLUMNS = (*KEY, "origin")
_UNIT_TYPE = "struct<doc:long,checksum:int>"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``(source, weight)``: the sources by code point, null last, take the weights in turn."""
    sources = docs.select(F.col("source").cast("string").alias("source")).distinct()
    order = [F.col("source").isNull(), F.col("source")]
    placed = with_running_aggregates(sources, [], order, {"place": count_before()})
    weights = F.lit([float(weight) for weight in cycle])
    return placed.select("source", weights[F.col("place") % len(cycle)].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Add each document's ``size`` in words, ``source_size``, ``target`` and ``copies``.

    The sources divide ``share`` of all words by their ``weights``, a table of ``(source, weight)``.
    No target exceeds ``max_repeats`` times its source; the excess is divided among the others. A
    null source is a source like any other, and one without a positive weight gets nothing.

    The words taken miss a target by at most half the source's mean document, or by half its longest
    if the short ones are too few to make up for that. Rows that are equal in id, text and source
    are decided together, as one document of their joint size. A text without words has no copies.
    The result depends on the rows, ``seed`` and ``fan_in`` (the size of a group), not on their
    order or partitioning.
    """
    if share < 0 or max_repeats <= 0 or fan_in < 2:
        raise ValueError("need share >= 0, max_repeats > 0 and fan_in >= 2")
    size = F.zeroifnull(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    ).cast("long")
    sized = docs.select(*key_columns(), _source_join_key(), size.alias("size"))
    own_and_joint = F.max("size").alias("size"), F.sum("size").alias("words")
    units = materialize(sized.groupBy(*_UNIT_COLUMNS).agg(*own_and_joint))
    targets = _compute_source_targets(units, weights, share, max_repeats)

    rate = F.when(F.col("words") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    rated = units.join(targets, "origin").withColumn(
        "rate", F.least(rate, F.lit(max_repeats))
    )
    most_units = targets.agg(F.max("n_units")).first()[0] or 0
    extra = _sample_extra_copies(rated, most_units, seed, fan_in).withColumn(
        "extra", F.lit(1)
    )
    copies = (F.floor("rate") + F.zeroifnull("extra")).alias("copies")
    columns = ("size", "source_size", "target")
    plan = materialize(
        rated.join(extra, list(_UNIT_COLUMNS), "left").select(
            *_UNIT_COLUMNS, *columns, copies
        )
    )
    release_materialized(units, targets)

    planned, own = join_results(docs, plan, _source_join_key())
    return planned.withColumns(
        {name: F.col(own)[name] for name in (*columns, "copies")}
    ).drop(own)


def replicate_documents(planned: DataFrame) -> DataFrame:
    """The mix itself: each row of ``plan_mix`` as many times as its ``copies`` say."""
    copy = unique_column_name(planned, "copy")
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return planned.withColumn(copy, repeated).drop(copy)


def _source_join_key() -> Column:
    """The source as a join key that is never null."""
    named = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(named, F.lit("")).alias("origin")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Each source's ``n_units``, ``source_size`` and ``target``."""
    totals = F.count("*").alias("n_units"), F.sum("words").alias("source_size")
    sizes = units.groupBy("origin").agg(*totals)
    weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(sizes.join(weights, "origin", "left"))
    weight = F.greatest("weight", F.lit(0.0))
    limit = F.col("source_size") * float(max_repeats)

    # Words per unit of weight. Each pass raises it by what the full sources cannot take.
    level, n_full = 0.0, -1
    while True:
        is_full = (weight > 0) & (limit <= weight * level)
        words = F.sum("source_size") * float(share) - F.zeroifnull(
            F.sum(F.when(is_full, limit))
        )
        raised = F.try_divide(words, F.sum(F.when(~is_full, weight)))
        next_level, now_full = sources.agg(raised, F.count_if(is_full)).first()
        if next_level is None or now_full <= n_full:
            break
        level, n_full = max(level, next_level), now_full
    return sources.withColumn("target", F.least(limit, weight * level))


def _sample_extra_copies(
    rated: DataFrame, most_units: int, seed: int, fan_in: int
) -> DataFrame:
    """The units that get one more copy than the whole part of their ``rate``.

    The last undecided unit of a tree tends to be a long one. So those above their source's mean are
    sampled first, and what their rounding leaves over is added to the chances of the others.
    """
    is_long = F.col("words") > F.col("source_size") / F.col("n_units")
    chance = F.col("rate") - F.floor("rate")
    long_taken, left_over = _pivotal_sample(
        rated.filter(is_long), chance, most_units, seed, fan_in
    )

    short = rated.filter(~is_long)
    short_words = short.groupBy("origin").agg(F.sum("words").alias("words"))
    shift = F.try_divide("left_over", "words").alias("shift")
    shifts = materialize(left_over.join(short_words, "origin").select("origin", shift))
    chance = F.least(chance + F.zeroifnull("shift"), F.lit(1.0))
    short = short.join(shifts, "origin", "left")
    return long_taken.unionByName(
        _pivotal_sample(short, chance, most_units, seed, fan_in)[0]
    )


def _pivotal_sample(
    rated: DataFrame, chance: Column, most_units: int, seed: int, fan_in: int
) -> tuple[DataFrame, DataFrame]:
    """The units drawn, and each source's words ``left_over`` from rounding its last one."""
    luck = F.xxhash64(*_UNIT_COLUMNS, F.lit(seed))
    mass = chance * F.col("words")
    contender = F.struct(
        luck.alias("luck"), F.struct(*KEY).alias("unit"), "words", mass.alias("mass")
    )
    group = F.pmod(luck, F.ceil(F.col("n_units") / fan_in)).alias("group")
    parent = int_div("group", fan_in).alias("group")
    open_units = rated.filter(mass > 0).select("origin", group, contender.alias("open"))

    levels, n_groups = [], most_units
    while not levels or n_groups > 1:
        n_groups = -(-n_groups // fan_in)
        groups = open_units.groupBy("origin", "group")
        queues = groups.agg(F.sort_array(F.collect_list("open")).alias("queue"))
        played = queues.select(
            "origin",
            "group",
            _run_pivotal_steps(F.col("queue"), len(levels)).alias("end"),
        )
        levels.append(materialize(played))
        open_units = levels[-1].select("origin", parent, "end.open")

    is_taken = 2 * F.col("open.mass") >= F.col("open.words")
    left_over = F.col("open.mass") - F.when(is_taken, F.col("open.words")).otherwise(0)
    last = open_units.filter(is_taken).select("origin", "open.unit")
    won = (
        level.select("origin", F.explode("end.taken").alias("unit")) for level in levels
    )
    taken = reduce(DataFrame.unionByName, won, last).select("unit.*", "origin")
    return taken, open_units.select("origin", left_over.alias("left_over"))


def _run_pivotal_steps(queue: Column, level: int) -> Column:
    """Play a group through: the units ``taken`` for certain, and the one still ``open``."""

    def duel(state: Column, challenger: Column) -> Column:
        holder = state["open"]
        total = holder["mass"] + challenger["mass"]

        def rise(one: Column) -> Column:
            return F.least(one["words"], total) - one["mass"]

        def favour(one: Column, other: Column) -> Column:
            """All the mass that fits goes to one, which is then full, or the other is empty."""
            filled = _state(
                F.array_append(state["taken"], one["unit"]),
                other.withField("mass", total - one["words"]),
            )
            emptied = _state(state["taken"], one.withField("mass", total))
            return F.when(total >= one["words"], filled).otherwise(emptied)

        # These odds leave the expected mass of both unchanged.
        draw = (
            F.shiftrightunsigned(F.xxhash64(challenger["luck"], F.lit(level)), 11)
            / 2.0**53
        )
        holds = draw * (rise(holder) + rise(challenger)) < rise(challenger)
        return F.when(holds, favour(holder, challenger)).otherwise(
            favour(challenger, holder)
        )

    start = _state(F.array().cast(f"array<{_UNIT_TYPE}>"), queue[0])
    return F.aggregate(F.slice(queue, 2, F.size(queue)), start, duel)


def _state(taken: Column, still_open: Column) -> Column:
    return F.struct(taken.alias("taken"), still_open.alias("open"))

"""Partitioned template search for large groups of line shapes that token splits cannot shrink.

Such groups come from the lines of many near-duplicate documents. Any subgroup has enough support
for their templates, and a match found in a subgroup also holds for the whole group. Only shapes
left unresolved by their subgroup are searched again, against the cells that other shapes share
with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import release_materialized, materialize

GROUP_KEY = ("group", "n_cells", "n_fixed")

_SHAPES_PER_FOUNDER = 20


def with_group_stats(members: DataFrame) -> DataFrame:
    """Compute cell statistics for each shape relative to its group.

    ``members`` must include each shape's ``first`` document and its group's ``size``. In the
    result, ``by_rarity`` lists the cells with their shape counts, rarest first. ``is_founder`` is
    true if all earlier documents combined have too few of the shape's cells to share its template.
    """
    shape_cols = ("shape", *GROUP_KEY, "member", "size")
    cells = members.select(*shape_cols, "first", F.explode("cells").alias("cell"))
    cell_aggs = F.min("first").alias("since"), F.count("*").alias("n_shapes")
    cell_stats = materialize(cells.groupBy("group", "cell").agg(*cell_aggs))
    by_shape = lookup(cells, cell_stats, ["group", "cell"]).groupBy(*shape_cols)
    shape_stats = materialize(
        by_shape.agg(
            F.sort_array(F.collect_list(F.struct("n_shapes", "cell"))).alias(
                "by_rarity"
            ),
            (F.count_if(F.col("since") < F.col("first")) < F.col("n_fixed")).alias(
                "is_founder"
            ),
            F.sum("n_shapes").alias("following"),
        )
    )
    release_materialized(cell_stats)
    return shape_stats


def split_large_groups(shape_stats: DataFrame, max_shapes: int) -> DataFrame:
    """Split each group into subgroups of about ``max_shapes / 2`` shapes.

    The ``is_founder`` shapes with the highest total cell frequency are replicated to every
    subgroup, so that its shapes can be matched to an earlier occurrence of their template.
    """
    n_subgroups = F.ceil(2 * F.col("size") / max(max_shapes, 2))
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("following"), "shape")
    )
    founders = shape_stats.filter("is_founder").withColumn("place", rank)
    top_founders = founders.filter(
        F.col("place") <= max(max_shapes // _SHAPES_PER_FOUNDER, 1)
    )
    replicated = top_founders.drop("place").withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_subgroups - 1))
    )
    salted = shape_stats.withColumn("part", F.pmod("member", n_subgroups)).unionByName(
        replicated
    )
    rekeyed = salted.withColumns(
        {name: F.xxhash64(name, "part") for name in ("group", "member")}
    )
    return rekeyed.select(
        "shape", *GROUP_KEY, "member", F.sort_array("by_rarity.cell").alias("cells")
    )


def find_candidate_shapes(shape_stats: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Return shapes that could share a template with an unresolved shape, one ``leaf`` per group.

    ``cells`` keeps only cells found in an unresolved shape, rarest first, so many shapes become
    identical.
    """
    unresolved_cells = unresolved.select(
        "group", F.explode("by_rarity.cell").alias("cell")
    ).distinct()
    cells = shape_stats.select("shape", *GROUP_KEY, F.inline("by_rarity"))
    shared_cells = lookup(
        cells, unresolved_cells, ["group", "cell"], "left_semi"
    ).groupBy("shape", *GROUP_KEY)
    by_rarity = F.sort_array(F.collect_list(F.struct("n_shapes", "cell")))["cell"]
    candidates = shared_cells.agg(by_rarity.alias("cells")).filter(
        F.size("cells") >= F.col("n_fixed")
    )
    return candidates.withColumnRenamed("group", "leaf")

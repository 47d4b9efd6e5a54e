"""Operations on labelled sets, each stored as any number of ``(label, elements)`` rows.

Labels match exactly. Null labels, null arrays and null elements are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.scratch import materialize

LEFT_LABEL = "R"
# Maximum number of labels that fit in a 64-bit mask.
MAX_BITMASK_LABELS = 64


def explode_with_left_flag(sets: DataFrame, left: str = LEFT_LABEL) -> DataFrame:
    """Explode to one row per ``element`` occurrence; ``is_left`` flags those from set ``left``."""
    return (
        sets.filter("label IS NOT NULL")
        .select((F.col("label") == left).alias("is_left"), "elements")
        .selectExpr("is_left", "explode(elements) AS element")
        .filter("element IS NOT NULL")
    )


def count_element_occurrences(sets: DataFrame, left: str = LEFT_LABEL) -> DataFrame:
    """Count each ``element`` as ``n``; ``only_left`` flags those found only in set ``left``."""
    return (
        explode_with_left_flag(sets, left)
        .groupBy("element")
        .agg(F.count("*").alias("n"), F.bool_and("is_left").alias("only_left"))
    )


def set_difference(
    sets: DataFrame, left: str = LEFT_LABEL, only_once: bool = False
) -> DataFrame:
    """Return each ``element`` of set ``left`` that is not in any other set.

    With ``only_once``, also exclude elements that are duplicated within ``left``.
    """
    left_only = count_element_occurrences(sets, left).filter("only_left")
    return (left_only.filter("n = 1") if only_once else left_only).select("element")


def compute_set_overlaps(sets: DataFrame) -> DataFrame:
    """Compute ``n_left``, ``n_common`` and ``n_only_left`` for each ordered pair of non-empty sets.

    Elements are first counted by the combination of sets they belong to, so labels are paired once
    per Venn diagram region rather than once per element. The collected label list grows only as the
    square root of the result size.
    """
    non_empty = sets.filter(
        "label IS NOT NULL AND exists(elements, element -> element IS NOT NULL)"
    )
    # A zero-count region with all labels ensures that disjoint pairs appear in the output.
    all_labels_region = materialize(
        non_empty.selectExpr("collect_set(label) AS labels", "0L AS count")
    )
    bitmask_labels_row = all_labels_region.filter(
        F.size("labels").between(1, MAX_BITMASK_LABELS)
    ).first()
    regions = (
        _count_by_label_bitmask(non_empty, bitmask_labels_row.labels)
        if bitmask_labels_row
        else _count_by_label_list(non_empty)
    )
    overlaps = (
        regions.unionByName(all_labels_region)
        .selectExpr("explode(labels) AS left_label", "labels", "count")
        .selectExpr("left_label", "explode(labels) AS right_label", "count")
        .groupBy("left_label", "right_label")
        .agg(F.sum("count").alias("n_common"))
    )
    # A set's largest overlap is with itself, so the maximum equals its cardinality.
    n_left = F.max("n_common").over(Window.partitionBy("left_label"))
    return (
        overlaps.select("left_label", "right_label", n_left.alias("n_left"), "n_common")
        .filter("left_label != right_label")
        .selectExpr("*", "n_left - n_common AS n_only_left")
    )


def _count_by_label_list(sets: DataFrame) -> DataFrame:
    """Return each combination of ``labels`` and the ``count`` of elements in exactly those sets."""
    members = sets.selectExpr("label", "explode(elements) AS element").filter(
        "element IS NOT NULL"
    )
    labels = F.expr("sort_array(collect_set(label)) AS labels")
    return members.groupBy("element").agg(labels).groupBy("labels").count()


def _count_by_label_bitmask(sets: DataFrame, labels: list[str]) -> DataFrame:
    """Like ``_count_by_label_list``, but use a bitmask, which Spark aggregates without sorting."""
    label_array = F.lit(labels)
    return (
        sets.select(
            F.array_position(label_array, F.col("label")).alias("place"), "elements"
        )
        .selectExpr(
            "shiftleft(1L, int(place) - 1) AS bit", "explode(elements) AS element"
        )
        .filter("element IS NOT NULL")
        .groupBy("element")
        .agg(F.bit_or("bit").alias("mask"))
        .groupBy("mask")
        .count()
        .select(
            F.filter(label_array, lambda _, i: F.getbit("mask", i) == 1).alias(
                "labels"
            ),
            "count",
        )
    )

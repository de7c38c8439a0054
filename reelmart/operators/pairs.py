"""Find all pairs of members that co-occur in at least two groups, using exact prefix filtering.

A group of n members generates O(n^2) pairs, even if none of them recur. That is acceptable up to
LARGE_GROUP_THRESHOLD members. For larger groups, note that if two members share two groups, the smaller one cannot
be either member's largest. Each member is therefore excluded from its largest above-threshold group before pairs
are generated: every recurring pair is still found, and a single huge group generates no pairs at all.

This undercounts a pair by at most one group, the smaller of the two members' largest groups. One lookup per
pair checks whether both members belong to that group and, if so, adds it back to the totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelmart.operators.sizes import with_size_stats
from reelmart.operators.skew import find_hot_keys, get_num_salt_buckets, salted_join
from reelmart.storage.scratch import materialize

LARGE_GROUP_THRESHOLD = 64


def find_recurring_pairs(
    links: DataFrame,
    group: str,
    member: str,
    size_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return one row per member pair ``a`` < ``b`` with two or more ``shared_groups``.

    ``links`` must have one row per group and member, with no nulls in either column. Its other columns are
    numeric group-level measures; each is summed over the pair's shared groups, ignoring nulls.
    """
    links = materialize(links.withColumnsRenamed({group: "group", member: "member"}))
    measures = links.drop("group", "member").columns
    hot_members = find_hot_keys(links, "member")

    large_groups = (
        links.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > size_threshold)
    )
    links_with_size = salted_join(links, with_size_stats(large_groups), "group", "left")
    large_group_links = materialize(links_with_size.filter("size IS NOT NULL"))
    largest_per_member = large_group_links.groupBy("member").agg(
        F.max(struct("size", "group", *measures)).alias("largest")
    )
    prefix_links = salted_join(
        links_with_size, largest_per_member, "member", "left", hot_members
    ).filter("NOT group <=> largest.group")

    pairs = (
        _generate_pairs_per_group(prefix_links, size_threshold)
        .groupBy("a", "b", "hidden", "doubtful_member")
        .agg(
            count("*").alias("shared_groups"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
    )
    return _add_excluded_group_totals(
        pairs, large_group_links, measures, hot_members
    ).filter("shared_groups >= 2")


def _generate_pairs_per_group(links: DataFrame, size_threshold: int) -> DataFrame:
    """Generate candidate pairs with a self-join on group.

    ``hidden`` is the excluded group that the pair may also share, and ``doubtful_member`` is the member not yet
    known to belong to it. Large groups are split into blocks to distribute their pairs across tasks.
    """
    num_blocks = least(
        ceil(coalesce("size", lit(1)) / size_threshold),
        lit(get_num_salt_buckets(links)),
    )
    left = links.withColumn("block", pmod(xxhash64("member"), num_blocks))
    right = links.select(
        "group",
        "member",
        "largest",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
    )
    a_has_smaller = col("largest_a") < col("largest_b")
    return (
        left.withColumnsRenamed({"member": "a", "largest": "largest_a"})
        .join(
            right.withColumnsRenamed({"member": "b", "largest": "largest_b"}),
            ["group", "block"],
        )
        .filter("a < b")
        .withColumn(
            "hidden",
            when(a_has_smaller, col("largest_a")).when(
                ~a_has_smaller, col("largest_b")
            ),
        )
        .withColumn(
            "doubtful_member",
            when(a_has_smaller, col("b")).when(~a_has_smaller, col("a")),
        )
    )


def _add_excluded_group_totals(
    pairs: DataFrame,
    large_group_links: DataFrame,
    measures: Sequence[str],
    hot_members: list,
) -> DataFrame:
    keyed_pairs = pairs.withColumns(
        {"member": col("doubtful_member"), "group": col("hidden.group")}
    )
    memberships = large_group_links.select(
        "member", "group", lit(True).alias("is_shared")
    )
    # Most pairs have no excluded group, which makes null a hot key.
    joined = salted_join(
        keyed_pairs, memberships, ["member", "group"], "left", [None, *hot_members]
    )
    totals = []
    for name, excluded_value in {
        "shared_groups": lit(1),
        **{name: col(f"hidden.{name}") for name in measures},
    }.items():
        adjustment = when(col("is_shared"), excluded_value)
        totals.append(coalesce(col(name) + adjustment, name, adjustment).alias(name))
    return joined.select("a", "b", *totals)

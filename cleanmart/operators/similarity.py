"""Exact similarity joins that avoid a cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from cleanmart.operators.joins import join_group_summary, lookup_join
from cleanmart.operators.rows import spread
from cleanmart.sources.scratch import materialize

# Approximate number of a member's sets on each side of a block pair in the self-join.
PAIR_BLOCK_SIZE = 250


def _split_hashes(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Hash every prefix/suffix split of each string, omitting at most one code point at the split.

    A digest is the XOR of one hash per character, which includes the character's offset from the
    start in the prefix and from the end in the suffix. Moving the split by one character changes
    one term, so a running XOR computes all digests in time linear in the string length. Two
    differently salted 64-bit hashes make the collision probability negligible.
    """
    full_window = Window.partitionBy(node_col)
    running_window = full_window.orderBy("_position").rowsBetween(
        Window.unboundedPreceding, 0
    )
    split_hashes, deletion_hashes = [], []
    for salt in ("first", "second"):
        left_hash = xxhash64(lit(salt), "_letter", "_position")
        right_hash = xxhash64(lit(salt), "_letter", col("_position") - col("_length"))
        digest = bit_xor(right_hash).over(full_window)
        digest = digest.bitwiseXOR(
            bit_xor(left_hash.bitwiseXOR(right_hash)).over(running_window)
        )
        split_hashes.append(digest.alias(salt))
        deletion_hashes.append(digest.bitwiseXOR(left_hash).alias(salt))
    # Prepend a sentinel so that the split before the first character is also generated.
    chars = split(concat(lit("^"), text_col), "")
    return (
        spread(df, node_col)
        .withColumn("_length", length(text_col) + 1)
        .select(node_col, "_length", posexplode(chars).alias("_position", "_letter"))
        .select(
            node_col,
            array(struct(split_hashes), struct(deletion_hashes)).alias("_cuts"),
        )
        .select(node_col, explode("_cuts").alias("cut"))
    )


def find_one_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Return edges ``(a, b)`` that connect all distinct strings at edit distance one.

    Two strings are one insertion, deletion or substitution apart if and only if they split into
    the same prefix and suffix, omitting at most one code point from each. All strings that share
    a split are mutual neighbors, so linking each to the minimum node connects them without
    enumerating pairs. The size of each such group is bounded by the alphabet size.
    """
    min_node = F.min(node_col).over(Window.partitionBy("cut.first", "cut.second"))
    edges = _split_hashes(df, node_col, text_col).select(
        col(node_col).alias("a"), min_node.alias("b")
    )
    return edges.filter(col("a") != col("b")).distinct()


def generate_owner_pairs(
    memberships: DataFrame, block_size: int = PAIR_BLOCK_SIZE
) -> DataFrame:
    """Generate all row pairs per ``member``, as structs ``a`` and ``b`` ordered by ``owner``.

    Each member's rows are hashed into a number of blocks based on its ``degree``. Block pairs are
    distributed across partitions so that no single task generates all pairs for a skewed member.
    """
    last_block = ceil(col("degree") / block_size) - 1
    block_id = pmod(xxhash64("owner"), last_block + 1)

    def build_join_side(side: str, other_side: str, other_blocks: Column) -> DataFrame:
        replicated_df = memberships.select(
            "member",
            struct(*memberships.drop("member", "degree").columns).alias(side),
            block_id.alias(f"{side}_block"),
            explode(other_blocks).alias(f"{other_side}_block"),
        )
        return spread(replicated_df, *join_keys)

    join_keys = ["member", "a_block", "b_block"]
    left_df = build_join_side("a", "b", sequence(block_id, last_block))
    right_df = build_join_side("b", "a", sequence(lit(0), block_id))
    a, b = col("a"), col("b")
    is_ascending = a["owner"] < b["owner"]
    return (
        left_df.join(right_df, join_keys)
        .filter(is_ascending | (col("a_block") < col("b_block")))
        .select(when(is_ascending, a).otherwise(b), when(is_ascending, b).otherwise(a))
        .toDF("a", "b")
    )


def find_overlapping_sets(
    memberships: DataFrame, owner_col: str, member_col: str
) -> DataFrame:
    """Find the pairs of sets that share at least two members.

    ``memberships`` has one row per set (``owner_col``) and member. The result has ``a`` < ``b``,
    their number of ``shared`` members and their ``jaccard`` similarity.

    Uses prefix filtering: members are ordered by degree (the number of sets they belong to), and
    each set's highest-degree member, its hub, is excluded from the self-join. Sets that share two
    members still match on a non-hub member, while a member of nearly every set generates no
    candidate pairs. The only shared member this can miss is the lesser of the two hubs, which is
    looked up afterwards.
    """
    memberships = materialize(
        memberships.select(owner_col, member_col).toDF("owner", "member")
    )
    degrees = memberships.groupBy("member").agg(count("*").alias("degree"))
    with_degree = materialize(
        join_group_summary(memberships, degrees, "member", "degree", ["owner"])
    )
    hub = F.max(struct("degree", "member")).alias("hub")
    set_stats = materialize(
        with_degree.groupBy("owner").agg(count("*").alias("size"), hub)
    )
    with_set_stats = join_group_summary(
        with_degree, set_stats, "owner", "size", ["member"]
    )
    a, b = col("a"), col("b")
    candidates = materialize(
        generate_owner_pairs(with_set_stats.filter(col("member") != col("hub.member")))
        .groupBy(
            a["owner"].alias("a"),
            b["owner"].alias("b"),
            (a["size"] + b["size"]).alias("sizes"),
            when(a["hub"] <= b["hub"], b["owner"]).otherwise(a["owner"]).alias("owner"),
            least(a["hub"], b["hub"])["member"].alias("member"),
        )
        .count()
    )
    hub_lookup = memberships.withColumn("hub_shared", lit(1))
    overlap = col("count") + coalesce("hub_shared", lit(0))
    return (
        lookup_join(candidates, hub_lookup, ["owner", "member"])
        .filter(overlap >= 2)
        .withColumns({"shared": overlap, "jaccard": overlap / (col("sizes") - overlap)})
        .select("a", "b", "shared", "jaccard")
    )

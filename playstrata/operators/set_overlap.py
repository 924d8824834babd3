"""Set overlap self-join that avoids generating candidate pairs for the most frequent members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.operators.joins import lookup
from playstrata.sources.scratch import materialize


def overlapping_sets(memberships: DataFrame, block_size: int = 512) -> DataFrame:
    """Return all pairs of sets with at least two common members. The result is exact.

    ``memberships`` has distinct, non-null ``(set, member)`` rows. The result has ``set_a`` and
    ``set_b`` in ascending order, their ``size_a`` and ``size_b``, and the ``shared`` member count.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Members are ranked by the number of
    sets that contain them, and each set's prefix excludes its highest-ranked member. Two sets that
    share two members still match on the lower-ranked one, so a very frequent member generates no
    candidates. Of the two excluded members, only the lower-ranked can be in both sets, which takes
    one lookup per candidate to verify.
    """
    member_frequencies = memberships.groupBy("member").agg(
        F.count("*").alias("breadth")
    )
    ranked_df = materialize(lookup(memberships, member_frequencies, "member"))
    set_stats = ranked_df.groupBy("set").agg(
        F.count("*").alias("size"),
        F.max(F.struct("breadth", "member")).alias("held_back"),
    )
    prefixes = lookup(ranked_df.filter(F.col("breadth") > 1), set_stats, "set").filter(
        F.col("member") != F.col("held_back.member")
    )
    candidates = (
        _generate_candidate_pairs(prefixes, block_size)
        .groupBy("a", "b")
        .agg(F.count("*").alias("met"))
    )

    a_is_lower = F.col("a.held_back") <= F.col("b.held_back")
    probes = candidates.withColumns(
        {
            "member": F.least("a.held_back", "b.held_back")["member"],
            "set": F.when(a_is_lower, F.col("b.set")).otherwise(F.col("a.set")),
        }
    )
    return (
        lookup(probes, ranked_df, ["set", "member"], "left")
        .select(
            F.col("a.set").alias("set_a"),
            F.col("b.set").alias("set_b"),
            (F.col("met") + F.col("breadth").isNotNull().cast("int")).alias("shared"),
            F.col("a.size").alias("size_a"),
            F.col("b.size").alias("size_b"),
        )
        .filter(F.col("shared") >= 2)
    )


def _generate_candidate_pairs(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Self-join each member's sets into ``(a, b)`` pairs, in blocks of about ``block_size`` sets."""
    num_blocks = F.ceil(F.col("breadth") / block_size)
    block_id = F.pmod(F.xxhash64("set"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), num_blocks - 1))
    set_info = F.struct("set", "size", "held_back")
    left = prefixes.select(
        "member", block_id.alias("x"), all_blocks.alias("y"), set_info.alias("a")
    )
    right = prefixes.select(
        "member", all_blocks.alias("x"), block_id.alias("y"), set_info.alias("b")
    )
    return left.join(right, ["member", "x", "y"]).filter(
        F.col("a.set") < F.col("b.set")
    )

"""Detect halvings and forks in the block header tree. Only parent links are trusted, not heights or timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.operators.joins import lookup_join
from chainkpi.operators.signals import FORK_EVENT, HALVING_EVENT
from chainkpi.session import StageFn, materialize, staging

_HALVING_RATIO_RANGE = (0.4, 0.6)


def detect_chain_events(headers: DataFrame, confirmations: int = 16) -> DataFrame:
    """Return ``event_name, block_id, height, ts`` per fork and halving, with ``branches`` or the new ``subsidy_sat``.

    A block is confirmed if it starts a segment of `confirmations` blocks. A fork is a block with multiple confirmed
    children. A halving is the first block of a segment whose maximum subsidy is about half that of the previous
    segment; using the maximum ignores miners who claim less than the full subsidy.
    """
    blocks = headers.selectExpr(
        "block_id",
        "parent_id",
        "height",
        "mined_at AS ts",
        "reward_sat - fees_sat AS subsidy",
    )
    with staging() as stage:
        segments = _build_chain_segments(blocks, confirmations, stage)
        confirmed = stage(
            segments.groupBy("first", "parent_id").agg(
                F.max("peak").alias("subsidy_sat")
            )
        )
        branch_counts = confirmed.groupBy(F.col("parent_id").alias("block_id")).agg(
            F.count("*").alias("branches")
        )
        # Require the parent itself to have the old subsidy, so that each branch reports a halving only once.
        previous_segments = segments.join(blocks.drop("parent_id"), "block_id").filter(
            F.col("subsidy") > _HALVING_RATIO_RANGE[1] * F.col("peak")
        )
        with_previous_peak = confirmed.join(
            previous_segments.selectExpr("block_id AS parent_id", "peak"), "parent_id"
        )
        halvings = with_previous_peak.filter(
            F.try_divide(F.col("subsidy_sat").cast("double"), "peak").between(
                *_HALVING_RATIO_RANGE
            )
        )
        events = halvings.selectExpr(
            f"'{HALVING_EVENT}' AS event_name", "first AS block_id", "subsidy_sat"
        ).unionByName(
            branch_counts.filter("branches > 1").withColumn(
                "event_name", F.lit(FORK_EVENT)
            ),
            allowMissingColumns=True,
        )
        enriched_events = events.join(blocks, "block_id")
        return materialize(
            enriched_events.select(
                "event_name", "block_id", "height", "ts", "branches", "subsidy_sat"
            )
        )


def _build_chain_segments(blocks: DataFrame, length: int, stage: StageFn) -> DataFrame:
    """Build the segment of `length` blocks that ends at each ``block_id``.

    Each row has the segment's ``first`` block, that block's ``parent_id``, and the maximum subsidy as ``peak``.
    Segments are built by recursive doubling, so the number of joins does not depend on the length of the chain.
    """
    if length == 1:
        return blocks.selectExpr(
            "block_id", "block_id AS first", "parent_id", "subsidy AS peak"
        )
    suffixes = _build_chain_segments(
        blocks, length - 1 if length % 2 else length // 2, stage
    )
    prefixes = _build_chain_segments(blocks, 1, stage) if length % 2 else suffixes
    suffixes_by_parent = suffixes.selectExpr(
        "block_id AS last", "parent_id AS block_id", "peak AS later_peak"
    )
    joined = lookup_join(suffixes_by_parent, prefixes, ["block_id"], stage=stage)
    return stage(
        joined.selectExpr(
            "last AS block_id",
            "first",
            "parent_id",
            "greatest(peak, later_peak) AS peak",
        )
    )

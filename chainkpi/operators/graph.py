"""Address graph algorithms: clustering by likely common ownership, and reachability of funds.

Both algorithms iterate a few joins until convergence. Each iteration is checkpointed to shared storage,
which keeps query plans short and limits recomputation after an executor loss to one iteration.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.operators.joins import lookup_join
from chainkpi.operators.ledger import build_btc_ledger
from chainkpi.session import StageFn, materialize, create_scratch_dir, staging

_SALTS_PER_SOURCE = 16


def co_spending_edges(transactions: DataFrame) -> DataFrame:
    """Return edges ``a, b`` that connect the input addresses of each Bitcoin transaction.

    Each address is linked to the transaction's minimum address, so n addresses give n - 1 edges, not all pairs.
    """
    spenders = transactions.selectExpr(
        "flatten(array_compact(inputs.addresses)) AS spenders"
    )
    edges = spenders.selectExpr("array_min(spenders) AS a", "spenders").selectExpr(
        "a", "explode(spenders) AS b"
    )
    return edges.filter("a <> b").distinct()


def address_owners(transactions: DataFrame) -> DataFrame:
    """Return ``address, owner`` for co-spent addresses. Any other address is implicitly its own owner."""
    return connected_components(co_spending_edges(transactions)).toDF(
        "address", "owner"
    )


def address_clusters(transactions: DataFrame) -> DataFrame:
    """Return every address with its ``cluster_id`` (the minimum address in its cluster) and ``cluster_size``."""
    addresses = (
        build_btc_ledger(transactions)
        .select(F.explode("addresses").alias("address"))
        .dropna()
        .distinct()
    )
    owners = materialize(address_owners(transactions))
    clusters = owners.groupBy("owner").agg(
        F.min("address").alias("least"), F.count("*").alias("members")
    )
    return addresses.join(
        lookup_join(owners, materialize(clusters), ["owner"]), "address", "left"
    ).selectExpr(
        "address",
        "coalesce(least, address) AS cluster_id",
        "coalesce(members, 1) AS cluster_size",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, leader`` for every node of the undirected `edges`. Connected nodes share a leader.

    Each iteration contracts nodes into nearby leaders and continues on the much smaller graph of leaders,
    so even a long path takes a logarithmic number of iterations.
    """
    with staging(edges.sparkSession) as stage:
        leader_mappings, edges = [], stage(edges)
        while not leader_mappings or not edges.isEmpty():
            leaders, edges = contract_graph(edges, stage)
            leader_mappings.append(leaders)
        return materialize(resolve_leaders(leader_mappings))


def contract_graph(edges: DataFrame, stage: StageFn) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step, returning ``node, leader`` for every node and the edges between distinct leaders.

    Each node points to the lowest-hash node among itself and its neighbours, then follows two pointers. Ordering
    by hash rather than by name avoids slow convergence when names increase along a path.
    """
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        "least(struct(xxhash64(a) AS hash, a AS name), struct(xxhash64(b) AS hash, b AS name)) AS choice",
    )
    pointers = stage(
        endpoints.groupBy("node").agg(F.min("choice")["name"].alias("leader"))
    )
    leaders = stage(_replace_with_leader(pointers, "leader", pointers))
    # Many edges become identical once one endpoint is replaced. Hashing the original edge lets the join salt them.
    with_origin = edges.withColumn("origin", F.xxhash64("a", "b"))
    contracted = _replace_with_leader(
        _replace_with_leader(with_origin, "a", leaders), "b", leaders
    ).filter("a <> b")
    return leaders, stage(
        contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )


def resolve_leaders(leader_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive `leader_mappings` into the final ``node, leader`` mapping."""
    return reduce(
        lambda acc, mapping: _replace_with_leader(mapping, "leader", acc),
        reversed(leader_mappings),
    )


def _replace_with_leader(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader. Nodes missing from `leaders` are left unchanged."""
    joined = lookup_join(df, leaders.toDF(column, "followed"), [column], "left")
    return joined.withColumn(column, F.coalesce("followed", column)).select(*df.columns)


def shortest_hop_counts(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search along ``source, target`` edges, starting from the single-column `origins`.

    Returns each reachable ``address`` with its minimum number of ``hops``, and its minimum predecessor in the
    previous level as ``via_address``. The edges are partitioned once by source, salted to spread each source
    over several tasks, so that a hop shuffles only its frontier and the neighbours it finds.
    """
    spark = edges.sparkSession
    visited_path = f"{create_scratch_dir(spark, 'hops')}/visited"
    reader = spark.read.schema("address string, hops int, via_address string")
    level = origins.toDF("address").selectExpr(
        "address", "0 AS hops", "CAST(NULL AS string) AS via_address"
    )
    with ExitStack() as exit_stack:
        edges = materialize(
            edges.filter("source <> target").distinct(), until=exit_stack
        )
        salted = edges.withColumn(
            "salt", F.pmod(F.hash("target"), F.lit(_SALTS_PER_SOURCE))
        )
        edges = (
            salted.repartition("source", "salt")
            .sortWithinPartitions("source", "salt")
            .persist()
        )
        exit_stack.callback(edges.unpersist)
        for hops in count(1):
            level.write.parquet(visited_path, "append")
            visited = reader.parquet(visited_path)
            frontier = visited.filter(f"hops = {hops - 1}")
            if frontier.isEmpty():
                return visited
            sources = frontier.selectExpr(
                "address AS source",
                f"explode(sequence(0, {_SALTS_PER_SOURCE - 1})) AS salt",
            )
            edges_by_target = edges.join(
                sources, ["source", "salt"], "left_semi"
            ).groupBy(F.col("target").alias("address"))
            neighbours = edges_by_target.agg(
                F.lit(hops).alias("hops"), F.min("source").alias("via_address")
            )
            level = neighbours.join(visited, "address", "left_anti")

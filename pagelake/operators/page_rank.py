"""PageRank on a graph defined by teams, where each team is a clique.

Materialising every edge would be quadratic in team size. Instead, a node receives one aggregated
contribution from its primary (largest) team, stored as `home`, and has explicit edges only from
neighbours outside that team. Nodes with identical team memberships have the same neighbours and
the same score, so they are ranked as one weighted cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.functions.digests import row_digest
from pagelake.operators.latest import get_latest_per_key
from pagelake.operators.skew import join_summary
from pagelake.session import materialize

_LINEAGE_TRUNCATION_INTERVAL = 3


def page_rank(teams: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `node` with its `degree` and PageRank `score` after a fixed number of iterations.

    Each `team` is an array of distinct nodes. An edge shared by several teams counts once.
    The scores of dangling (isolated) nodes are redistributed across all nodes.
    """
    members = materialize(_explode_team_members(teams))
    team_cohorts = materialize(
        members.groupBy("team", "cohort").agg(F.count("*").alias("nodes"))
    )
    team_sizes = team_cohorts.groupBy("team").agg(F.count("*").alias("cohorts"))
    primary_teams = get_latest_per_key(
        join_summary(team_cohorts, team_sizes, ["team"]),
        ["cohort"],
        ["cohorts", "team"],
    )
    primary_teams = materialize(
        primary_teams.select("cohort", "nodes", F.col("team").alias("home"))
    )
    inflows, outflows = map(
        materialize, _build_contribution_pools(team_cohorts, primary_teams)
    )

    def sum_contributions(contributions: DataFrame) -> DataFrame:
        """Sum what one node per cohort receives when every node sends `share` along each edge."""
        pools = (
            join_summary(inflows, contributions, ["cohort"])
            .groupBy("pool")
            .agg(
                F.sum("senders").alias("degree"),
                F.sum(F.expr("senders * share")).alias("sum"),
            )
        )
        return (
            join_summary(outflows, pools, ["pool"])
            .groupBy("cohort", "nodes")
            .agg(F.sum("degree").alias("degree"), F.sum("sum").alias("sum"))
        )

    degrees = materialize(
        sum_contributions(primary_teams.select("cohort", F.lit(0.0).alias("share")))
    )
    num_nodes, num_dangling = degrees.agg(
        F.sum("nodes"), F.count_if(F.col("degree") == 0)
    ).first()

    # A dangling node's score equals the base score that every node receives, so the dangling mass
    # can be derived from the number of such nodes without scanning the scores.
    base_score = 1 / (num_nodes or 1)
    scores = degrees.withColumn("score", F.lit(base_score))
    for iteration in range(iterations):
        if iteration and iteration % _LINEAGE_TRUNCATION_INTERVAL == 0:
            scores = materialize(scores)
        base_score = (1 - damping + damping * num_dangling * base_score) / (
            num_nodes or 1
        )
        contribution = F.col("score") / F.greatest("degree", F.lit(1))
        scores = sum_contributions(scores.select("cohort", contribution.alias("share")))
        scores = scores.withColumn("score", base_score + damping * F.col("sum"))
    nodes = members.select("node", "cohort").distinct()
    return join_summary(nodes, scores, ["cohort"]).select("node", "degree", "score")


def _explode_team_members(teams: DataFrame) -> DataFrame:
    """Return one row per `team` and `node`, with the node's `cohort`.

    A team is identified by its 128-bit digest, and a cohort by the XOR of its teams' digests.
    """
    keyed = teams.select(
        F.col("team").alias("nodes"), F.array(*row_digest(["team"])).alias("team")
    )
    members = keyed.select("team", F.explode("nodes").alias("node")).distinct()
    cohort = F.array(*[F.bit_xor(F.col("team")[index]) for index in range(2)])
    return join_summary(
        members, members.groupBy("node").agg(cohort.alias("cohort")), ["node"]
    )


def _build_contribution_pools(
    team_cohorts: DataFrame, primary_teams: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the `senders` count per `pool` and `cohort`, and the pools each cohort receives from.

    Each primary team has a pool. Each cohort also has its own, which adds contributions from
    external neighbours and subtracts a node's own contribution from its primary team's sum.
    """
    secondary_teams = (
        team_cohorts.drop("nodes")
        .join(primary_teams, "cohort")
        .where(F.col("team") != F.col("home"))
    ).select("team", "home", F.col("cohort").alias("receiver"))
    # Compute the set difference once per (team, primary team) pair rather than once per cohort.
    external_cohorts = join_summary(
        team_cohorts, secondary_teams.select("team", "home").distinct(), ["team"]
    ).join(
        team_cohorts.select(F.col("team").alias("home"), "cohort"),
        ["home", "cohort"],
        "left_anti",
    )
    edges = (
        secondary_teams.join(external_cohorts, ["team", "home"])
        .select("receiver", "cohort", "nodes")
        .distinct()
    )

    def pool_key(kind: str, owner: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(owner).alias("owner")).alias(
            "pool"
        )

    primary_members = team_cohorts.join(
        primary_teams.select(F.col("home").alias("team")).distinct(),
        "team",
        "left_semi",
    )
    inflows = (
        primary_members.select(
            pool_key("team", "team"), "cohort", F.col("nodes").alias("senders")
        )
        .union(edges.select(pool_key("cohort", "receiver"), "cohort", "nodes"))
        .union(primary_teams.select(pool_key("cohort", "cohort"), "cohort", F.lit(-1)))
    )
    source_pools = F.explode(
        F.array(pool_key("team", "home"), pool_key("cohort", "cohort"))
    )
    return inflows, primary_teams.select(source_pools.alias("pool"), "cohort", "nodes")

"""The company co-occurrence graph: an edge links companies that share a row, in any role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelake.analytics.companies import ROLES
from pagelake.functions.companies import distinct_companies
from pagelake.operators.components import connected_components
from pagelake.operators.page_rank import page_rank
from pagelake.operators.snapshots import get_valid_snapshots


def find_company_components(silver: DataFrame) -> DataFrame:
    """Label each company with the minimum name and the size of its connected component.

    Linking every team member to the first one gives the same components as linking all pairs.
    """
    teams = _get_company_teams(silver).select(F.get("team", 0).alias("a"), "team")
    edges = teams.select("a", F.explode("team").alias("b"))
    return connected_components(edges).toDF("company", "group_name", "group_size")


def compute_company_pagerank(
    silver: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each company's distinct partner count and PageRank score."""
    return page_rank(_get_company_teams(silver), iterations, damping).toDF(
        "company", "partners", "score"
    )


def _get_company_teams(silver: DataFrame) -> DataFrame:
    """Return `team` arrays, each holding the distinct companies named on one catalogue row."""
    company_lists = get_valid_snapshots(silver).select(*ROLES).distinct()
    # Using a generator splits the lists only once, however often `team` is referenced.
    return company_lists.select(
        F.explode(F.array(distinct_companies(*ROLES))).alias("team")
    )

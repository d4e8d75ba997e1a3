"""Jobs for fighter name matching, ratings, similarity search and clustering."""

from pyspark.sql import DataFrame, SparkSession

from boutframe.jobs.history import pair_fighters
from boutframe.models import styles
from boutframe.plans import names, ratings
from boutframe.sources.store import publish_snapshots
from boutframe.sources.tables import read_table, read_tables


def name_alias_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the spellings of each fighter's name across both sources, and choose a canonical one."""
    return names.build_alias_groups(
        *read_tables(spark, input_dir, "fighter_fights", "odds_raw")
    )


def listed_name_matches(
    spark: SparkSession, input_dir: str, metric: str = "osa"
) -> DataFrame:
    """List the candidate fighters for each name on the odds site, including unmatched names."""
    return names.listed_name_matches(
        *read_tables(spark, input_dir, "fighter_fights", "odds_raw"), metric
    )


def season_elo(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute fighter Elo ratings, updated once per calendar year."""
    return ratings.season_elo(pair_fighters(spark, input_dir))


def bradley_terry_strength(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each fighter's Bradley-Terry career strength, which adjusts for opponent quality."""
    return ratings.bradley_terry(pair_fighters(spark, input_dir))


def win_graph_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank fighters by propagating scores along the loser-to-winner edges of the win graph."""
    return ratings.win_graph_rank(pair_fighters(spark, input_dir))


def similar_fighters(
    spark: SparkSession, input_dir: str, count: int = 5, probes: int = 16
) -> DataFrame:
    """Find each fighter's nearest neighbours by career statistics.

    The search is exact up to 256 distinct profiles per probe. Beyond that it is approximate, and more ``probes``
    improve recall.
    """
    profiles = styles.build_career_profiles(
        read_table(spark, input_dir, "fighter_fights")
    )
    return styles.similar_fighters(profiles, count, probes)


def fighter_style_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster fighters into four styles by career statistics, and write the assignments and cluster centres."""
    clusters = styles.cluster_styles(
        styles.build_career_profiles(read_table(spark, input_dir, "fighter_fights"))
    )
    return publish_snapshots(
        output_dir, fighter_styles=clusters.fighters, style_centres=clusters.centres
    )

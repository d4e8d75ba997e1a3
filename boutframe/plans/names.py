"""Entity resolution for fighter names: find spellings that refer to the same fighter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.operators.components import connected_components
from boutframe.operators.fuzzy import fuzzy_join, find_fuzzy_pairs
from boutframe.operators.joins import lookup
from boutframe.scratch import materialize


def build_alias_groups(fighter_fights: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Return ``(spelling, canonical, group_size)`` for every name in either source.

    Names within an edit distance of two share an edge, and each connected component forms a group. The canonical
    spelling is the one with the most fighter rows, with ties going to the lexicographically smallest.
    """
    mentions = fighter_fights.selectExpr(
        "fighter AS spelling", "1 AS fighter_rows"
    ).union(odds_raw.selectExpr("explode(array(fighter_a, fighter_b))", "0"))
    names = materialize(
        mentions.dropna()
        .groupBy("spelling")
        .agg(F.sum("fighter_rows").alias("fighter_rows"))
    )
    edges = find_fuzzy_pairs(
        names, names.selectExpr("spelling AS other"), "spelling", "other"
    ).filter("spelling < other")
    components = connected_components(edges.select("spelling", "other")).toDF(
        "spelling", "component"
    )

    members = materialize(
        names.join(components, "spelling", "left").withColumn(
            "component", F.coalesce("component", "spelling")
        )
    )
    groups = members.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("fighter_rows"), "spelling")).alias(
            "canonical"
        ),
        F.count("*").alias("group_size"),
    )
    return lookup(members, groups, "component").select(
        "spelling", "canonical", "group_size"
    )


def with_canonical_names(fighter_fights: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each fighter name with its canonical spelling from :func:`build_alias_groups`."""
    joined = lookup(
        fighter_fights,
        aliases.selectExpr("spelling AS fighter", "canonical"),
        "fighter",
        "left",
    )
    return joined.withColumn("fighter", F.col("canonical")).select(
        fighter_fights.columns
    )


def listed_name_matches(
    fighter_fights: DataFrame, odds_raw: DataFrame, metric: str = "osa"
) -> DataFrame:
    """Fuzzy-join each name in the odds history to all fighters within two edits. Unmatched names get nulls."""
    listed = odds_raw.select(
        F.explode(F.array("fighter_a", "fighter_b")).alias("listed_name")
    ).dropna()
    matches = fuzzy_join(
        listed.groupBy("listed_name").agg(F.count("*").alias("listings")),
        fighter_fights.groupBy("fighter").agg(F.count("*").alias("bouts")),
        "listed_name",
        "fighter",
        how="left",
        metric=metric,
    )
    return matches.select("listed_name", "listings", "fighter", "bouts", "distance")

"""Analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from squadlake.analytics import careers, network, squads, standings
from squadlake.sources.datasets import player_snapshots, teams
from squadlake.sources.tables import replace_table
from squadlake.workspace import new_scratch_path


def player_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Writes the SCD Type 2 history of each player's team, position group and market value."""
    versions = careers.build_player_versions(player_snapshots(spark, data_dir))
    return replace_table(
        versions, path or new_scratch_path(spark, "player_history")
    ).rows


def player_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists transfers between teams, with team names and the market value before and after."""
    return careers.get_transfers_with_team_names(
        player_snapshots(spark, data_dir), teams(spark, data_dir)
    )


def transfer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates incoming and outgoing transfers and their market value by team and season."""
    return careers.compute_transfer_balance(player_snapshots(spark, data_dir))


def stat_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converts season-to-date counts to deltas between snapshots, and flags decreases."""
    return careers.compute_stat_increments(player_snapshots(spark, data_dir))


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists each player's season-end stats, with running career totals."""
    return careers.compute_season_totals(player_snapshots(spark, data_dir))


def squad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists who joined and who left between each team's consecutive snapshots."""
    return squads.detect_squad_changes(player_snapshots(spark, data_dir))


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarises each team's latest squad and ranks it by market value within its league."""
    return squads.summarise_teams(
        player_snapshots(spark, data_dir), teams(spark, data_dir)
    )


def league_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulates current players by league and market tier."""
    return squads.build_league_tier_matrix(
        player_snapshots(spark, data_dir), teams(spark, data_dir)
    )


def month_end_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the global player ranking as of each month end."""
    return standings.compute_month_end_ranks(player_snapshots(spark, data_dir))


def nationality_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the best current performers of each nationality."""
    return standings.get_nationality_leaders(player_snapshots(spark, data_dir))


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes each current player's percentile and z-score within their position group."""
    return standings.compute_score_percentiles(player_snapshots(spark, data_dir))


def value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists each position group's Pareto-optimal players by high score, low price and low age."""
    return standings.compute_pareto_frontier(player_snapshots(spark, data_dir))


def age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows how scoring and market value vary with age in each position group."""
    return standings.compute_age_curve(player_snapshots(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Writes the summary cube by position group, market tier and nationality, with subtotals."""
    cube = standings.build_summary_cube(player_snapshots(spark, data_dir))
    return replace_table(cube, path or new_scratch_path(spark, "dashboard")).rows


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters player ids that likely refer to the same person, allowing for spelling variants."""
    return network.cluster_player_identities(player_snapshots(spark, data_dir))


def transfer_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds the groups of teams that exchange players."""
    return network.find_transfer_markets(player_snapshots(spark, data_dir))


def team_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores teams by weighted PageRank in the transfer graph."""
    return network.compute_transfer_pagerank(player_snapshots(spark, data_dir))

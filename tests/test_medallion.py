"""End-to-end pipeline tests, from landed files to SQL, including reruns and failure recovery."""

import json
import logging
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from squadlake import schemas, session, workspace
from squadlake.plans import bronze, gold, ingestion, medallion, reports
from squadlake.plans.medallion import Layers
from squadlake.sources import catalog, datasets, landing
from squadlake.sources.service import Response, Service
from squadlake.sources.tables import read_table
from tests.support.builders import (
    make_document,
    create_df,
    make_group,
    make_member,
    make_snapshot_row,
    create_snapshots_df,
)
from tests.support.comparing import records, to_sorted_tuples

# Example squad. Inputs are ID, group, goals, assists, appearances and value in millions;
# expected outputs are score, goals per game, assists per game, rank and tier.
SQUAD_CASES = [
    ((101, "Goalkeepers", 0, 0, 28, 40), (0, 0.0, 0.0, 12, "Standard")),
    ((102, "Goalkeepers", 0, 0, 10, 15), (0, 0.0, 0.0, 12, "Standard")),
    ((201, "Defenders", 2, 5, 30, 25), (7, 0.07, 0.17, 8, "Standard")),
    ((202, "Defenders", 1, 0, 15, 70), (1, 0.07, 0.0, 11, "Haut Niveau")),
    ((203, "Defenders", 2, 1, 33, 35), (3, 0.06, 0.03, 10, "Standard")),
    ((204, "Defenders", 0, 3, 22, 30), (3, 0.0, 0.14, 10, "Standard")),
    ((301, "Midfielders", 3, 7, 35, 8), (10, 0.09, 0.2, 7, "Rotation")),
    ((302, "Midfielders", 4, 11, 38, 10), (15, 0.11, 0.29, 5, "Standard")),
    ((303, "Midfielders", 8, 6, 40, 120), (14, 0.2, 0.15, 6, "Classe Mondiale")),
    ((304, "Midfielders", 2, 2, 32, 90), (4, 0.06, 0.06, 9, "Haut Niveau")),
    ((401, "Forwards", 24, 9, 39, 180), (33, 0.62, 0.23, 2, "Classe Mondiale")),
    ((402, "Forwards", 14, 8, 40, 100), (22, 0.35, 0.2, 3, "Classe Mondiale")),
    ((403, "Forwards", 23, 13, 42, 200), (36, 0.55, 0.31, 1, "Classe Mondiale")),
    ((404, "Forwards", 16, 4, 38, 12), (20, 0.42, 0.11, 4, "Standard")),
]
EXPECTED_GOLD = [(inputs[0], *expected) for inputs, expected in SQUAD_CASES]


def make_squad_document() -> dict:
    groups = {}
    for (
        player_id,
        label,
        goals,
        assists,
        appearances,
        value_millions,
    ), _ in SQUAD_CASES:
        stats = {"goals": goals, "assists": assists, "appearances": appearances}
        player = make_member(player_id, **stats, transfer_value=value_millions * 1e6)
        groups.setdefault(label, make_group(type=label))["members"].append(player)
    return make_document(*groups.values())


class MedallionHarness:
    """Pipeline test harness with an isolated landing directory, layer paths and database."""

    def __init__(self, spark, root: Path):
        self.spark, self.landing = spark, root / "landing"
        self.layers = Layers.under(str(root))
        self.database = workspace.unique_name("site")
        self.gold_table = catalog.qualified_table_name(
            self.database, medallion.TABLE_NAMES.gold
        )
        self.landing.mkdir(parents=True)

    def land(self, payload: dict, indent: int | None = 2) -> None:
        (self.landing / "squad.json").write_text(json.dumps(payload, indent=indent))

    def run(self, **options):
        return medallion.run(
            self.spark, str(self.landing), self.layers, self.database, **options
        )


@pytest.fixture
def site(spark, tmp_path) -> MedallionHarness:
    return MedallionHarness(spark, tmp_path / "the club's data")


def test_pipeline_produces_expected_gold_and_reports(spark, site, caplog):
    site.land(make_squad_document())
    with caplog.at_level(logging.INFO, "squadlake"):
        gold_df = site.run()
    assert gold_df.schema == schemas.GOLD
    assert (
        to_sorted_tuples(gold_df, "player_id", *schemas.METRICS.names) == EXPECTED_GOLD
    )
    assert to_sorted_tuples(reports.group_summary(gold_df)) == [
        (1, "Defenders", 4, 5, 9, 40_000_000.0),
        (2, "Forwards", 4, 77, 34, 123_000_000.0),
        (3, "Goalkeepers", 2, 0, 0, 27_500_000.0),
        (4, "Midfielders", 4, 17, 26, 57_000_000.0),
    ]
    expected_order = [
        403,
        401,
        402,
        404,
        302,
        303,
        301,
        201,
        304,
        203,
        204,
        202,
        101,
        102,
    ]
    expected_names = [f"Player {player_id}" for player_id in expected_order]
    leaderboard_df = reports.sql_leaderboard(spark, site.gold_table)
    assert [row["name"] for row in records(leaderboard_df)] == expected_names
    assert [
        row["name"] for row in records(reports.top_performers(gold_df))
    ] == expected_names[:10]

    (processed_at,) = set(
        to_sorted_tuples(read_table(spark, site.layers.silver), "processed_at")
    )
    assert set(to_sorted_tuples(gold_df, "processed_at")) == {processed_at}
    expected_logs = [
        "Bronze holds 1 ",
        "transfer_value",
        "Silver holds 14",
        "Player 403",
        "nb_joueurs",
    ]
    assert [text for text in expected_logs if text not in caplog.text] == []


@pytest.mark.parametrize("layout", ["lines", "inferred"])
def test_alternative_layouts_produce_same_gold(site, layout):
    site.land(make_squad_document(), indent=None if layout == "lines" else 2)
    assert (
        to_sorted_tuples(site.run(layout=layout), "player_id", *schemas.METRICS.names)
        == EXPECTED_GOLD
    )


def test_all_layers_are_queryable_under_custom_table_names(spark, site):
    site.land(make_squad_document())
    site.run(names=medallion.TableNames("raw", "clean", "ranked"))
    result_df = spark.sql(f"""
        SELECT
            (SELECT document:response.list.squad[0].type::string FROM {site.database}.raw) AS a,
            (SELECT count(*) FROM {site.database}.clean) AS b,
            (SELECT name FROM {site.database}.ranked ORDER BY performance_rank LIMIT 1) AS c
    """)
    assert to_sorted_tuples(result_df) == [("Goalkeepers", 14, "Player 403")]


def test_inferred_schema_allows_missing_fields(site):
    site.land(
        make_document(
            make_group(
                {"id": 1, "name": "A", "stats": {"goals": "2", "appearances": 4.0}}
            )
        )
    )
    gold_df = site.run(layout="inferred")
    assert to_sorted_tuples(gold_df, "age", "goals_per_game", "transfer_value_eur") == [
        (None, 0.5, 0.0)
    ]


def test_tables_use_session_default_format(spark, site):
    with session.overridden(spark, {"spark.sql.sources.default": "orc"}):
        documents_df = create_df(spark, [make_squad_document()], schemas.DOCUMENT)
        documents_df.write.save(str(site.landing), mode="append")
        assert site.run(layout="table").count() == len(SQUAD_CASES)
    assert list(Path(site.layers.gold).glob("position_group_key=Forwards/*.orc"))


def test_bronze_preserves_unknown_fields_and_raw_text_of_corrupt_files(spark, site):
    payload = {**make_document(make_group(make_member(shirt=[9, "9"]))), "notice": None}
    site.land(payload)
    # Simulate a truncated transfer and a blank file.
    (site.landing / "cut.json").write_text('{"status": "succ')
    (site.landing / "blank.json").write_text(" \n")
    result = bronze.load_bronze(spark, str(site.landing), site.layers.bronze)
    corrupt_row, valid_row = to_sorted_tuples(
        result.rows.select("source_file", "raw_text", F.to_json("document"))
    )
    assert result.n_written == 2 and corrupt_row == (
        "cut.json",
        '{"status": "succ',
        None,
    )
    assert json.loads(valid_row[2]) == payload


def test_rerun_overwrites_all_partitions_in_storage_and_catalog(spark, site):
    site.land(make_squad_document())
    assert site.run().count() == len(SQUAD_CASES)
    labels = ["01", "Loan/Out", "a=b%20", "é", "", None]
    site.land(
        make_document(
            *(make_group(make_member(n), type=label) for n, label in enumerate(labels))
        )
    )
    with session.overridden(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        gold_df = site.run()
    expected = [(n, label or None) for n, label in enumerate(labels)]
    for df in (gold_df, gold.read_gold(spark, site.layers.gold)):
        assert to_sorted_tuples(df, "player_id", "position_group") == expected
    assert gold.read_group(spark, site.layers.gold, "Forwards").isEmpty()


def test_failed_run_registers_no_tables_and_resumes_on_restart(spark, site):
    def fail_during_gold_write(layer: str) -> None:
        if layer == "gold":
            partial_output_df = read_table(spark, site.layers.silver)
            partial_output_df.write.save(
                f"{site.layers.gold}/position_group_key=Unfinished"
            )
            raise RuntimeError("Made-up failure")

    site.land(make_squad_document())
    with pytest.raises(RuntimeError, match="Made-up failure"):
        site.run(run_id="night/1", before_layer=fail_during_gold_write)
    assert not spark.catalog.databaseExists(site.database)
    first_run_timestamps = set(
        to_sorted_tuples(read_table(spark, site.layers.silver), "processed_at")
    )

    resumed_df = site.run(run_id="night/1")
    assert (
        to_sorted_tuples(resumed_df, "player_id", *schemas.METRICS.names)
        == EXPECTED_GOLD
    )
    assert set(to_sorted_tuples(resumed_df, "processed_at")) == first_run_timestamps
    assert (
        set(to_sorted_tuples(site.run(run_id="night/2"), "processed_at"))
        != first_run_timestamps
    )


def test_register_preserves_existing_table_locations(spark, site, tmp_path):
    site.land(make_squad_document())
    site.run()
    medallion.register(
        spark, Layers.under(f"{tmp_path}/other"), site.database, schemas.DOCUMENT
    )
    counts_df = (
        medallion.count_registered_rows(spark, site.database)
        .groupBy("layer")
        .sum("n_rows")
    )
    assert to_sorted_tuples(counts_df) == [("bronze", 1), ("gold", 14), ("silver", 14)]
    assert {table.tableType for table in spark.catalog.listTables(site.database)} == {
        "EXTERNAL"
    }


def test_run_rejects_missing_landing_nested_paths_and_unknown_layout(
    spark, site, tmp_path
):
    with pytest.raises(FileNotFoundError):
        medallion.run(spark, f"{tmp_path}/absent", site.layers, site.database)
    with pytest.raises(ValueError, match="separate folders"):
        medallion.run(
            spark, f"{site.layers.bronze}/landing", site.layers, site.database
        )
    with pytest.raises(ValueError, match="Unknown layout"):
        site.run(layout="scrolls")


def test_exported_listing_is_sorted_across_part_files(spark, as_if_huge, tmp_path):
    silver_df = create_snapshots_df(
        spark, [make_snapshot_row(n, n % 50, goals=n % 7) for n in range(500)]
    )
    ranked_df = gold.with_rank(gold.with_metrics(silver_df))
    reports.export_listing(
        ranked_df, str(tmp_path), ["performance_rank"], ["player_id", "row_id"]
    )
    part_files = sorted(tmp_path.glob("part-*"))
    rows = [
        row for part in part_files for row in records(spark.read.parquet(str(part)))
    ]
    ranks = [row["performance_rank"] for row in rows]
    assert len(part_files) > 1 and ranks == sorted(ranks)
    assert [row["place"] for row in rows] == list(range(1, 501))


def test_gold_preserves_arbitrary_position_group_labels(spark, site):
    labels = [
        "é" * 1000,
        "/" * 64,
        "a\x00b",
        "__HIVE_DEFAULT_PARTITION__",
        [make_member(1), make_member(2)],
    ]
    site.land(
        make_document(
            *(make_group(make_member(n), type=label) for n, label in enumerate(labels))
        )
    )
    *string_labels, json_label = (
        label
        for _, label in to_sorted_tuples(site.run(), "player_id", "position_group")
    )
    assert [*string_labels, json.loads(json_label)] == labels
    assert to_sorted_tuples(
        gold.read_group(spark, site.layers.gold, labels[0]), "player_id"
    ) == [(0,)]


def test_summary_includes_all_groups(spark, site):
    site.land(
        make_document(
            *(make_group(make_member(n), type=f"Group {n}") for n in range(30))
        )
    )
    site.run()
    assert (
        to_sorted_tuples(gold.read_summary(spark, site.layers.gold), "nb_joueurs")
        == [(1,)] * 30
    )


def test_failed_write_preserves_previous_gold(spark, tmp_path):
    silver_df = create_snapshots_df(
        spark, [make_snapshot_row(n, n) for n in range(9)]
    ).repartition(3)
    gold.store_gold(silver_df, f"{tmp_path}/gold")
    failing_expr = F.when(F.col("player_id") < 8, "Renamed").otherwise(
        F.raise_error("Made-up failure")
    )
    with pytest.raises(PySparkException):
        gold.store_gold(silver_df.withColumn("name", failing_expr), f"{tmp_path}/gold")
    assert to_sorted_tuples(
        gold.read_gold(spark, f"{tmp_path}/gold"), "name"
    ) == to_sorted_tuples(silver_df, "name")
    assert [folder.name for folder in tmp_path.iterdir()] == ["gold"]


def test_copied_envelopes_are_detected_and_rejected_on_layout_mismatch(
    spark, site, tmp_path
):
    body = json.dumps(make_squad_document())
    service = Service(
        "https://squads.example/", "made-up-key", lambda _: Response(200, body)
    )
    ingestion.fetch_and_land(
        create_df(spark, [(1,)], "team_id long"), service, f"{tmp_path}/first"
    )
    for part in tmp_path.glob("first/part-*"):
        shutil.copy(part, site.landing)
    assert site.run().count() == len(SQUAD_CASES)
    with pytest.raises(PySparkException, match="holds envelopes"):
        site.run(layout="lines")
    assert spark.table(site.gold_table).count() == len(SQUAD_CASES)


def test_corrupt_and_oversized_documents_are_logged(spark, site, caplog):
    site.land({"notice": "x" * 21_000_000})
    # Simulate a truncated transfer.
    (site.landing / "cut.json").write_text('{"status": "succ')
    bronze.load_bronze(spark, str(site.landing), site.layers.bronze)
    assert "2 of 2 documents are corrupt" in caplog.text
    assert "1 of 2 documents may only be too long" in caplog.text


def test_type_mismatch_in_inferred_schema_does_not_affect_other_rows(site):
    site.land(
        make_document(
            make_group(make_member(1), make_member(2), make_member(3, stats="n/a"))
        )
    )
    assert to_sorted_tuples(site.run(layout="inferred"), "player_id", "goals") == [
        (1, 4),
        (2, 4),
    ]


def test_dirty_files_produce_same_gold_with_inferred_schema(spark, site, sample_dir):
    for file_id, content in to_sorted_tuples(
        datasets.landed_files(spark, sample_dir), "file_id", "content"
    ):
        (site.landing / f"{file_id}.json").write_bytes(content.encode())
    expected = to_sorted_tuples(site.run().drop("processed_at"))
    assert (
        expected
        and to_sorted_tuples(site.run(layout="inferred").drop("processed_at"))
        == expected
    )


def test_registered_tables_reflect_schema_changes(spark, site):
    site.land(make_squad_document())
    site.run()
    assert set(to_sorted_tuples(site.run(carry=["source_file"]), "source_file")) == {
        ("squad.json",)
    }
    site.land({**make_squad_document(), "notice": "new"})
    site.run(layout="inferred")
    assert to_sorted_tuples(
        spark.table(f"{site.database}.bronze_squads"), "notice"
    ) == [("new",)]


def test_landing_read_partition_count_scales_with_input_size(spark, tmp_path):
    for file_index in range(200):
        (tmp_path / f"{file_index}.json").write_text(" " * 100_000)
    with session.overridden(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        assert landing.read_files(spark, str(tmp_path)).rdd.getNumPartitions() >= 100


def test_bronze_validates_charset(spark, site, monkeypatch):
    def raise_charset_error(_) -> None:
        raise RuntimeError("Made-up wrong charset")

    monkeypatch.setattr(session, "require_utf8", raise_charset_error)
    with pytest.raises(RuntimeError, match="charset"):
        bronze.load_bronze(spark, str(site.landing), site.layers.bronze)

"""Test the state of catalog tables after a rerun that fails or adds extra fields."""

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from squadlake.operators.members import MemberField
from squadlake.plans import medallion
from squadlake.sources import catalog
from tests.support.builders import make_document, make_group, make_member
from tests.support.comparing import to_sorted_tuples

FIELDS = [
    MemberField("shirt", "shirt", "int"),
    MemberField("minutes", "stats.minutes", "int"),
    MemberField("injury", "injury.kind", "string"),
]


class RerunHarness:
    def __init__(self, spark, root) -> None:
        self.landing = root / "landing"
        self.layers = medallion.Layers.under(f"{root}/lake")
        database = catalog.create_scratch_database(spark, "lake")
        self.tables = medallion.TABLE_NAMES.within(database)
        self.run = partial(
            medallion.run, spark, str(self.landing), self.layers, database
        )
        self.landing.mkdir()

    def land(self, filename: str, *members: dict) -> None:
        (self.landing / filename).write_text(
            json.dumps(make_document(make_group(*members)))
        )


@pytest.fixture
def lake(spark, tmp_path) -> RerunHarness:
    harness = RerunHarness(spark, tmp_path)
    harness.land("a", make_member(1))
    harness.run()
    return harness


def test_catalog_matches_storage_after_failure_in_each_layer(spark, lake, caplog):
    lake.land("b", make_member(2), make_member(3))
    failure_cases = {
        "bronze": (F.col("source_file") == "a", [1, 1, 1]),
        "silver": (F.col("player_id") < 3, [2, 1, 1]),
        "gold": (F.col("player_id") < 3, [2, 3, 1]),
    }
    for layer, (constraint, expected_counts) in failure_cases.items():
        with pytest.raises(Exception, match="breaks the constraint"):
            lake.run(constraints={layer: constraint}, fields=FIELDS)
        assert f"building the {layer} table" in caplog.text
        for table_name, path, expected_count in zip(
            lake.tables, lake.layers, expected_counts
        ):
            assert (
                spark.table(table_name).count()
                == spark.read.load(path).count()
                == expected_count
            )
            assert spark.table(table_name).dtypes == spark.read.load(path).dtypes
    assert lake.run(constraints={"gold": F.col("player_id") < F.lit(None)}).count() == 3


@pytest.mark.parametrize("layout", ["files", "inferred"])
def test_reruns_add_and_drop_extra_fields_in_existing_tables(spark, lake, layout):
    stats = make_member()["stats"]
    lake.land(
        "b",
        make_member(
            2, shirt=" 7 ", stats={**stats, "minutes": -90.9}, injury={"kind": "knee"}
        ),
        make_member(3, shirt=[7], stats={**stats, "minutes": 2**31}, injury="none"),
    )
    extended_df = lake.run(layout=layout, fields=FIELDS)
    assert to_sorted_tuples(extended_df, "player_id", "shirt", "minutes", "injury") == [
        (1, None, None, None),
        (2, 7, -90, "knee"),
        (3, None, None, None),
    ]
    assert "minutes" in spark.table(lake.tables.silver).columns
    lake.run()
    assert "minutes" not in spark.table(lake.tables.gold).columns


def test_extra_field_keys_are_case_sensitive(lake):
    lake.land("b", make_member(2, Shirt=7), make_member(3, Shirt=7, shirt=8))
    assert to_sorted_tuples(lake.run(fields=FIELDS), "player_id", "shirt") == [
        (1, None),
        (2, None),
        (3, 8),
    ]


@pytest.mark.parametrize(
    "field", [("Goals", "x", "int"), ("x", "a b", "int"), ("x", "x", "date")]
)
def test_rejects_invalid_member_fields(field):
    with pytest.raises(ValueError):
        MemberField(*field)

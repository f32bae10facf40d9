import pytest
from pyspark.sql import functions as F
from skyledger.sources.database import Database, embedded_database
from skyledger.sources.dataset import read_table
from skyledger.warehouse.model import LOCATION_DIMENSION, StarTables
from tests.support import assert_same_rows, site, values


@pytest.fixture
def star(spark, awkward_dataset):
    return StarTables.from_dataset(spark, awkward_dataset)


@pytest.fixture
def sound_star(star):
    return star._replace(
        facts=star.facts.filter("temps_id != -1 AND localisation_id != -1")
    )


@pytest.fixture
def readings(spark, awkward_dataset):
    return read_table(spark, awkward_dataset, "lake_readings")


def assert_append_only(before_df, after_df, key_column):
    """Assert that existing rows are unchanged and new rows have unique IDs above the previous maximum."""
    ids = values(after_df, key_column)
    previous_max_id = values(before_df, key_column)[-1]
    assert len(set(ids)) == len(ids) > before_df.count()
    assert_same_rows(after_df.filter(F.col(key_column) <= previous_max_id), before_df)


def stop(*args, **kwargs):
    raise InterruptedError


def test_upsert_does_not_duplicate_rows_on_task_retry(spark, star, monkeypatch):
    original_append = Database._append

    def append_with_simulated_retry(database, df, table, key):
        monkeypatch.undo()
        original_append(database, df.filter("latitude > 0"), table, key)
        original_append(database, df, table, key)

    with embedded_database(spark) as database:
        database.create_if_absent("Sites", [LOCATION_DIMENSION])
        monkeypatch.setattr(Database, "_append", append_with_simulated_retry)
        database.upsert(LOCATION_DIMENSION, star.locations)
        assert_same_rows(database.read(LOCATION_DIMENSION), star.locations)

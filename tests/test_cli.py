import pytest

from skyledger import cli
from skyledger.sources.database import EXPORT_URL_SETTING
from skyledger.sources.weather_service import API_KEY_SETTING
from tests.support import site, values


@pytest.fixture
def session(spark):
    """Yield the SparkSession that CLI commands reuse, and unset their config keys on teardown."""
    yield spark
    spark.conf.unset(API_KEY_SETTING)
    spark.conf.unset(EXPORT_URL_SETTING)


def test_run_applies_job_parameters_and_writes_output(session, awkward_dataset, folder):
    period_args = ["--set", "start=2030-01-01", "--set", "end=2030-01-01T08:00+02:00"]
    output_path = (folder / "result").path
    cli.main(
        ["run", "collection_gaps", awkward_dataset, *period_args, "--out", output_path]
    )
    assert set(values(session.read.parquet(output_path), "missed_slots")) == {3}


def test_unknown_parameter_error_lists_valid_parameters():
    with pytest.raises(SystemExit, match="normal_year"):
        cli.main(["run", "departure_from_normal", "anywhere", "--set", "year=2020"])

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger import cli
from skyledger.lake import migration
from skyledger.lake.migration import migrate_lake
from skyledger.lake.store import open_dated_lake
from tests.support import utc, values

SITE = (Decimal(1), Decimal(2))


@pytest.fixture
def add_file(tmp_path):
    def write_legacy_file(filename, *speeds):
        (tmp_path / "old").mkdir(exist_ok=True)
        columns = {
            "windSpeed": pa.array(speeds, pa.float32()),
            "timestamp": [utc("2024-03-01")] * len(speeds),
        }
        pq.write_table(pa.table(columns), tmp_path / "old" / filename)

    return write_legacy_file


def test_migration_rerun_adds_only_new_files(folder, add_file, capsys):
    add_file("a + b.parquet", 1, 1)
    migrate_lake(folder / "old", folder / "new", SITE)
    assert "holds 2 rows" in capsys.readouterr().out
    add_file("c.parquet", 3)
    migrate_lake(folder / "old", folder / "new", SITE)

    lake = migrate_lake(folder / "old", folder / "new", SITE)
    rows = lake.select(
        "reading_id", "latitude", "longitude", "windspeed", "source_file"
    ).collect()
    assert sorted(rows) == [
        (0, *SITE, 1, "a + b.parquet"),
        (1, *SITE, 1, "a + b.parquet"),
        (2, *SITE, 3, "c.parquet"),
    ]


def test_migration_with_missing_rows_is_not_committed(folder, add_file, monkeypatch):
    add_file("a.parquet", 1, 2)
    monkeypatch.setattr(migration, "by_date", lambda df, column: df.limit(1))
    with pytest.raises(RuntimeError, match="a.parquet"):
        migrate_lake(folder / "old", folder / "new")
    assert open_dated_lake(folder / "new").read().isEmpty()


def test_cli_inspects_and_migrates_six_field_lake(folder, add_file, capsys):
    add_file("a.parquet", 12.5)
    cli.main(["inspect", (folder / "old").path, "--six-fields"])
    assert "12.5" in capsys.readouterr().out
    cli.main(
        ["migrate", (folder / "old").path, (folder / "new").path, "--site", "1", "-2.5"]
    )
    assert values(open_dated_lake(folder / "new").read(), "longitude") == [
        Decimal("-2.5")
    ]

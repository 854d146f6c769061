from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import (
    add_file,
    at,
    bronze_row,
    get_data_file_mtimes,
    create_df,
    records,
    silver_row,
    values,
)
from tillstream import schemas
from tillstream.errors import (
    ConfigurationError,
    MissingInputError,
    SchemaMismatchError,
    UnsafeTargetError,
)
from tillstream.session import temporary_options
from tillstream.sources import files, versions, workspace, writers
from tillstream.sources.evolution import (
    append_with_schema_evolution,
    read_with_merged_schema,
)
from tillstream.sources.tables import read_date_range, read_table, require_table

DAYS = [date(2025, 9, day) for day in (4, 5, 6)]


@pytest.fixture
def stored(spark, tmp_path):
    """Create a table with one event in each of three date partitions and return its path."""
    path = str(tmp_path / "silver")
    rows = [silver_row(f"old{day}", at(days=day)) for day in range(3)]
    writers.create(create_df(spark, rows, schemas.SILVER), path, "event_date")
    return path


def ids(spark, path):
    return values(read_table(spark, path, schemas.SILVER), "event_id")


def test_create_fails_if_table_exists(spark, stored):
    with pytest.raises(UnsafeTargetError, match="exists already"):
        writers.create(spark.range(1), stored)


def test_read_date_range_does_not_read_other_partitions(spark, stored):
    for file in Path(stored, "event_date=2025-09-04").glob("*.parquet"):
        file.write_text("made-up damage")
    assert values(
        read_date_range(spark, stored, schemas.SILVER, DAYS[1], date(2025, 9, 30)),
        "event_id",
    ) == ["old1", "old2"]
    assert values(
        read_date_range(spark, stored, schemas.SILVER, DAYS[2]), "event_id"
    ) == ["old2"]


def test_read_date_range_does_not_list_other_partitions(spark, stored):
    # Spark's partition discovery fails if it lists a directory with conflicting partition columns.
    add_file(
        Path(stored, "event_date=2025-09-04", "stray=1"), [silver_row()], schemas.SILVER
    )
    assert values(
        read_date_range(spark, stored, schemas.SILVER, DAYS[1]),
        "event_id",
        "event_date",
    ) == [("old1", DAYS[1])]
    assert (
        records(read_date_range(spark, stored, schemas.SILVER, date(2025, 9, 30))) == []
    )


def test_append_excludes_uncommitted_files_from_killed_job(spark, stored):
    stale_task_dir = Path(
        stored, "_temporary/0/task_202509040000_0001_m_000000/event_date=2025-09-04"
    )
    add_file(stale_task_dir, [silver_row("leftover")], schemas.SILVER)
    writers.append(
        create_df(spark, [silver_row("new")], schemas.SILVER), stored, "event_date"
    )
    assert ids(spark, stored) == ["new", "old0", "old1", "old2"]


def test_overwrite_clears_target_partitions_without_new_rows_and_backs_up_old_files(
    spark, stored
):
    mtimes_before = get_data_file_mtimes(stored)
    backup_path = writers.overwrite_date_partitions(
        create_df(spark, [silver_row("new")], schemas.SILVER),
        stored,
        "event_date",
        DAYS[:2],
    )
    assert ids(spark, stored) == ["new", "old2"]
    assert (
        mtimes_before.items()
        <= (get_data_file_mtimes(stored) | get_data_file_mtimes(backup_path)).items()
    )


def test_overwrite_rejects_rows_outside_target_partitions(spark, stored):
    with pytest.raises(UnsafeTargetError, match="event_date=2025-09-04"):
        writers.overwrite_date_partitions(
            create_df(spark, [silver_row("new")], schemas.SILVER),
            stored,
            "event_date",
            DAYS[1:],
        )
    assert ids(spark, stored) == ["old0", "old1", "old2"]


def test_interrupted_swap_keeps_all_partitions_readable_and_is_recoverable(
    spark, stored, monkeypatch
):
    def fail_on_staged_move(spark, source, destination, original_move=files.move):
        if "staged" in source:
            raise OSError("made-up crash")
        original_move(spark, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_on_staged_move)
        writers.overwrite_date_partitions(
            create_df(spark, [silver_row("new")], schemas.SILVER),
            stored,
            "event_date",
            DAYS[:1],
        )
    assert ids(spark, stored) == ["new", "old1", "old2"]
    assert values(
        read_date_range(spark, stored, schemas.SILVER, DAYS[0]),
        "event_id",
        "event_date",
    ) == [("new", DAYS[0])]
    writers.recover_interrupted_swaps(spark, stored)
    assert any("2025-09-04" in name for name in get_data_file_mtimes(stored))
    assert ids(spark, stored) == ["new", "old1", "old2"]


def test_current_path_resolves_to_published_version(spark, tmp_path):
    assert versions.get_current_path(spark, str(tmp_path)) is None
    for name in ("first", "second-and-longer"):
        versions.publish(spark, str(tmp_path / name))
        assert versions.get_current_path(spark, str(tmp_path)) == str(tmp_path / name)


def test_require_table_validates_existence_and_schema(spark, tmp_path):
    path = str(tmp_path / "bronze")
    with pytest.raises(MissingInputError, match="Bronze is missing"):
        require_table(spark, path, schemas.BRONZE, "Bronze")
    Path(path).mkdir()
    require_table(spark, path, schemas.BRONZE, "Bronze")
    df = create_df(spark, [bronze_row()], schemas.BRONZE)
    writers.append(df.drop("sku").withColumn("qty", df.price), path)
    with pytest.raises(
        SchemaMismatchError, match="sku is absent; qty is stored as double, not int"
    ):
        require_table(spark, path, schemas.BRONZE, "Bronze")


def test_schema_evolution_adds_columns_without_rewriting_files(spark, tmp_path):
    path = str(tmp_path / "table")
    writers.create(spark.sql("SELECT 1 AS id"), path)
    append_with_schema_evolution(
        spark.sql("SELECT 2 AS id, named_struct('kind', 'till') AS device"), path
    )
    mtimes_before = get_data_file_mtimes(path)
    append_with_schema_evolution(
        spark.sql(
            "SELECT array('a') AS tags, named_struct('build', 7) AS device, 3 AS id"
        ),
        path,
    )
    assert mtimes_before.items() <= get_data_file_mtimes(path).items()
    assert records(read_with_merged_schema(spark, path).orderBy("id")) == [
        {"id": 1, "device": None, "tags": None},
        {"id": 2, "device": {"kind": "till", "build": None}, "tags": None},
        {"id": 3, "device": {"kind": None, "build": 7}, "tags": ["a"]},
    ]


@pytest.mark.parametrize(
    "columns", ["'1' AS id", "1L AS id", "1 AS ID", "named_struct('kind', 1) AS device"]
)
def test_schema_evolution_rejects_incompatible_changes_before_writing(
    spark, tmp_path, columns
):
    path = str(tmp_path / "table")
    append_with_schema_evolution(
        spark.sql("SELECT 1 AS id, named_struct('kind', 'till') AS device"), path
    )
    mtimes_before = get_data_file_mtimes(path)
    with pytest.raises(SchemaMismatchError):
        append_with_schema_evolution(spark.sql(f"SELECT {columns}"), path)
    assert get_data_file_mtimes(path) == mtimes_before


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.allocate_scratch_dir(spark, "trial").startswith(shared_dir)
    assert workspace.materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(mock_spark)


def test_temporary_options_restores_session_config(spark):
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with temporary_options(spark, options):
        assert [spark.conf.get(key) for key in options] == ["3", "5"]
    assert [spark.conf.get(key, None) for key in options] == ["8", None]

from snapdiff.cli import REFUSED, ROWS_FOUND, main
from snapdiff.queries.comparisons import DIFF_KEYS_SQL
from snapdiff.queries.maintenance import MERGE_COUNTS_SQL
from snapdiff.sources.dataset import KEY_SCHEMA
from tests.awkward_data import write_rows
from tests.support import assert_matches_sql, to_multiset, make_keys_df


def test_diff_compares_files_in_different_formats(spark, tmp_path):
    (tmp_path / "old.csv").write_text("id1,id2\n1,0\n")
    write_rows(tmp_path / "new.parquet", KEY_SCHEMA, [(1, None)] * 3)
    inputs = [
        str(tmp_path / "old.csv"),
        str(tmp_path / "new.parquet"),
        "--original-format",
        "csv",
    ]
    options = [
        "--schema",
        KEY_SCHEMA,
        "--keys",
        "id1",
        "id2",
        "--question",
        "surplus",
        "--nulls",
        "blank",
    ]

    assert (
        main(
            [
                "diff",
                *inputs,
                *options,
                "--expect-empty",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == ROWS_FOUND
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [(1, None, 2)]
    )


def test_diff_reads_catalog_tables(spark, tmp_path):
    make_keys_df(spark, [(1, None), (2, 2)]).createOrReplaceTempView("yesterday")
    write_rows(tmp_path / "new.parquet", KEY_SCHEMA, [(1, None)])
    inputs = ["yesterday", str(tmp_path / "new.parquet"), "--original-format", "table"]

    assert main(["diff", *inputs, "--keys", "id1", "id2", "--expect-empty"]) == 0


def test_reconcile_summarizes_each_named_pair(spark, tmp_path, workspace):
    old_path = str(tmp_path / "old.parquet")
    new_path = str(tmp_path / "new.parquet")
    write_rows(old_path, "row_no INT, code STRING", [(1, "a")])
    write_rows(new_path, "row_no INT, code STRING", [(1, "a"), (2, "a"), (3, None)])
    pair_args = [
        "--pair",
        "forward",
        old_path,
        new_path,
        "--pair",
        "back",
        new_path,
        old_path,
    ]

    assert (
        main(
            [
                "reconcile",
                *pair_args,
                "--keys",
                "code",
                "--identity",
                "row_no",
                "--workspace",
                workspace.path(""),
            ]
        )
        == 0
    )
    summary_df = (
        workspace.table("summary").read().select("pair", "surplus_rows", "lost_rows")
    )
    assert to_multiset(summary_df) == to_multiset([("forward", 2, 0), ("back", 0, 2)])


def test_scenario_defaults_to_new_keys_under_drift(spark, data_root, workspace):
    assert (
        main(
            [
                "scenario",
                "--data",
                str(data_root / "sf0.001"),
                "--workspace",
                str(workspace.folder),
            ]
        )
        == 0
    )
    assert_matches_sql(
        workspace.table("answer").read(), data_root / "sf0.001", DIFF_KEYS_SQL
    )


def test_scenario_and_evolved_commands_accept_arbitrary_tables(
    spark, tmp_path, workspace, capsys
):
    old_path = str(tmp_path / "old.parquet")
    new_path = str(tmp_path / "new.parquet")
    write_rows(old_path, "id INT, code STRING, size INT", [(1, "a", 1)])
    write_rows(
        new_path, "id INT, code STRING, volume BIGINT", [(5, "a", 1), (6, None, 2)]
    )
    workspace_args = ["--workspace", str(workspace.folder)]

    assert (
        main(
            [
                "scenario",
                "6",
                "--tables",
                old_path,
                new_path,
                "--keys",
                "code",
                *workspace_args,
            ]
        )
        == 0
    )
    assert to_multiset(workspace.table("answer").read()) == to_multiset([(None, 1)])
    assert (
        main(
            [
                "evolved",
                old_path,
                new_path,
                "--rename",
                "size",
                "volume",
                *workspace_args,
                "--expect-empty",
            ]
        )
        == ROWS_FOUND
    )
    assert to_multiset(
        spark.read.parquet(workspace.path("differing_records"))
    ) == to_multiset([("new", 6, None, 2, 0, 1)])

    capsys.readouterr()
    assert main(["leftovers", str(workspace.folder)]) == 0
    assert capsys.readouterr().out == ""


def test_invalid_argument_prints_error_and_returns_exit_code(spark, data_root, capsys):
    assert main(["scenario", "10", "--data", str(data_root / "sf0.001")]) == REFUSED
    assert "there is no scenario 10" in capsys.readouterr().err


def test_missing_table_is_reported_as_error_not_difference(spark, tmp_path):
    assert (
        main(
            [
                "diff",
                str(tmp_path / "a"),
                str(tmp_path / "b"),
                "--keys",
                "id1",
                "--expect-empty",
            ]
        )
        == REFUSED
    )


def test_listed_job_runs_in_specified_workspace(spark, data_root, workspace, capsys):
    assert main(["jobs"]) == 0
    assert "merge_counts" in capsys.readouterr().out

    path_args = [
        "--data",
        str(data_root / "sf0.001"),
        "--workspace",
        str(workspace.folder),
    ]
    assert main(["run", "merge_counts", *path_args]) == 0
    assert_matches_sql(
        workspace.table("counts").read(), data_root / "sf0.001", MERGE_COUNTS_SQL
    )

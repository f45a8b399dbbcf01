from blotter.__main__ import main


def test_cli_lists_and_runs_a_job(spark, sf001, tmp_path, capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "force_by_basis" in names and "clean" not in names
    out = str(tmp_path / "out")
    assert main(["force_suspicious", sf001, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["ForceType", "count"] and written.count() > 0

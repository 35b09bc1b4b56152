from lakeside.__main__ import main
from lakeside.session import build_session


def test_cli_writes_a_result(spark, data_root, tmp_path, capsys):
    main(["--list"])
    assert "household_ratio_filter" in capsys.readouterr().out
    out = str(tmp_path / "result")
    main(["household_ratio_filter", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_submitted_settings_hold(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.master
    session = build_session()
    assert (session.conf.get("spark.sql.shuffle.partitions"), session.sparkContext.master) == before

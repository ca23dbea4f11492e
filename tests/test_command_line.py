from adlens.__main__ import main
from adlens.schema import LOG_FIELDS
from tests.conftest import tables


def test_text_files_become_the_typed_log(spark, scratch, tmp_path):
    (tmp_path / "in").mkdir()
    line = ",".join(f"v{k}" if kind == "string" else "7" for k, (_, kind) in enumerate(LOG_FIELDS))
    (tmp_path / "in" / "a.txt").write_text(f"{line}\nshort,line\n")
    (tmp_path / "in" / "b.txt").write_text(line)
    main(["etl", f"{scratch}/in", f"{scratch}/log"])
    log = spark.read.parquet(f"{scratch}/log")
    assert log.count() == 2 and log.columns == [name for name, _ in LOG_FIELDS]


def test_the_last_dictionary_line_wins_by_file_then_line(spark, scratch, tmp_path):
    (tmp_path / "in").mkdir()
    entry = lambda name, app: f"0\t{name}\tx\tx\t{app}"
    (tmp_path / "in" / "1.txt").write_text("\n".join([entry("old", "a"), entry("first", "b"), entry("second", "b")]))
    (tmp_path / "in" / "2.txt").write_text(entry("new", "a"))
    main(["app-dict", f"{scratch}/in", f"{scratch}/dict"])
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/dict").collect()} == {("a", "new"), ("b", "second")}


def test_region_report_prints_its_lines(spark, capsys):
    main(["region-report", tables("sf0.001")])
    assert capsys.readouterr().out.startswith("(")
    main(["jobs"])
    assert "report_region_kpis" in capsys.readouterr().out.split()

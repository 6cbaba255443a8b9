"""The command-line runner publishes a job's result as one CSV file."""

from lessonscope.__main__ import main


def test_cli_publishes_a_report(spark, odd, tmp_path):
    out = tmp_path / "report.csv"
    main(["plans.departments:department_report_lookup", odd, "--out", str(out),
          "--master", spark.sparkContext.master])
    lines = out.read_text().splitlines()
    assert lines[0] == "department,number_lessons" and len(lines) > 1


def test_cli_prints_the_plan(spark, odd, capsys):
    main(["plans.milestones:nth_lesson", odd, "--explain", "--master", spark.sparkContext.master])
    assert "WindowGroupLimit" in capsys.readouterr().out


def test_cli_writes_a_table_as_part_files(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr("lessonscope.__main__.ONE_FILE_ROWS", 10)
    out = tmp_path / "lessons"
    main(["plans.tables:live_lessons", odd, "--out", str(out), "--master", spark.sparkContext.master])
    assert (out / "_SUCCESS").exists() and list(out.glob("part-*.csv"))

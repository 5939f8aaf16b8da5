"""Job entry points and file readers."""

import os
import tempfile

from pyspark.sql import functions as F

from clicktide.cli import main
from clicktide.plans import behavior, behavior_csv
from clicktide.sources import behavior_csv as csv
from clicktide.sources.text_files import read_numbered_lines, read_text_folder


def _write_files(folder, files):
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


# Raw behaviour lines made up for the test, with a header, an empty line and
# a carriage return.
RAW = {
    "dt=1/a.csv": ["user_id,item_id,category_id,behavior,timestamp", "u1,i1,c1,pv,86400", "", "u2,i1,c1,pv,86460\r"],
    "dt=2/b.csv": ["u1,i2,c1,pv,86699", "u3,i3,c2,pv,86700,app"],
}


def test_raw_csv_folder_keeps_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="raw-csv-")
    _write_files(folder, RAW)
    lines = read_numbered_lines(spark, folder)
    got = sorted(tuple(r) for r in lines.collect())
    exp = sorted((n, i + 1, line) for n, ls in RAW.items() for i, line in enumerate(ls))
    assert got == exp
    good = {(r.file_name, r.line_no) for r in csv.good_records(lines).collect()}
    assert good == {("dt=1/a.csv", 2), ("dt=2/b.csv", 1), ("dt=2/b.csv", 2)}
    reasons = {(r.file_name, r.line_no): r.reason for r in csv.rejects(lines).collect()}
    assert reasons == {
        ("dt=1/a.csv", 1): "bad_time", ("dt=1/a.csv", 3): "too_few_fields", ("dt=1/a.csv", 4): "bad_time",
    }


def test_text_folder_reader(spark):
    folder = tempfile.mkdtemp(prefix="notes-")
    files = {"n/1.txt": ["a b", "", "  ", "café café"], "2.txt": ["x\ty", "\r inside"]}
    _write_files(folder, files)
    got = sorted(tuple(r) for r in read_text_folder(spark, folder).collect())
    assert got == sorted((n, line) for n, ls in files.items() for line in ls)


def test_cli_report_job_writes_all_outputs(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "hot")
    assert main(["run", "hot-items-report", "--input", small_dir, "--out", out, "--set", "n=3"]) == 0
    ranking = spark.read.parquet(os.path.join(out, "ranking"))
    exp = behavior_csv.hot_items_report(spark, small_dir, n=3)
    assert ranking.exceptAll(exp).count() == 0 and exp.exceptAll(ranking).count() == 0
    lines = spark.read.text(os.path.join(out, "report"))
    windows = exp.select("window_end").distinct().count()
    assert lines.where(F.col("value").startswith("time: ")).count() == windows
    assert lines.where(F.col("value") == "=" * 25).count() == 2 * windows
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() == behavior_csv.behavior_csv_rejects(spark, small_dir).count()


def test_cli_table_job_with_parameter(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "freq")
    assert main(["run", "frequent-users", "--input", small_dir, "--out", out, "--set", "threshold=5"]) == 0
    got = spark.read.parquet(out)
    exp = behavior.frequent_users(spark, small_dir, threshold=5)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert got.agg(F.min("visit_count")).first()[0] > 5


def test_file_names_with_special_characters(spark):
    folder = tempfile.mkdtemp(prefix="names-")
    files = {"sub dir/a b+c%20é.txt": ["x"], "plain.txt": ["y"]}
    _write_files(folder, files)
    assert sorted(r.file_name for r in read_text_folder(spark, folder).collect()) == sorted(files)
    assert sorted(r.file_name for r in read_numbered_lines(spark, folder).collect()) == sorted(files)


def test_cli_continuous_job_once(spark, small_dir):
    from clicktide.plans import clicks

    base = tempfile.mkdtemp(prefix="cli-stream-")
    landing = os.path.join(base, "landing")
    clicks._clicks(spark, small_dir).coalesce(1).write.parquet(os.path.join(landing, "part-1"))
    out = os.path.join(base, "out")
    argv = ["stream", "top-urls", "--landing", landing, "--workdir", os.path.join(base, "work"), "--once", "--out", out]
    assert main(argv) == 0
    got = spark.read.parquet(out)
    exp = clicks.top_urls_report(spark, small_dir)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0

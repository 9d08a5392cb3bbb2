"""The command line runs the scheduled jobs."""

from pyspark.sql import functions as F

from entitykit.__main__ import main
from entitykit.plans.codes import code_request_messages
from entitykit.rules import alias_map
from entitykit.sources.tables import read_table


def test_cli_jobs(spark, odd, tmp_path):
    main(["thin-backups", "--root", odd, "--as-of", "2024-03-31 12:00:00", "--out", str(tmp_path / "removals")])
    removals = spark.read.parquet(str(tmp_path / "removals"))
    assert removals.count() > 0 and removals.where(F.col("age") <= 25).count() == 0
    main(["build-shops", "--root", odd, "--known-out", str(tmp_path / "known"), "--unknown-out", str(tmp_path / "unknown")])
    known = spark.read.text(str(tmp_path / "known")).count()
    unknown = spark.read.text(str(tmp_path / "unknown")).count()
    assert known > 0 and unknown > 0
    main(["validate-hour", "--root", odd, "--ds", "2024-01-01", "--hour", "00", "--out", str(tmp_path / "admission")])


def test_rule_files_and_stores_as_lines(spark, odd, tmp_path):
    rules = tmp_path / "aliases.txt"
    # made up for the test: one alias twice, no newline at the end
    rules.write_text("name\tP00000001\nfirm\tP00000122\nname\tP00000019")
    main(["import-rules", "--root", str(tmp_path / "rules"), "--aliases", str(rules)])
    assert alias_map(read_table(spark, str(tmp_path / "rules"), "field_aliases")) == {"name": "P00000019", "firm": "P00000122"}
    clean, out = str(tmp_path / "clean"), str(tmp_path / "mapped")
    main(["clean-store", "--root", odd, "--out", clean])
    main(["map-ids", "--root", odd, "--source", "crm", "--as-of", "2024-04-01", "--store", clean, "--out", out])
    assert spark.read.text(f"{out}/added").count() > 0


def test_stored_codes_are_requested_once(spark, odd, tmp_path):
    main(["stored-requests", "--root", odd, "--user", "u", "--out", str(tmp_path / "requests")])
    sent = [r.query for r in spark.read.json(str(tmp_path / "requests")).collect()]
    assert sorted(sent) == sorted(r.query for r in code_request_messages(spark, odd).collect())


def test_jobs_over_versions(spark, odd, tmp_path):
    out = {job: str(tmp_path / job) for job in ("repair-store", "log-changes", "build-firms", "refresh-seeds")}
    for job, path in out.items():
        main([job, "--root", odd, "--out", path, *(["--held-out", f"{path}-held"] if job == "repair-store" else [])])
    assert spark.read.text(out["repair-store"]).count() > 0 and spark.read.text(out["build-firms"]).count() > 0
    assert spark.read.parquet(out["log-changes"]).count() > 0
    assert read_table(spark, out["refresh-seeds"], "code_seeds").count() > 0

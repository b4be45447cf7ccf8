from ledgerlake.__main__ import available_jobs, main


def test_list_names_every_job_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs()) and all(": " in ln and ln.split(": ", 1)[1] for ln in lines)


def test_run_writes_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "count")
    main(["run", "tagged_vendor_count", sf001, "--out", out])
    assert spark.read.parquet(out).columns == ["vendor_count"]

from lodestone.streaming import certificates


def test_few_tasks_list_many_certificates(spark, tmp_path):
    """The certificates are made up for the test; each lands in a folder of its own."""
    for i in range(100):
        folder = tmp_path / "landing" / f"source_file=made-up-{i:03d}.csv"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_text(f"MADE-UP-{i} - Finalized\nCLIENT : Nobody\n")
    limit = spark.conf.get(certificates.LISTING_CONF)
    spark.sparkContext.setJobGroup("landing", "certificates that land")
    try:
        certificates.run_certificate_files(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("landing")]
    tasks = [tracker.getStageInfo(s).numTasks for j in jobs for s in j.stageIds]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(certificates.LISTING_CONF) == limit
    assert spark.read.parquet(str(tmp_path / "table" / "files")).count() == 100

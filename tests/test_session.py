from pricelens.session import checkpoint_dir, materialize, run_dir


def test_work_folders_live_under_the_checkpoint_dir(spark):
    root = checkpoint_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and a.startswith(root)
    df = materialize(spark.range(5), "numbers")
    assert sorted(r[0] for r in df.collect()) == [0, 1, 2, 3, 4]

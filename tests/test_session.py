from rentwise.session import checkpoint_root, run_folder


def test_run_folders_live_under_the_checkpoint_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(f"{root.rstrip('/')}/rentwise-runs/job-")

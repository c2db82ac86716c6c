from relaydesk.session import new_work_dir, work_root


def test_work_folders_live_under_the_checkpoint_dir(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = work_root(spark)
    assert configured and root == configured.rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/relaydesk/job/") and b.startswith(root + "/relaydesk/job/")

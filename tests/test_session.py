"""Work folders live under the session's shared checkpoint folder; stored sides have a known size."""

from presswork.session import checkpoint_base, stored, work_dir


def test_work_dirs_are_fresh_and_under_the_shared_folder(spark):
    base = checkpoint_base(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert base == (configured.rstrip("/") if configured else spark.sparkContext.getCheckpointDir().rstrip("/"))
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(base + "/x-") and b.startswith(base + "/x-")


def test_stored_tables_let_spark_choose_the_join(spark):
    sides = [spark.range(n).selectExpr("id", "sha2(string(id), 512) text") for n in (10, 200_000)]
    plans = [spark.range(10**8).join(stored(side, "side"), "id")._jdf.queryExecution().sparkPlan().toString() for side in sides]
    assert "BroadcastHashJoin" in plans[0] and "BroadcastHashJoin" not in plans[1]

"""Tests that listing a table with many partitions needs few Spark tasks and few JVM calls."""

from kinweave.distributed.scratch import SPLITS_PER_CORE
from kinweave.sources.files import FileSystem
from kinweave.sources.layouts import Layout


def test_mounted_directory_listing_avoids_per_file_jvm_calls(
    spark, tmp_path, monkeypatch
):
    directory = tmp_path / "a b%20[c]"
    expected_sizes = {
        f"part={partition}/{name}": partition
        for partition in range(200)
        for name in ("rows", ".rows.crc", "_done")
    }
    for name, size in expected_sizes.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(bytes(size))
    fs = FileSystem(spark, str(directory))
    client = spark.sparkContext._gateway._gateway_client
    commands, original_send = [], client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: commands.append(command)
        or original_send(command, **kwargs),
    )
    assert (
        fs.sizes_under(str(directory))
        == fs.sizes_under(f"file:{directory}/")
        == expected_sizes
    )
    assert fs.sizes_under(f"{directory}/part=7/rows") == {"": 7}
    assert sum(command.startswith("c\n") for command in commands) < 100


def test_table_read_avoids_per_partition_listing_tasks(spark, namespace, monkeypatch):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    monkeypatch.setattr(type(sc), "defaultParallelism", 1)
    namespace.replace(
        "pairs",
        spark.range(40).selectExpr("string(id) AS tenant"),
        layout=Layout("tenant"),
    )
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        table_df = namespace.read("pairs")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids] == [
        SPLITS_PER_CORE
    ] and table_df.count() == 40

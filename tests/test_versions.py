"""Tables replaced in one step, repeated loads, and files archived after their batch's commit."""

import os
import tempfile

import pytest
from payerlake.streaming import incremental


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def land(path):
    with open(path, "w") as file:
        file.write("line\n")


def held(df):
    return sorted(row["n"] for row in df.collect())


def test_files_are_archived_when_their_run_ends(spark):
    root = tempfile.mkdtemp(prefix="payerlake-archive-")
    landing, archive, checkpoint = f"{root}/landing", f"{root}/archive", f"{root}/checkpoint"
    schema = numbers(spark, 1).schema
    # Two files of one name in different folders, and one that lands later.
    for name in ("x/part.txt", "y/part.txt"):
        os.makedirs(os.path.dirname(f"{landing}/{name}"))
        land(f"{landing}/{name}")

    def take(paths, batch_id):
        incremental.write_batch(numbers(spark, len(paths)), f"{root}/out", batch_id)

    def left():
        return sum(len(files) for _, _, files in os.walk(landing))

    def run():
        incremental.process_new_files(spark, f"{landing}/*", take, checkpoint, archive_dir=archive)

    run()
    assert left() == 0 and held(incremental.read_batches(spark, root, schema)) == [2]
    land(f"{landing}/x/late.txt")
    run()
    assert left() == 0 and held(incremental.read_batches(spark, root, schema)) == [1, 2]
    moved = [name for _, _, files in os.walk(f"{archive}/files") for name in files if not name.startswith(".")]
    assert sorted(moved) == ["late.txt", "part.txt", "part.txt"]


def test_stop_before_the_commit(spark):
    root = tempfile.mkdtemp(prefix="payerlake-stop-")
    os.makedirs(f"{root}/landing")
    land(f"{root}/landing/a.txt")
    schema = numbers(spark, 1).schema
    stop = [True]

    def take(paths, batch_id):
        incremental.write_batch(numbers(spark, len(paths)), f"{root}/out", batch_id)
        if stop.pop() if stop else False:
            raise RuntimeError("stopped after the output was written")

    def run():
        incremental.process_new_files(spark, f"{root}/landing", take, f"{root}/checkpoint", archive_dir=f"{root}/archive")

    with pytest.raises(Exception, match="stopped after"):
        run()
    # The output is there, but its batch does not count, and the file waits for the replay.
    assert held(incremental.read_batches(spark, root, schema)) == [] and os.listdir(f"{root}/landing") == ["a.txt"]
    run()
    assert held(incremental.read_batches(spark, root, schema)) == [1] and os.listdir(f"{root}/landing") == []

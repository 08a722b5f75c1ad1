from payerlake.operators.components import clusters


def test_labels_are_never_gathered_on_the_driver(spark, monkeypatch):
    plans = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint

    def recorded(df, *args):
        done = checkpoint(df, *args)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(frame, "checkpoint", recorded)
    # a chain of records, each sharing a value with the next, and one record without any
    links = spark.createDataFrame([(n, f"v{n + step}") for n in range(1, 20) for step in (0, 1)], "id long, attr string")
    found = clusters(spark.range(1, 22), links, "id")
    assert {tuple(row) for row in found.collect()} == {(n, 1, 19) for n in range(1, 20)} | {(20, 20, 1), (21, 21, 1)}
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert "SortMergeJoin" in plans[-1]
    assert not [plan for plan in plans if "Broadcast" in plan]

"""Label dictionary, encoding, splits and correlation laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from roundlake.operators import encoding, splits, stats
from roundlake.plans import modeling


def test_dictionary_codes_follow_first_appearance_and_unseen_gets_n(spark):
    train = spark.createDataFrame(
        [("m1", 0, "b"), ("m1", 1, "a"), ("m2", 0, None), ("m2", 1, "b")], "id string, kill_index int, w string"
    )
    d = encoding.label_dictionary(train, ("w",))
    assert {r["value"]: r["code"] for r in d.collect()} == {"b": 0, "a": 1, None: 2}
    rows = spark.createDataFrame([("x", 0, "z"), ("x", 1, None), ("x", 2, "a")], "id string, kill_index int, w string")
    enc = encoding.label_encode(rows, d, ("w",))
    assert [r["w"] for r in enc.orderBy("kill_index").collect()] == [3, 2, 1]
    dec = encoding.label_decode(enc, d, ("w",))
    assert [r["w"] for r in dec.orderBy("kill_index").collect()] == [None, None, "a"]


def test_dictionary_without_null_entry_codes_null_as_unseen(spark):
    train = spark.createDataFrame([("m", 0, "a")], "id string, kill_index int, w string")
    d = encoding.label_dictionary(train, ("w",))
    rows = spark.createDataFrame([("x", 0, None)], "id string, kill_index int, w string")
    assert encoding.label_encode(rows, d, ("w",)).first()["w"] == 1


def test_dictionary_is_independent_of_partitioning(spark):
    rows = [(f"m{i % 7:02d}", i, f"v{(i * 37) % 53}") for i in range(400)]
    df = spark.createDataFrame(rows, "id string, kill_index int, w string")
    a = sorted(map(tuple, encoding.label_dictionary(df, ("w",)).collect()))
    b = sorted(map(tuple, encoding.label_dictionary(df.repartition(13), ("w",)).collect()))
    c = sorted(map(tuple, encoding.ordered_codes(
        encoding.first_appearances(df, ("w",), ("id", "kill_index")), "column_name", "first", partitions=5
    ).select("column_name", "value", "code").collect()))
    assert a == b == c
    firsts = {}
    for i, k, w in sorted(rows):
        firsts.setdefault(w, (i, k))
    expected = {w: n for n, (w, _) in enumerate(sorted(firsts.items(), key=lambda kv: kv[1]))}
    assert {v: code for _, v, code in a} == expected


def test_decode_undoes_encode_on_training_rows(spark, small_dir):
    prep = modeling.prepare(spark, small_dir)
    rest = prep.encoded.where(F.col("part") == "rest").drop("part")
    decoded = encoding.label_decode(rest, prep.dictionary, modeling.STRING_FEATURES)
    parts = modeling.with_holdout(modeling.feature_target(spark, small_dir))
    original = parts.where(F.col("part") == "rest").drop("part")
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


def test_hash_split_is_stable_and_near_share(spark):
    df = spark.createDataFrame([(f"m{i // 50}", i % 50) for i in range(20000)], "id string, kill_index int")
    a = splits.hash_split(df, ("id", "kill_index"))
    b = splits.hash_split(df.repartition(7).orderBy(F.rand(3)), ("id", "kill_index"))
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("split") == "test").count() / 20000
    assert abs(share - 0.25) < 0.02
    by_match = splits.hash_split(df, ("id",))
    assert by_match.groupBy("id").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0


def test_holdout_parts_are_disjoint(spark, small_dir):
    parts = modeling.holdout_match(spark, small_dir)
    assert parts.groupBy("id").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    assert parts.where(F.col("part") == "holdout").select("id").distinct().count() == 1


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.1)], "a double, c double, b double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(df, ("a", "c", "b")).collect()}
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert abs(got[("a", "a")] - 1.0) < 1e-12
    assert got[("a", "b")] == got[("b", "a")] and 0.99 < got[("a", "b")] <= 1.0
    one = stats.correlation_matrix(df.limit(1), ("a", "b")).collect()
    assert all(r["corr"] is None for r in one)


def test_correlation_matches_brute_force(spark, small_dir):
    import numpy as np

    rows = modeling.complete_rows(spark, small_dir)
    cols = list(modeling.CORRELATION_COLUMNS)
    data = np.array([[float(v) for v in r] for r in rows.select(*cols).collect()])
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in modeling.correlation_matrix(spark, small_dir).collect()}
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            x, y = data[:, i], data[:, j]
            if x.min() == x.max() or y.min() == y.max():
                assert got[(a, b)] is None
                continue
            xc, yc = x - x.mean(), y - y.mean()
            expected = float((xc * yc).sum() / np.sqrt((xc * xc).sum() * (yc * yc).sum()))
            assert abs(got[(a, b)] - expected) < 1e-9


def test_model_fingerprint_follows_content_not_order(spark):
    from roundlake.operators.models import content_fingerprint

    rows = [("a", 1, 0.5), ("b", 2, None), ("c", 3, 1.5)]
    df = spark.createDataFrame(rows, "id string, k int, v double")
    same = spark.createDataFrame(list(reversed(rows)), "id string, k int, v double").repartition(3)
    changed = spark.createDataFrame(rows[:2] + [("c", 3, 1.25)], "id string, k int, v double")
    assert content_fingerprint(df, "p") == content_fingerprint(same, "p")
    assert content_fingerprint(df, "p") != content_fingerprint(changed, "p")
    assert content_fingerprint(df, "p") != content_fingerprint(df, "q")

"""Join helpers: salting keeps every pair exactly once; broadcast only within its bound."""

from collections import Counter

from faregauge.operators.joins import bounded_broadcast, has_at_most, salted_many_to_one
from faregauge.plans.batch_jobs import serving_table_build


def test_salted_join_matches_plain_join(spark):
    # A made-up hot key: 'a' holds most of the rows on the many side.
    many = spark.createDataFrame([(i, "a" if i % 10 else f"k{i % 7}") for i in range(2000)] + [(5000, None)],
                                 "id long, k string")
    few = spark.createDataFrame([("a", 1), ("a", 2), ("k0", 3), ("k3", 4)], "k string, v int")
    salted = salted_many_to_one(many, few, ["k"], "id").collect()
    plain = many.join(few, ["k"], "left").collect()
    assert Counter(map(tuple, (r.asDict().values() for r in salted))) == \
        Counter(map(tuple, (r.asDict().values() for r in plain)))


def test_broadcast_only_within_bound(spark):
    small = spark.range(10)
    assert has_at_most(small, 10) and not has_at_most(small, 9)
    big = spark.range(100)
    joined = spark.range(5).join(bounded_broadcast(big, 50), "id")
    plan = joined._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in plan.lower()
    assert "broadcast" in spark.range(5).join(bounded_broadcast(small, 50), "id")._jdf.queryExecution() \
        .analyzed().toString().lower()

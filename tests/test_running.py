import datetime as dt
import random

from shopstar.operators.running import sums_before


def test_sums_before_match_a_direct_count(spark):
    draw = random.Random(1)
    start = dt.datetime(2023, 1, 1)
    # Few distinct times, so that many rows tie; one key holds most rows.
    times = [start + dt.timedelta(days=draw.randrange(4), hours=draw.choice([0, 12, 23]), microseconds=draw.choice([0, 1])) for _ in range(300)]
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), t, draw.choice([1, 2, None])) for i, t in enumerate(times)] + [(300, "a", None, 5)]
    table = spark.createDataFrame(rows, "id long, key string, at timestamp_ntz, n long")
    found = {r.id: r.n for r in sums_before(table, ["key"], "at", ["n"]).collect()}
    dated = [r for r in rows if r[2] and r[1]]
    assert found == {i: sum(m or 0 for _, k, t, m in dated if k == key and t < at) for i, key, at, _ in dated}

"""Items that share baskets."""

from salesmart.plans.baskets import partners


def test_partners_of_repeated_and_unkeyed_rows(spark):
    rows = [(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (3, 10), (None, 10), (None, 30)]
    found = partners(spark.createDataFrame(rows, "basket long, item long"), ["basket"], "item").collect()
    assert sorted((r.item, r.rank, r.other_id, r.together) for r in found) == [
        (10, 1, 20, 2), (10, 2, 30, 1), (20, 1, 10, 2), (20, 2, 30, 1), (30, 1, 10, 1), (30, 2, 20, 1)]
    lift = {(r.item, r.other_id): r.lift for r in found}
    assert lift[10, 20] == 2 * 4 / (4 * 2)

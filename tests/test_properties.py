"""Property tests: silver orders and the customer history on random small feeds equal a
plain-Python statement of the rules, whatever the row order and partitioning. The rows
are generated for the test."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmart.plans.feeds import CUSTOMERS, ORDERS
from salesmart.plans.gold import dim_customer
from salesmart.plans.silver import silver

T0 = dt.datetime(2026, 1, 1)
ids = st.one_of(st.none(), st.integers(1, 4))
times = st.one_of(st.none(), st.integers(0, 5).map(lambda h: T0 + dt.timedelta(hours=h)))
files = st.sampled_from(["orders/o_001.csv", "orders/o_002.csv"])
order_rows = st.lists(st.tuples(ids, st.one_of(st.none(), st.integers(-1, 3)),
                                st.sampled_from([None, 0.0, 0.004, 1.005, 2.5, -1.0]),
                                st.sampled_from([None, " shipped", "PENDING", "on hold"]),
                                times, files), max_size=25)


def _money(x):
    return None if x is None else Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _title(s):
    if s is None:
        return None
    return " ".join(w[:1].upper() + w[1:] for w in s.strip(" ").lower().split(" "))


def _desc_key(vals):
    # Greatest first, NULLs last: sort ascending on (is-null, negated order).
    out = []
    for v in vals:
        out.append((v is None, _Neg(v)))
    return tuple(out)


class _Neg:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        if self.v is None or other.v is None:
            return False
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def brute_silver_orders(rows):
    groups = {}
    for oid, qty, price, status, upd, path in rows:
        clean = (oid, 7, 8, 9, T0, qty, _money(price), _title(status), upd, path)
        groups.setdefault(oid, []).append(clean)
    out = set()
    for oid, rs in groups.items():
        best = sorted(rs, key=lambda r: _desc_key([r[8], r[9], r[1], r[2], r[3], r[4], r[5],
                                                   r[6], r[7]]))[0]
        if best[5] is not None and best[5] > 0 and best[6] is not None and best[6] > 0:
            out.add(best)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=order_rows, parts=st.integers(1, 4))
def test_silver_orders_match_rules(spark, rows, parts):
    data = [(oid, 7, 8, 9, T0, qty, price, status, upd, path)
            for oid, qty, price, status, upd, path in rows]
    schema = ORDERS.schema.add("SourcePath", "string")
    df = spark.createDataFrame(data, schema).repartition(parts)
    got = {tuple(r)[:10] for r in silver(df, ORDERS).collect()}
    assert got == brute_silver_orders(rows)


cust_rows = st.lists(st.tuples(ids, st.sampled_from(["a", "b"]), times,
                               st.sampled_from(["customers/c_001.csv", "customers/c_002.csv"])),
                     max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=cust_rows, hot=st.sampled_from([1, 10 ** 9]))
def test_history_intervals(spark, rows, hot):
    data = [(cid, "n", "e@x", city, "s", T0, upd, path) for cid, city, upd, path in rows]
    schema = CUSTOMERS.schema.add("SourcePath", "string")
    dim = dim_customer(spark.createDataFrame(data, schema), hot_rows=hot).collect()
    by_id = {}
    for r in dim:
        by_id.setdefault(r.CustomerID, []).append(r)
    assert set(by_id) == {r[0] for r in rows}
    for cid, versions in by_id.items():
        instants = sorted({r[2] for r in rows if r[0] == cid},
                          key=lambda t: (t is not None, t or T0))
        got = sorted(versions, key=lambda r: (r.EffectiveStart is not None,
                                              r.EffectiveStart or T0))
        assert [r.EffectiveStart for r in got] == instants
        assert [r.EffectiveEnd for r in got] == instants[1:] + [None]
        assert sum(r.IsCurrent for r in got) == 1

"""Account upserts give the same table as applying valid changes one by one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings, strategies as st

from churnlens.operators import lifecycle
from churnlens.schemas import ACCOUNTS

UTC = dt.timezone.utc
CREATED = dt.datetime(2025, 1, 1)
AS_OF = dt.datetime(2026, 12, 1)
CHANGES = ("change_id bigint, customer_id string, name string, mrr decimal(10,2), plan string, "
           "industry string, changed_at timestamp, source string")

change = st.tuples(
    st.sampled_from(["A", "B", "N"]),                       # N is not yet an account
    st.sampled_from([None, "x", "y "]),
    st.sampled_from([None, Decimal("1.00"), Decimal("5.50")]),
    st.sampled_from([None, "pro", "starter"]),
    st.sampled_from([None, "saas"]),
    st.integers(min_value=0, max_value=2),                  # minute: ties are common
)


def sequential(changes):
    table = {"A": ["a", Decimal("3.00"), "pro", "media", CREATED, None],
             "B": ["b", Decimal("4.00"), "pro", None, CREATED, None]}
    for cid, customer, name, mrr, plan, industry, at in sorted(changes, key=lambda c: (c[6], c[0])):
        if name is None or mrr is None or plan is None:
            continue
        if customer in ("A", "B"):
            table[customer][:4] = [name, mrr, plan, industry]
            table[customer][5] = AS_OF
        else:
            # A customer new to the table is inserted once per batch, with no update time.
            table[customer] = [name, mrr, plan, industry, AS_OF, None]
    return {k: tuple(v) for k, v in table.items()}


@settings(max_examples=10, deadline=None)
@given(st.lists(change, min_size=1, max_size=20))
def test_upsert_matches_one_by_one(spark, drawn):
    rows = [(n, c, name, mrr, plan, ind, dt.datetime(2026, 10, 1, 0, minute), "crm")
            for n, (c, name, mrr, plan, ind, minute) in enumerate(drawn, start=1)]
    rows += rows[:1]  # a repeated row changes nothing
    accounts = spark.createDataFrame([("A", "a", Decimal("3.00"), "pro", "media", CREATED, None),
                                      ("B", "b", Decimal("4.00"), "pro", None, CREATED, None)], ACCOUNTS)
    got = {r.id: (r.name, r.mrr, r.plan, r.industry, r.created_at, r.updated_at)
           for r in lifecycle.upsert_accounts(accounts, spark.createDataFrame(rows, CHANGES), AS_OF).collect()}
    want = sequential([(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in rows])
    assert got == want

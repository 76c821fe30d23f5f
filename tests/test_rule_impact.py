"""The impact of each reject rule against facts computed anew without that rule."""

from __future__ import annotations

from decimal import Decimal

import pytest

from landfall.operators.dedupe import fct_events
from landfall.operators.rule_impact import reject_rule_impact
from landfall.operators.validate import first_reason, reject_rules, typed_copies
from landfall.plans import derive

COLUMNS = (
    "source_file string, delivery_id long, line_no long, event_id string, user_id string, event_type string, "
    "timestamp string, sku_id string, price_usd string, recipient_id string, platform string, user_type string, "
    "updated_at string, malformed boolean"
)


@pytest.fixture(scope="module")
def conformed(spark):
    """Made-up copies: rescued alone, beside a valid older or newer copy, and with two faults."""

    def copy(event_id, user="u", kind="purchase", at="2025-01-02 10:00:00", price="5", updated="2025-01-02 11:00:00",
             malformed=False):
        return ("f", 1, 1, event_id, user, kind, at, "s", price, None, "ios", "free", updated, malformed)

    rows = [
        copy("added", user=None),
        copy("changed"),
        copy("changed", user=None, price="7", updated="2025-01-03 11:00:00"),
        copy("stays"),
        copy("stays", user=None, price="7", updated="2025-01-01 12:00:00"),
        copy("two faults", user=None, price="x"),
        copy(None, user=None),
        copy(None),
        copy("no type", kind=None),
        copy("no type, bad price", kind=None, price="x"),
        copy("no price", price=None),
        copy("early", at="1999-01-01 00:00:00", updated=None),
        copy("no update", updated=None),
        copy("no time", at="soon"),
        copy("torn", malformed=True),
        copy("negative", price="-2"),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def facts_without(copies, reason):
    """The facts, their revenue and the number of valid copies if `reason` had no rule."""
    rules = {r: matches for r, matches in reject_rules().items() if r != reason}
    valid = copies.withColumn("reason", first_reason(rules)).where("reason IS NULL")
    facts = {r.event_id: r for r in fct_events(valid).collect()}
    revenue = sum((r.price_usd or 0 for r in facts.values() if r.event_type == "purchase"), Decimal(0))
    return facts, revenue, valid.count()


def test_made_up_copies(conformed):
    found = {r.reason: tuple(r)[1:] for r in reject_rule_impact(conformed).collect()}
    assert found == {
        "malformed_row": (1, 1, 0, 5),
        "missing_user_id": (3, 1, 1, 7),
        "invalid_event_type": (1, 1, 0, 0),
        "invalid_event_ts": (1, 1, 0, 5),
        "invalid_updated_at": (1, 1, 0, 5),
        "event_ts_out_of_range": (0, 0, 0, 0),
        "invalid_price": (1, 1, 0, -2),
        "missing_purchase_price": (1, 1, 0, 0),
    }


def test_equals_facts_without_the_rule(spark, odd_dir):
    conformed = derive.conformed(spark, odd_dir).cache()
    copies = typed_copies(conformed).cache()
    now, revenue, valid = facts_without(copies, None)
    for row in reject_rule_impact(conformed).collect():
        then, new_revenue, new_valid = facts_without(copies, row.reason)
        assert now.keys() <= then.keys()
        changed = sum(now[i] != then[i] for i in now)
        expected = (new_valid - valid, len(then) - len(now), changed, new_revenue - revenue)
        assert tuple(row)[1:] == expected, row.reason


def test_no_copies(conformed):
    rows = reject_rule_impact(conformed.limit(0)).collect()
    assert len(rows) == 8 and all(tuple(r)[1:] == (0, 0, 0, 0) for r in rows)

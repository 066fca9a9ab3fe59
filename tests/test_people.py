"""People behind rider ids against a plain search through all linked rows."""

import datetime
import random

from ridemart.model import SILVER
from ridemart.plans.people import rider_accounts_per_person
from ridemart.plans.star import read_feeds, type_feeds

from .conftest import feeds_dir


def said(text):
    return (text or "").strip(" ").lower() or None


def people_of(rows):
    """The expected answer: ids are joined whenever they meet in a trait."""
    parent = {row[0]: row[0] for row in rows if row[0] is not None}

    def root(at):
        while parent[at] != at:
            at = parent[at]
        return at

    holders = {}
    for rider, first, last, address, birthday, *_ in rows:
        for trait in ((said(first), said(last), birthday), (said(first), said(last), said(address))):
            if rider is not None and None not in trait:
                a, b = root(rider), root(holders.setdefault(trait, rider))
                parent[max(a, b)] = min(a, b)
    roots = {rider: root(rider) for rider in parent}
    return {(rider, own, list(roots.values()).count(own)) for rider, own in roots.items()}


def check(spark, rows):
    found = rider_accounts_per_person(spark.createDataFrame(rows, SILVER["riders"])).collect()
    assert {tuple(row) for row in found} == people_of(rows)
    assert len(found) == len({row[0] for row in rows} - {None})


def rider(number, first="Ada", last="One", address=None, birthday=None):
    return number, first, last, address, birthday, None, None, None


def test_made_up_riders(spark):
    day = datetime.date(1990, 1, 1)
    check(spark, [
        rider(5, birthday=day), rider(3, " ADA", "one ", "1 Main St", day), rider(9, address=" 1 main ST"), rider(9, "Bo", "Two", "2 Oak Ave"),
        rider(4, "bo", "two", "2 oak ave"), rider(6, "Bo", "Two", "  "), rider(7, "Bo", "Two", ""), rider(8, None, "Two", "2 Oak Ave"),
        rider(None, "Bo", "Two", "2 Oak Ave"), rider(2, "Adá", "One", "1 Main St", day), rider(3, " ADA", "one ", "1 Main St", day)])
    check(spark, [rider(None)])


def test_a_long_chain_is_one_person(spark):
    """Neighbours share an address and a birthday in turn, under ids in random order."""
    ids = random.Random(1).sample(range(1000), 300)
    start = datetime.date(1950, 1, 1)
    check(spark, [rider(number, address=f"{at // 2} Elm Rd", birthday=start + datetime.timedelta((at + 1) // 2)) for at, number in enumerate(ids)])


def test_feed(spark):
    riders = type_feeds(read_feeds(spark, feeds_dir("odd"))).riders
    assert {tuple(row) for row in rider_accounts_per_person(riders).collect()} == people_of([tuple(row) for row in riders.collect()])

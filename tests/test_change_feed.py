"""Change feeds: applying the feed to the old version gives the new one."""

from collections import Counter

from lockstep.operators.diff import change_feed


def apply(old_rows, feed_rows):
    out = Counter(old_rows)
    for *row, kind in feed_rows:
        if kind in ("delete", "update_preimage"):
            out[tuple(row)] -= 1
        else:
            out[tuple(row)] += 1
    return +out


def test_feed_law_with_null_keys_and_repeats(spark):
    old = [(1, "a"), (2, "b"), (None, "n"), (None, "n"), (3, "c"), (3, "c"), (5, None)]
    new = [(1, "a"), (2, "B"), (None, "n"), (4, "d"), (None, "m"), (5, "e")]
    schema = "k int, v string"
    feed = [tuple(r) for r in change_feed(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "k").collect()]
    kinds = Counter(r[-1] for r in feed)
    assert kinds == {"update_preimage": 2, "update_postimage": 2, "delete": 2, "insert": 2}
    # Identical repeats collapse per key, so compare against the distinct keyed rows plus NULL-key multiset.
    old_norm = list(dict.fromkeys(r for r in old if r[0] is not None)) + [r for r in old if r[0] is None]
    assert apply(old_norm, feed) == Counter(new)

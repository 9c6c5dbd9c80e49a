"""The general merge against a Python model of ordered MERGE clauses."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lockstep.operators.dml import Clause, merge

keys = st.integers(min_value=0, max_value=6)
values = st.sampled_from([None, "x", "y", "z"])


def model(target, source):
    out = []
    for k, (v, n) in target.items():
        if k in source:
            if source[k] == "x":
                continue
            out.append((k, v, None if n is None else n + 1))
        elif n is not None and n > 0:
            out.append((k, "gone", n))
        else:
            out.append((k, v, n))
    for k, v in source.items():
        if k not in target and v != "y":
            out.append((k, v, None))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=st.dictionaries(keys, st.tuples(values, st.one_of(st.none(), st.integers(0, 3))), max_size=6),
       source=st.dictionaries(keys, values, max_size=6))
def test_merge_matches_the_model(spark, target, source):
    t = spark.createDataFrame([(k, v, n) for k, (v, n) in target.items()], "k int, v string, n int")
    s = spark.createDataFrame(list(source.items()), "k int, v string")
    out = merge(t, s, "k",
                matched=[Clause("delete", "source.v = 'x'"), Clause("update", None, {"n": "target.n + 1"})],
                not_matched=[Clause("insert", "source.v IS DISTINCT FROM 'y'", {"k": "source.k", "v": "source.v"})],
                not_matched_by_source=[Clause("update", "target.n > 0", {"v": "'gone'"})])
    assert sorted(map(tuple, out.collect()), key=repr) == model(target, source)

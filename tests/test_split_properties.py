"""Property tests of the repeatable split over arbitrary ids, seeds and ratios."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from credence.operators import split

ids = st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=40, unique=True)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=ids, seed=st.integers(min_value=0, max_value=10_000), ratio=st.floats(min_value=0.01, max_value=0.99))
def test_side_is_a_function_of_id_seed_and_ratio(spark, keys, seed, ratio):
    df = spark.createDataFrame([(k, i % 2) for i, k in enumerate(keys)], "Loan_ID string, label int")
    got = {r["Loan_ID"]: (r["u"], r["side"]) for r in split.random_split(df, seed=seed, ratio=ratio).collect()}
    for k in keys:
        u = int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert got[k][0] == u
        assert got[k][1] == ("train" if u < ratio else "test")
    again = {r["Loan_ID"]: r["side"] for r in split.random_split(df.repartition(3), seed=seed, ratio=ratio).collect()}
    assert again == {k: v[1] for k, v in got.items()}

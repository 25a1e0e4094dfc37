"""Property checks of the line-splitting rules against a plain Python model of them."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.plans import order_skus


def model_tokens(sku_list: str) -> list[str]:
    """Split at ':' and drop empty tokens at the end; inner empty tokens stay."""
    tokens = sku_list.split(":")
    while tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


def model_pairs(line: str):
    fields = line.split(" ")
    if len(fields) < 2:
        return None
    return [(fields[0], t) for t in model_tokens(fields[1])]


# Lines built from a small alphabet so separators, empties and repeats are common.
line_text = st.text(alphabet=["1", "2", "a", "b", ":", " "], max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=30))
def test_explode_matches_the_model(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    parsed = order_skus.explode_order_skus(df)
    expected_pairs, expected_bad = Counter(), Counter()
    for line in lines:
        pairs = model_pairs(line)
        if pairs is None:
            expected_bad[line] += 1
        else:
            expected_pairs.update(pairs)
    assert Counter(tuple(r) for r in parsed.rows.collect()) == expected_pairs
    assert Counter(r.value for r in parsed.quarantine.collect()) == expected_bad

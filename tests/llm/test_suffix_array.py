import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linewise.llm.suffix_array import suffix_array


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 4))
def test_order(symbols, times):
    symbols = symbols * times
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols, int)).tolist() == expected

"""Test the suffix automaton against a brute-force substring search."""

from hypothesis import given, settings
from hypothesis import strategies as st

from dimweave.llm.automaton import SuffixAutomaton


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=8), max_size=5),
    st.text("abcd", max_size=25),
)
def test_matching_statistics_and_endings_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), start=1):
        match_lengths = [
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in sequences)
        ]
        assert length == max(match_lengths, default=0)
        full_matches = {
            index for size, index in automaton.endings(state) if size <= length
        }
        assert full_matches == {
            i for i, sequence in enumerate(sequences) if text[:end].endswith(sequence)
        }

"""Tests for the suffix automaton against brute-force matching of every key at every position."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.suffix_automaton import NO_KEY, SuffixAutomaton


def keys_by_position(keys, text):
    automaton = SuffixAutomaton({key: key_id for key_id, key in enumerate(keys)})
    for key_id in automaton.longest_keys(text):
        matched_keys = []
        while key_id != NO_KEY:
            matched_keys.append(keys[key_id])
            key_id = automaton.shorter[key_id]
        yield matched_keys


@given(
    keys=st.lists(st.text("abc", min_size=1, max_size=7), unique=True, max_size=25),
    text=st.text("abcd", max_size=40),
)
@settings(deadline=None, database=None, max_examples=1_000)
def test_finds_all_keys_ending_at_each_position_longest_first(keys, text):
    text += "".join(keys)
    longest_first = sorted(keys, key=len, reverse=True)
    expected = [
        [key for key in longest_first if text.endswith(key, 0, end)]
        for end in range(1, len(text) + 1)
    ]
    assert list(keys_by_position(keys, text)) == expected


def test_key_suffix_does_not_match_full_key():
    assert list(keys_by_position(["abc", "c"], "bcabc")) == [
        [],
        ["c"],
        [],
        [],
        ["abc", "c"],
    ]

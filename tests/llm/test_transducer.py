"""The transducer against the sorted list of its terms."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm.transducer import Transducer

terms = st.lists(st.text("abcé漢", max_size=6).map(str.encode), max_size=40)


@settings(max_examples=200, deadline=None)
@given(terms, terms)
def test_ordinals_are_places_in_the_sorted_vocabulary(kept, others):
    kept = sorted(set(kept))
    asked = kept + others
    built = Transducer(kept)
    assert len(built) == len(kept)
    assert built.ordinals(asked).tolist() == [kept.index(t) if t in kept else -1 for t in asked]


def test_equal_endings_share_states():
    # All endings are shared, and 'hel' and 'jum' go on alike; a tree would have 31 states.
    built = Transducer(sorted(a + b for a in (b"help", b"jump", b"kick") for b in (b"ed", b"er", b"ing")))
    assert len(built.final) == 14 and len(built) == 9


def test_long_terms_and_no_terms():
    long = b"x" * 20_000
    assert Transducer([b"a", long]).ordinals([long, long[1:], b"a", b""]).tolist() == [1, -1, 0, -1]
    assert Transducer([]).ordinals([b"", b"a"]).tolist() == [-1, -1]

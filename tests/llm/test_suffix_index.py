import numpy as np

from tagpulse.llm.suffix_index import FullTextIndex, suffix_order


def suffix(symbols, at):
    end = at + list(symbols[at:]).index(0)
    return [(x, 0) for x in symbols[at:end]] + [(0, end)]


def test_order_and_search_equal_plain_comparison():
    rng = np.random.default_rng(3)
    for _ in range(60):
        symbols = np.append(rng.integers(0, rng.integers(2, 5), rng.integers(1, 80)), 0)
        assert list(suffix_order(symbols)) == sorted(range(len(symbols)), key=lambda i, s=symbols: suffix(s, i))
        index = FullTextIndex(symbols, 3)
        for size in (1, 2, 3):
            phrases = np.zeros((5, 4), np.int64)
            phrases[:, 4 - size:] = rng.integers(1, 4, (5, size))
            for phrase, low, high in zip(phrases, *index.search(phrases, np.full(5, size)), strict=True):
                places = [i for i in range(len(symbols) - size + 1) if (symbols[i:i + size] == phrase[4 - size:]).all()]
                assert sorted(index.locate(np.arange(low, max(low, high)))) == places


def test_long_repeats():
    symbols = np.append(np.tile([1, 2, 3], 700), [0, *np.tile([1, 2, 3], 700), 0])
    order = suffix_order(symbols)
    assert sorted(order) == list(range(len(symbols)))
    assert [order[0], order[1]] == [2100, 4201]

"""Spelling variants against comparing all pairs of words."""

import re
from collections import Counter

from pathcast.llm.spelling_variants import TRIE_LETTERS, spelling_variants
from tests.llm.texts import documents


def one_letter_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(texts):
    """Plain statement of the result: (form, root, n, n_near, form_n) of every word."""
    low = ["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") for text in texts]
    counts = Counter(w for text in low for w in re.findall("[a-zÀ-ÿ]+", text))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    forms = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, counts[w], len(near[w]), counts.get(forms[w]))
    return out


def found(spark, texts):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants(documents(spark, texts)).collect()}


def test_variants_equal_all_pairs(spark):
    base = ["lantern", "orchards", "riverbank", "aaaaaaaa", "Überfluß", "needlework"]
    words = []
    for i, word in enumerate(base):
        words += [word] * (25 if i % 2 else 240)
        words += [word[:3] + word[4:], word[1:], word[:-1] + "q", word[:4] + "x" + word[4:], "Z" + word, word + "s", word + "st"] * 2
    # A chain: each form is a variant of a more frequent one.
    words += ["gardenpath"] * 2 + ["gardenpaths"] * 20 + ["gardenpathse"] * 200
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "short words only", "once-only singletons", "1234567 ××"]
    assert found(spark, texts) == expected(texts)
    assert expected(texts)["gardenpath"][:2] == ("gardenpaths", "gardenpathse")


def test_long_words_are_compared_as_well(spark):
    size = TRIE_LETTERS
    long = "ab" * 400
    words = ["x" * n for n in range(size - 2, size + 3)] + [long, long[:-1], long[:100] + "c" + long[101:], "c" + long, long[2:], "x" * (size - 1) + "yz"]
    texts = [" ".join(words)] * 2
    assert found(spark, texts) == expected(texts)


def test_a_huge_word_and_an_empty_table(spark):
    huge = "lorem" * 40_000
    rows = found(spark, [f"{huge} {huge}x {huge} {huge}x"])
    assert rows == {huge: (None, huge, 2, 1, None), huge + "x": (None, huge + "x", 2, 1, None)}
    assert found(spark, []) == {}

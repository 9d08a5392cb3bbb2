"""Near words, forms and roots agree with comparing every two words."""

import random
import re
from collections import Counter

import pytest

from entitykit.llm import spelling_variants as S


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        fits = others and -others[0][0] >= 2 * n
        forms[word] = others[0][1] if fits else None
        rows[word] = n, len(others), -others[0][0] if fits else None
    found = set()
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, forms[word], root, n, n_near, form_n))
    return found


@pytest.mark.parametrize("alphabet", ["ab", "abé", "abcdefgh"])
def test_every_near_pair_once(alphabet):
    rng = random.Random(1)
    words = sorted({"".join(rng.choices(alphabet, k=rng.randint(5, 8))) for _ in range(300)})
    found = []
    for length in range(5, 9):
        for from_end in (False, True):
            parts = {}
            for w in words:
                if len(w) in (length, length + 1):
                    half = length // 2
                    parts.setdefault(w[half - length :] if from_end else w[:half], []).append(w)
            for part in parts.values():
                found += [tuple(sorted(p)) for p in S.near_pairs(part, length, from_end)]
    assert sorted(found) == [(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if near(a, b)]


def test_vocabulary_against_brute_force(spark):
    rng = random.Random(2)
    base = ["straße", "colour", "aaaaaa", "Élève×", "running", "x" * 3000 + "a" * 40]
    texts = [None, "", "12 - 7", "tiny ab", "Colour COLOUR colour;colour"]
    for _ in range(1500):
        word = rng.choice(base)
        for _ in range(rng.choice([0, 0, 0, 1, 2, 3])):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "e"]) + word[at + rng.randint(0, 1) :]
        texts.append(f"{word} 1{word.upper() if word.isascii() else word}, {rng.choice(base)}")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    words = Counter(
        run.translate({c: c + 32 for c in range(65, 91)})
        for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    found = {tuple(r) for r in S.spelling_variants(S.word_rows(docs)).collect()}
    assert found == brute_force(words)
    # some chains have more than one step
    assert any(form != root and form for _, form, root, *_ in found)
    assert S.spelling_variants(S.word_rows(docs.where("false"))).count() == 0

"""Groups words that differ by one letter, and names the common spelling of each.

Near words are found by composing three finite-state machines: the minimised acceptor of the
vocabulary, a transducer that makes exactly one edit, and the acceptor again.  What the
composition accepts are the pairs of near words, so no other pairs are looked at.

Of two near words either the first half agrees or the second one does.  The vocabulary is
therefore dealt by its halves, and each part starts its composition in the state that its half
leads to, forwards or from the end.  A part holds only words of one length and of one more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitykit.session import stage

LEAST_LETTERS = 5
LEAST_TIMES = 3
FORM_RATIO = 2  # a form occurs at least this many times as often as its variant
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RUN = "([A-Za-zÀ-ÿ]+)"


class Acceptor:
    """Minimised acceptors of sets of words, each set of one length.

    A state is a number; equal states, also of different sets, have the same number.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = []
        self.known: dict[tuple, int] = {}

    def add(self, words: list[str]) -> int:
        """The start state of the acceptor of ``words``, which are distinct."""
        path: list[dict[str, int]] = [{}]
        last = ""
        for word in [*sorted(words), ""]:
            same = 0
            while same < len(word) and same < len(last) and word[same] == last[same]:
                same += 1
            while len(path) > same + 1:
                state = self._state(path.pop())
                path[-1][last[len(path) - 1]] = state
            path.extend({} for _ in word[same:])
            last = word
        return self._state(path[0])

    def _state(self, arcs: dict[str, int]) -> int:
        state = self.known.setdefault(tuple(arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
        return state

    def shared(self, a: int, b: int) -> Iterator[str]:
        """The words that both states accept."""
        stack = [(a, b, "")]
        while stack:
            a, b, word = stack.pop()
            left, right = self.arcs[a], self.arcs[b]
            if not left and not right:
                yield word
            for letter in left if a == b else left.keys() & right.keys():
                stack.append((left[letter], right[letter], word + letter))

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ by one replaced letter."""
        stack = [(start, "")]
        while stack:
            state, head = stack.pop()
            arcs = self.arcs[state]
            for a, b in combinations(arcs, 2):
                for tail in self.shared(arcs[a], arcs[b]):
                    yield head + a + tail, head + b + tail
            stack.extend((after, head + letter) for letter, after in arcs.items())

    def inserted(self, short: int, long: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word that ``short`` accepts and one of ``long`` with a letter more.

        In a run of one letter the last place counts, so that each pair is found once.
        """
        stack = [(short, long, "")]
        while stack:
            a, b, head = stack.pop()
            left, right = self.arcs[a], self.arcs[b]
            for letter, after in right.items():
                for tail in self.shared(a, after):
                    if not tail.startswith(letter):
                        yield head + tail, head + letter + tail
                if letter in left:
                    stack.append((left[letter], after, head + letter))


def near_pairs(words: list[str], length: int, from_end: bool) -> Iterator[tuple[str, str]]:
    """Near pairs of words that agree in their first half, or ``from_end`` in their second alone.

    ``words`` have ``length`` letters or one more; of two near words one has ``length``.
    """
    half = length // 2
    fixed = length - half if from_end else half
    # read from the end, the second half comes first
    turned = [w[::-1] for w in words] if from_end else words
    head = turned[0][:fixed]
    machine = Acceptor()
    short = machine.add([w[fixed:] for w in turned if len(w) == length])
    long = machine.add([w[fixed:] for w in turned if len(w) > length])
    if not machine.arcs[short]:
        return
    pairs = list(machine.replaced(short))
    if machine.arcs[long]:
        pairs += machine.inserted(short, long)
    for a, b in pairs:
        a, b = head + a, head + b
        if from_end:
            a, b = a[::-1], b[::-1]
            if a[:half] == b[:half]:
                continue
        yield a, b


def word_rows(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of Latin letters of ``docs (doc_id, text)``, A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), 1)).alias("word"))
    # lower() would also change accented letters, but tells cheaply which words have capitals
    return runs.select("doc_id", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(
        F.translate("word", UPPER, UPPER.lower())).alias("word"))


def nearest_forms(counts: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` of each word of ``counts (word, n)`` that has near words.

    ``near`` is the most frequent near word, the first in code-point order among equals.
    """
    length = F.char_length("word")
    short = F.explode(F.array(length, length - 1)).alias("length")
    halves = counts.select("word", "n", short).where(F.col("length") >= LEAST_LETTERS).select(
        "word", "n", "length", F.explode(F.array(F.lit(False), F.lit(True))).alias("from_end")
    )
    half = F.floor(F.col("length") / 2).cast("int")
    dealt = halves.withColumn(
        "half", F.when(F.col("from_end"), F.right("word", F.col("length") - half)).otherwise(F.left("word", half))
    )
    keys = ["from_end", "length", "half"]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for part in parts:
                yield from zip(*(part.column(c).to_pylist() for c in (*keys, "word", "n")))

        found: list[tuple] = []
        for (from_end, length, _), own in groupby(rows(), key=lambda r: r[:3]):
            times = {r[3]: r[4] for r in own}
            if len(times) == 1:
                continue
            best: dict[str, list] = {}
            for pair in near_pairs(list(times), length, from_end):
                for word, other in (pair, pair[::-1]):
                    rank = (-times[other], other)
                    held = best.setdefault(word, [0, rank])
                    held[0] += 1
                    held[1] = min(held[1], rank)
            found.extend((word, count, other, -n) for word, (count, (n, other)) in best.items())
            if len(found) > 10_000:
                yield batch(found)
                found = []
        if found:
            yield batch(found)

    def batch(found: list[tuple]) -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found), types)], ["word", "n_near", "near", "near_n"]
        )

    pairs = dealt.select(*keys, "word", "n").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        run, "word string, n_near bigint, near string, near_n bigint"
    )
    best = pairs.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")).alias("best")
    )
    return best.select("word", "n_near", "best.near", "best.near_n")


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms (word, form)`` ends.

    Every round doubles the steps taken.  A form is at least twice as frequent as its word, so
    chains are short and have no cycles.
    """
    reached = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not reached.join(further, "root", "left_semi").take(1):
            return reached
        reached = stage(
            reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots"
        )


def spelling_variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the vocabulary of ``words (word)``.

    The vocabulary is every word of ``LEAST_LETTERS`` letters that occurs ``LEAST_TIMES``
    times; ``n`` says how often.  ``form`` is its most frequent near word, if that is at least
    twice as frequent, and ``root`` the end of the chain of forms.  Nulls and short words are ignored.
    """
    counts = stage(
        words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= LEAST_TIMES),
        "spelling-words",
    )
    found = counts.join(nearest_forms(counts), "word", "left")
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    placed = stage(found.select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"),
    ), "spelling-forms")
    ends = roots(placed.where("form is not null"))
    return placed.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

"""Long passages that documents share, found through compact windows of min-hashes."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from carestar.llm.common import cut_lineage, lower_words
from carestar.llm.components import connected_components
from carestar.llm.decontaminate import merge_spans
from carestar.operators.tables import TransientFolder
from carestar.session import checkpoint_dir

SHINGLE_WORDS = 5
#: Shortest passage, in words.
PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: Shingles in the shortest passage.
WIDTH = PASSAGE_WORDS - SHINGLE_WORDS + 1
#: Up to this many windows with the same minimum are all compared. More are split by the shingles beside it, and of
#: what is still more, those are compared that the first one doesn't link.
BUCKET = 5
#: Columns with the text beside a window's minimum.
SIDES = ["left", "right"]
BUCKETED = ["key", "doc", "before", "after", "n", "first", "last"]
#: Share of equal shingles among those of both texts, halved, at the least similarity.
SHARE = 2 * SIMILARITY / (1 + SIMILARITY)
#: Equal shingles in the shortest passage at the least similarity.
LEAST_EQUAL = ceil(SHARE * WIDTH)
#: Every passage holds so many equal shingles in a row: a changed word costs five of them, so of the shortest
#: passage's equal shingles at least half stand on one side of it, and longer passages have longer runs.
RUN = ceil(LEAST_EQUAL / 2)
#: Windows are made of longer shingles, which fewer unrelated texts share, and this many of them lie in such a run.
WINDOW_WORDS = 10
WINDOW = RUN + SHINGLE_WORDS - WINDOW_WORDS
#: The run goes on for at least this many of them to one side of its minimum.
REACH = WINDOW // 2
#: So many shingles to either side of a common minimum hold the equal ones of the passage around it: two runs of equal
#: shingles that are no passage by themselves have at most ``LEAST_EQUAL - 4 * SHINGLE_WORDS`` other ones between them.
NEAR = 2 * (LEAST_EQUAL - 2 * SHINGLE_WORDS)
#: Up to this many documents outside a bucket's most frequent group are compared with all others of it right away.
OTHERS = 16
#: Texts whose windows are made together, and equal places of two texts looked at together.
TEXTS, PART = 1000, 1 << 17
MIXERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def compact_windows(order: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """(first, lowest, end) of every span of at least ``width`` values that the value at ``lowest`` governs.

    These are the nodes of the Cartesian tree over ``order`` down to that width: every
    stretch of at least ``width`` values lies in exactly one span that starts nowhere lower, and its minimum is the
    span's. Equal minima split a span together, and each of them is reported.
    """
    if len(order) < width:
        return []
    # only the minima of stretches of that width govern one, and only they end each other's spans
    lowest = np.pad(sliding_window_view(order, width).min(axis=1), width - 1)
    at = np.flatnonzero(sliding_window_view(lowest, width).max(axis=1) == order).tolist()
    values, first, end, above = order[at].tolist(), [0] * len(at), [len(order)] * len(at), []
    for k, value in enumerate(values):
        while above and values[above[-1]] > value:
            end[above.pop()] = at[k]
        if above:
            first[k] = first[above[-1]] if values[above[-1]] == value else at[above[-1]] + 1
        above.append(k)
    return list(zip(first, at, end))


def passage_windows(docs: DataFrame) -> DataFrame:
    """Compact windows of every document (``doc``, ``text``): ``value``, ``doc``, and the text and room on either side.

    Equal runs of ``WINDOW`` longer shingles have the same minimum, so documents that share a passage share one. ``left`` and
    ``right`` stand for the ``REACH`` shingles before and after the minimum, zero where these leave the window; such a run
    shares all of one side. Minima of a document that agree in all of them share a row, with the most shingles that
    any has ``before`` and ``after`` it.
    """
    return _windows(_marked(docs))


def _marked(docs: DataFrame) -> DataFrame:
    marks = pandas_udf(lambda texts: texts.map(word_marks), "binary")
    return docs.select("doc", marks(F.coalesce("text", F.lit(""))).alias("marks"))


def _windows(marked: DataFrame) -> DataFrame:
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), TEXTS):
                found = [_text_windows(*row) for row in zip(*(batch[c][part : part + TEXTS] for c in ("doc", "marks")))]
                rows = pd.DataFrame(np.concatenate(found), columns=["value", "doc", *SIDES, "before", "after"])
                yield rows.groupby(["value", "doc", *SIDES], as_index=False, sort=False).max()

    return marked.mapInPandas(windows, f"value long, doc long, {', '.join(f'{s} int' for s in SIDES)}, before int, after int")


def _text_windows(doc: int, marks: bytes) -> np.ndarray:
    words = np.frombuffer(marks, "<u2")
    if len(words) < PASSAGE_WORDS:
        return np.zeros((0, 6), np.int64)
    order = _mixed(_word_shingles(words, WINDOW_WORDS), MIXERS[1])
    first, at, end = np.array(compact_windows(order, WINDOW)).T
    beside = np.arange(1, REACH + 1)
    left = np.where(at - first >= REACH, _side_marks(order, at[:, None] - beside), 0)
    right = np.where(end - 1 - at >= REACH, _side_marks(order, at[:, None] + beside), 0)
    return np.stack([order[at].view(np.int64), np.full(len(at), doc), left, right, at, len(words) - SHINGLE_WORDS - at], axis=1)


def _mixed(shingles: np.ndarray, mixer: np.uint64) -> np.ndarray:
    order = shingles * mixer
    return order ^ (order >> np.uint64(32))


def _side_marks(order: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One number, never zero, for the shingles at each row of ``places``."""
    mark = np.zeros(len(places), np.uint64)
    for place in np.clip(places, 0, len(order) - 1).T:
        mark = _mixed(mark + order[place], MIXERS[2])
    return (mark >> np.uint64(33) | np.uint64(1)).astype(np.int64)


def word_marks(text: str | None) -> bytes:
    """Two bytes for each word: enough to compare texts by five words at a time, and a third of their size."""
    words = lower_words(text)
    return np.fromiter(map(crc32, words), np.uint32, len(words)).astype("<u2").tobytes()


def shared_spans(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(first word in a, its end, first word in b, its end) of the near-equal passages of two texts.

    Texts come as the marks of their words. Runs of equal shingles are joined in order, whatever words were replaced,
    inserted or deleted between them. A passage counts when its shingles reach the least similarity:
    of n and k shingles, m equal ones give m / (n + k - m).
    """
    if min(len(a), len(b)) < PASSAGE_WORDS:
        return []
    if np.array_equal(a, b):
        return [(0, len(a), 0, len(b))]
    x, y = _word_shingles(a), _word_shingles(b)
    dense_a = _dense_places(x, y)
    dense_b = _dense_places(y, x[dense_a]) if dense_a.any() else dense_a
    if not dense_b.any():
        return []
    (from_a, to_a), (from_b, to_b) = (np.flatnonzero(of)[[0, -1]] for of in (dense_a, dense_b))
    runs = _equal_runs(x[from_a : to_a + 1], y[from_b : to_b + 1]) + [from_a, from_b, 0]
    runs = _open_runs(runs[dense_a[runs[:, 0]] & dense_b[runs[:, 1]]], len(x), len(y))
    if len(runs) and runs[:, 2].min() >= LEAST_EQUAL:
        return _whole_passages(runs)
    found: list[tuple[int, int, int, int]] = []
    in_a, in_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    before, skipped, equal = _links(runs)
    seen = np.zeros(len(runs), bool)
    for k in np.argsort(-equal, kind="stable").tolist():
        at, to, n = runs[k].tolist()
        if equal[k] < LEAST_EQUAL:
            break
        if seen[k] or in_a[at : at + n].all() and in_b[to : to + n].all():
            continue
        chain = []
        while k >= 0:
            seen[k] = True
            at, to, n = runs[k].tolist()
            chain.append((at + skipped[k], to + skipped[k], n - skipped[k]))
            k = before[k]
        for spans in _passages(chain[::-1]):
            in_a[spans[0] : spans[1]] = in_b[spans[2] : spans[3]] = True
            found.append(spans)
    return found


def _word_shingles(marks: np.ndarray, words: int = SHINGLE_WORDS) -> np.ndarray:
    size = len(marks) - words + 1
    wide = marks.astype(np.uint64)
    found = wide[:size]
    for k in range(1, words):
        found = found * MIXERS[0] + wide[k : k + size]
    return found


def _whole_passages(runs: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Spans of runs that are all long enough to be passages; those a changed word apart are joined."""
    found: list[tuple[int, int, int, int]] = []
    for i, j, n in runs.tolist():
        end = n + SHINGLE_WORDS - 1
        if found and all(0 <= at - to <= SHINGLE_WORDS for at, to in ((i, found[-1][1]), (j, found[-1][3]))):
            i, j, end_i, end_j = found[-1][0], found[-1][2], i + end, j + end
            found[-1] = (i, end_i, j, end_j)
        else:
            found.append((i, i + end, j, j + end))
    return found


def _dense_places(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which places of ``x`` lie in a stretch that may be a passage shared with ``y``.

    At the least similarity that share of a stretch's values also stand in ``y``, and enough of them.
    Most pairs share a phrase only and end here; long texts go on with what is around their passages.
    """
    dense = np.zeros(len(x), bool)
    if min(len(x), len(y)) < LEAST_EQUAL:
        return dense
    ranked = np.sort(y)
    shared = ranked[np.minimum(np.searchsorted(ranked, x), len(y) - 1)] == x
    if np.count_nonzero(shared) < LEAST_EQUAL:
        return dense
    upto = _sums(shared - SIMILARITY)
    # a place lies in such a stretch when the sums rise from somewhere before it to somewhere after it
    highest = np.maximum.accumulate(upto[:0:-1])[::-1]
    edges = np.diff(highest >= np.minimum.accumulate(upto[:-1]) - 1e-9, prepend=False, append=False)
    count = _sums(shared)
    for first, end in np.flatnonzero(edges).reshape(-1, 2).tolist():
        dense[first:end] = count[end] - count[first] >= LEAST_EQUAL
    return dense


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each place, and of all."""
    upto = np.zeros(len(values) + 1, np.result_type(values, np.int64))
    np.cumsum(values, out=upto[1:])
    return upto


def _open_runs(runs: np.ndarray, size_x: int, size_y: int) -> np.ndarray:
    """``runs`` without those that lie inside longer ones, long enough for a passage, in both texts.

    These are the repeats of a phrase; they would add no word to the passages found.
    """
    if len(runs) < 2 or runs[:, 2].max() < LEAST_EQUAL:
        return runs
    longest = np.zeros(size_x, int), np.zeros(size_y, int)
    rows = runs[np.argsort(runs[:, 2], kind="stable")].tolist()
    for i, j, n in rows:
        if n >= LEAST_EQUAL:
            longest[0][i : i + n] = longest[1][j : j + n] = n
    inside = np.ones(len(runs), bool)
    for size, at in zip(longest, runs.T):
        by = np.argsort(at)
        ends = np.stack([at[by], at[by] + runs[by, 2]], axis=1).ravel()
        inside[by] &= np.minimum.reduceat(np.append(size, 0), ends)[::2] > runs[by, 2]
    return runs[~inside]


def _equal_runs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """(place in x, place in y, length) of all longest runs of equal values; none if too few are equal for a passage."""
    order = np.argsort(y)
    ranked = y[order]
    low = np.searchsorted(ranked, x)
    common = np.flatnonzero(ranked[np.minimum(low, len(y) - 1)] == x)
    if len(common) < LEAST_EQUAL:
        return np.zeros((0, 3), int)
    low = low[common]
    times = np.searchsorted(ranked, x[common], "right") - low
    upto = np.cumsum(times)
    starts, ends = [], []
    # Texts of one repeated phrase have very many equal places, so they are taken a part at a time.
    cuts = np.searchsorted(upto, np.arange(PART, upto[-1] + PART, PART), "right")
    for first, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(common)]):
        if first == end:
            continue
        n = times[first:end]
        i = np.repeat(common[first:end], n)
        j = order[np.arange(len(i)) + np.repeat(low[first:end] - np.cumsum(n) + n, n)]
        begins = (i == 0) | (j == 0) | (x[i - 1] != y[j - 1])
        stops = (i == len(x) - 1) | (j == len(y) - 1)
        stops |= x[np.minimum(i + 1, len(x) - 1)] != y[np.minimum(j + 1, len(y) - 1)]
        starts.append((i[begins], j[begins]))
        ends.append((i[stops], j[stops]))
    (i, j), (i_end, j_end) = (np.concatenate(part, axis=1) for part in (starts, ends))
    by, by_end = np.lexsort((i, i - j)), np.lexsort((i_end, i_end - j_end))
    runs = np.stack([i[by], j[by], i_end[by_end] - i[by] + 1], axis=1)
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def _links(runs: np.ndarray) -> tuple[list[int], list[int], np.ndarray]:
    """For every run: the one it best follows in both texts (or -1), the values both hold, and equal values up to its end."""
    i, j, size = runs.T
    score, equal = size * (1 - SHARE), size.copy()
    before, skipped = [-1] * len(runs), [0] * len(runs)
    near = 0
    for k, (at, to, n) in enumerate(runs.tolist()):
        # a run is too far behind once the gap costs more than it and the shortest passage gain
        while near < k and (at - i[near] - size[near]) * SHARE / 2 > score[near] + LEAST_EQUAL * (1 - SHARE):
            near += 1
        if near == k:
            continue
        gap_a, gap_b = at - i[near:k] - size[near:k], to - j[near:k] - size[near:k]
        over = np.maximum(0, -np.minimum(gap_a, gap_b))
        gains = score[near:k] - over * (1 - SHARE) - (gap_a + gap_b + 2 * over) * SHARE / 2
        gains[(over >= n) | (j[near:k] > to)] = -np.inf
        best = int(gains.argmax())
        if gains[best] > -np.inf:
            skipped[k] = int(over[best])
            best += near
            before[k] = best
            score[k] += max(0.0, gains[best - near])
            equal[k] += equal[best] - skipped[k]
    return before, skipped, equal


def _passages(chain: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The passages along a chain of equal runs."""
    at, to = start = chain[0][:2]
    steps: list[tuple[int, int, int]] = []  # shingles taken from a, from b, and how often
    for i, j, n in chain:
        both = min(i - at, j - to)
        steps += [(1, 1, both), (1, 0, i - at - both), (0, 1, j - to - both), (1, 1, n)]
        at, to = i + n, j + n
    from_a, from_b, times = np.array(steps).T
    equal = np.repeat(np.arange(len(steps)) % 4 == 3, times)
    # m / (n + k - m) >= s is m >= s / (1 + s) * (n + k): equal shingles gain what allows that many others.
    upto = _sums(equal - np.repeat((from_a + from_b) * SHARE / 2, times))
    in_a, in_b = (first + _sums(np.repeat(of, times)) for first, of in zip(start, (from_a, from_b)))
    found, left = [], [(0, len(equal))]
    while left:
        first, stop = left.pop()
        begin, end = _longest_gain(upto, first, stop)
        inside = begin + np.flatnonzero(equal[begin:end])
        if not len(inside):
            continue
        a, b = ((int(of[inside[0]]), int(of[inside[-1]]) + 1) for of in (in_a, in_b))
        # A shorter stretch becomes a passage together with the different words around it.
        if len(inside) >= SHARE / 2 * sum(max(end_ - at_, WIDTH) for at_, end_ in (a, b)) - 1e-9:
            found.append((a[0], a[1] + SHINGLE_WORDS - 1, b[0], b[1] + SHINGLE_WORDS - 1))
        left += [part for part in ((first, begin), (end, stop)) if part[1] - part[0] >= LEAST_EQUAL]
    return found


def _longest_gain(upto: np.ndarray, first: int, end: int) -> tuple[int, int]:
    """The longest stretch within [first, end) whose gains, summed in ``upto``, do not fall below zero."""
    sums = upto[first : end + 1]
    begins = np.searchsorted(-np.minimum.accumulate(sums), -(sums + 1e-9))
    lengths = np.arange(len(sums)) - begins
    best = int(lengths.argmax())
    return first + int(begins[best]), first + best


def _verified(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Spans (first word, end) of the shared passages in either text; empty where none holds."""
    rows = []
    for x, y in zip(a, b):
        found = shared_spans(np.frombuffer(x, "<u2"), np.frombuffer(y, "<u2"))
        rows.append(([v for s in found for v in s[:2]], [v for s in found for v in s[2:]]))
    return pd.DataFrame(rows, columns=["a", "b"])


def window_buckets(windows: DataFrame) -> DataFrame:
    """Windows that may hold the same passage: ``key``, ``doc``, ``before``, ``after``, and each key's ``n``, ``first`` and ``last``.

    Windows of two documents or more with the same minimum share a key. Where they are many, the minimum may be a common phrase
    inside different passages. They are then split by the shingles beside it. No link is lost, as some run of every
    passage shares all of those on one side.
    """
    met = _with_sizes(windows.withColumnRenamed("value", "key"))
    marks = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("mark")) for side in SIDES])
    finer = met.where(F.col("n") > BUCKET).select("key", "doc", "before", "after", F.explode(marks).alias("of")).where(
        "of.mark <> 0").select(F.xxhash64("key", "of.side", "of.mark").alias("key"), "doc", "before", "after")
    return met.where(F.col("n") <= BUCKET).select(*BUCKETED).unionAll(_with_sizes(finer).select(*BUCKETED))


def _with_sizes(keyed: DataFrame) -> DataFrame:
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("doc").alias("first"), F.max("doc").alias("last"))
    return cut_lineage(keyed.join(cut_lineage(sizes.where("first <> last")), "key"))


def candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs of documents ``a`` < ``b`` in one bucket: all of them, in large buckets those with its first document.

    Both texts must have room for a passage's equal shingles around their common minimum.
    """
    large = F.col("n") > BUCKET
    return _paired(buckets, buckets.where(~large | (F.col("doc") == F.col("first"))))


def pairs_across(buckets: DataFrame, groups: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Pairs ``a`` < ``b`` of large buckets whose documents lie in different ``groups`` (``node``, ``component``) so far.

    Documents outside a bucket's most frequent group are compared with all others of the bucket. Where they are many and
    ``texts`` (``doc``, ``marks``) are given, only with those that have enough in common with them around the bucket's minimum.
    """
    large = buckets.where(F.col("n") > BUCKET).groupBy("key", "doc").agg(
        F.max("before").alias("before"), F.max("after").alias("after")).join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    large = cut_lineage(large.withColumn("component", F.coalesce("component", "doc")))
    usual = large.groupBy("key", "component").agg(F.count("*").alias("of")).groupBy("key").agg(
        F.max_by("component", F.struct("of", "component")).alias("usual"), (F.sum("of") - F.max("of")).alias("others"))
    usual = cut_lineage(usual.where("others > 0"))
    parted = large.join(usual, "key")
    if texts is not None:
        many = F.col("others") > OTHERS
        near = _with_possible_passages(_with_surroundings(parted.where(many), texts))
        few = parted.where(~many).unionByName(near.where(~many).select(*parted.columns))
        parted = cut_lineage(few.unionByName(_split_by_surroundings(near.where(many)).select(*parted.columns)))
    return _paired(parted, parted.where("component <> usual"), F.col("component") != F.col("p_component"))


def _with_surroundings(bucketed: DataFrame, texts: DataFrame) -> DataFrame:
    """``bucketed`` rows with the marks of the ``words`` around their bucket's minimum, and the ``shingles`` these make."""
    near = pandas_udf(_surroundings, "words array<binary>, shingles array<array<int>>")
    places = bucketed.groupBy("doc").agg(F.collect_list(F.struct(*bucketed.columns)).alias("at")).join(texts.select("doc", "marks"), "doc")
    found = places.select("at", near("marks", "at.before", "at.after").alias("near")).select("at", "near.*")
    return cut_lineage(found.select(F.explode(F.arrays_zip("at", "words", "shingles")).alias("of")).select("of.at.*", "of.words", "of.shingles"))


def _with_possible_passages(near: DataFrame) -> DataFrame:
    """``near`` without texts outside their bucket's most frequent group that can share no passage there with another group.

    In a large group of near copies, these are texts with changes all over. They have most shingles in common with every
    member, but their own changes stand too close together for a passage. Buckets without other texts outside that group are dropped.
    """
    outside = near.where("component <> usual")
    held = _held_by_several(near.select("key", "component", F.explode("shingles").alias("shingle")))
    shared = outside.select("key", "doc", F.posexplode("shingles").alias("place", "shingle")).join(held, ["key", "shingle"]).groupBy(
        "key", "doc").agg(F.collect_list("place").alias("places")).where(F.size("places") >= LEAST_EQUAL)
    possible = pandas_udf(lambda words, places: pd.Series(list(map(may_hold_passage, words, places)), dtype=bool), "boolean")
    kept = cut_lineage(outside.join(shared, ["key", "doc"]).where(possible("words", "places")).select(*near.columns))
    others = kept.groupBy("key").agg(F.count("*").alias("others"))
    return cut_lineage(kept.unionByName(near.where("component = usual")).drop("others").join(others, "key"))


def _held_by_several(each: DataFrame) -> DataFrame:
    """The shingles of each key that texts of different groups hold, and how many texts do."""
    return each.groupBy("key", "shingle").agg(
        F.count("*").alias("held"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").drop("low", "high")


def _split_by_surroundings(near: DataFrame) -> DataFrame:
    """``near`` rows under finer keys, of which two documents of different groups share one if they can hold the same passage there.

    A notice too short for a passage puts texts into one bucket that have nothing else in common. Texts with a common
    passage share ``LEAST_EQUAL`` shingles near the minimum. So when each leaves out all but one less of those that it shares with
    any other group, the most frequent ones, they still meet in one of the rest.
    """
    each = near.select("key", "doc", "component", F.explode("shingles").alias("shingle"))
    shared = each.join(_held_by_several(each), ["key", "shingle"]).groupBy("key", "doc").agg(
        F.array_sort(F.collect_list(F.struct("held", "shingle"))).alias("shared")).where(F.size("shared") >= LEAST_EQUAL)
    rarest = F.slice("shared", F.lit(1), F.size("shared") - LEAST_EQUAL + 1)
    finer = shared.select("key", "doc", F.explode(rarest.getField("shingle")).alias("shingle"))
    return near.drop("words", "shingles").join(finer, ["key", "doc"]).withColumn("key", F.xxhash64("key", "shingle")).drop("shingle")


def may_hold_passage(words: bytes, places: np.ndarray) -> bool:
    """Whether a text may share a passage when only its shingles at ``places`` stand in other texts.

    A passage has at least four times as many equal shingles as there are different ones between them, in both texts together.
    """
    shingles = _word_shingles(np.frombuffer(words, "<u2"))
    if len(np.unique(shingles)) < len(shingles):
        return True  # other texts may hold a repeated shingle at another of its places
    places = np.sort(places)
    starts = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    ends = np.append(starts[1:], len(places))
    cost = np.zeros(len(starts), int)
    for k in range(1, len(starts)):
        last, first = int(places[starts[k] - 1]), int(places[starts[k]])
        # two gaps may cost less as one, without the few equal shingles between them
        apart = _least_cost(words, last, first) if ends[k - 1] - starts[k - 1] >= SHINGLE_WORDS - 1 else 0
        cost[k] = cost[k - 1] + 4 * (first - last - 1) + apart
    equal = ends - starts[:, None]
    return bool(((equal >= LEAST_EQUAL) & (equal >= cost - cost[:, None])).any())


def _least_cost(words: bytes, last: int, first: int) -> int:
    """Equal shingles that make up for the other text's different ones between those at ``last`` and ``first``.

    There are four if these have no word in common. They are fewer where the words before the gap end as those after it begin, maybe
    after leaving out some equal shingles beside it, which cost five each.
    """
    least = 4 * (SHINGLE_WORDS - 1)
    for before in range(4):
        for after in range(4 - before):
            end, begin = 2 * (last - before + SHINGLE_WORDS), 2 * (first + after)
            for common in range(1, SHINGLE_WORDS):
                if words[end - 2 * common : end] == words[begin : begin + 2 * common]:
                    least = min(least, 4 * (SHINGLE_WORDS - 1 - common) + 5 * (before + after))
    return least


def _surroundings(marks: pd.Series, before: pd.Series, after: pd.Series) -> pd.DataFrame:
    """For each place of a text, the words and shingles around it; repeated shingles are told apart by their number."""

    def numbered(part: np.ndarray) -> np.ndarray:
        by, at = np.argsort(part, kind="stable"), np.arange(len(part), dtype=np.uint64)
        part, found = part[by], np.empty(len(part), np.int32)
        first = np.maximum.accumulate(np.where(np.diff(part, prepend=~part[:1]) != 0, at, 0))
        found[by] = (_mixed(part + at - first, MIXERS[2]) >> np.uint64(33)).astype(np.int32)
        return found

    found = []
    for text, befores, afters in zip(marks, before, after):
        shingles = _word_shingles(np.frombuffer(text, "<u2"))
        # a minimum that the text repeats has the room before its last place, and after its first
        parts = list(zip(np.maximum(len(shingles) - 1 - afters - NEAR, 0), np.minimum(befores + NEAR + 1, len(shingles))))
        found.append(([text[2 * first : 2 * (end + SHINGLE_WORDS - 1)] for first, end in parts], [numbered(shingles[first:end]) for first, end in parts]))
    return pd.DataFrame(found, columns=["words", "shingles"])


def _paired(buckets: DataFrame, to: DataFrame, apart: Column | None = None) -> DataFrame:
    to = to.select("key", *[F.col(c).alias(f"p_{c}") for c in to.columns if c != "key"])
    room = F.least("before", "p_before") + F.least("after", "p_after") + 1 >= LEAST_EQUAL
    both = buckets.join(to, "key").where((F.col("doc") != F.col("p_doc")) & room & (F.lit(True) if apart is None else apart))
    return both.select(F.least("doc", "p_doc").alias("a"), F.greatest("doc", "p_doc").alias("b")).distinct()


def passage_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``component_id``, ``n_links`` and ``n_shared_words``.

    Documents are linked when they share a passage of at least 50 words whose five-word
    shingles are at least 0.8 similar; ``component_id`` is the smallest id reachable over links.
    Documents of the same words are compared as one text. ``n_links`` counts the text's verified links to other texts, and
    one more if several documents hold it; ``n_shared_words`` counts its words inside passages found over them.
    Where over five texts hold the same passage, those that the first of them already links are not compared
    with each other. NULL and short texts stay alone. Ids must be unique integers.
    """
    spark = docs.sparkSession
    verified = pandas_udf(_verified, "a array<int>, b array<int>")
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text).alias("text"))
    # every comparison reads the marks, so they are made once
    marked = cut_lineage(_marked(source).withColumn("same", F.md5("marks")))
    texts = cut_lineage(marked.where(F.length("marks") >= 2 * PASSAGE_WORDS).groupBy("same").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies"), F.any_value("marks").alias("marks")))
    with TransientFolder(spark, checkpoint_dir(spark)) as folder:
        _windows(texts.select("doc", "marks")).write.parquet(folder.path("windows"))
        buckets = cut_lineage(window_buckets(spark.read.parquet(folder.path("windows"))))

    def linked(pairs: DataFrame) -> DataFrame:
        with_a = pairs.join(texts.select(F.col("doc").alias("a"), F.col("marks").alias("marks_a")), "a")
        with_b = with_a.join(texts.select(F.col("doc").alias("b"), F.col("marks").alias("marks_b")), "b")
        checked = with_b.select("a", "b", verified("marks_a", "marks_b").alias("spans"))
        return cut_lineage(checked.where("size(spans.a) > 0"))

    links = linked(cut_lineage(candidate_pairs(buckets)))
    groups = connected_components(links.select("a", "b"))
    across = cut_lineage(pairs_across(buckets, groups, texts))
    if not across.isEmpty():
        links = links.unionAll(linked(across))
        groups = connected_components(links.select("a", "b"))
    sides = [links.select(F.col(s).alias("doc"), F.col(f"spans.{s}").alias("spans")) for s in ("a", "b")]
    covered = sides[0].unionAll(sides[1]).groupBy("doc").agg(
        F.count("*").alias("n_links"), F.collect_set("spans").alias("spans"))
    covered = covered.select("doc", "n_links", pandas_udf(_covered, "long")("spans").alias("n_shared_words"))
    copied = F.col("copies") > 1
    found = texts.select("same", "doc", "copies", (F.length("marks") / 2).cast("long").alias("n_words")).join(
        groups.withColumnRenamed("node", "doc"), "doc", "left").join(covered, "doc", "left").select(
        "same", F.coalesce("component", "doc").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + copied.cast("long")).alias("n_links"),
        F.when(copied, F.col("n_words")).otherwise(F.col("n_shared_words")).alias("n_shared_words"))
    return marked.select("doc", "same").join(found, "same", "left").select(
        F.col("doc").alias(id_col), F.coalesce("component", "doc").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_shared_words", F.lit(0)).alias("n_shared_words"))


def _covered(lists: pd.Series) -> pd.Series:
    """Words inside the union of all spans of a document."""

    def words(of: list) -> int:
        spans = merge_spans([s for flat in of for s in zip(flat[::2], flat[1::2])])
        return sum(spans[1::2]) - sum(spans[::2])

    return lists.map(words)

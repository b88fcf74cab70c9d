"""Quality rules for documents, with thresholds taken from the corpus instead of fixed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.common import ASCII_SPACE, cut_lineage

SYMBOLS = "#*$%&|<>"
#: Words in a window for the repeat rule.
WINDOW = 5
#: Measures judged against the corpus; a document fails when one lies far above what its group usually has.
RATES = ("symbol_rate", "dup_line_rate", "word_length")

#: Documents of a group that its wider group's quartiles weigh as much as.
WIDER_DOCS = 20


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts of the whole ``text``; NULL has no words.

    ``n_words`` and ``word_chars`` count words (runs of anything but ASCII white space) and
    their code points, ``n_symbols`` marks that prose rarely holds, ``n_dup_lines`` lines
    with a word that equal an earlier line, and ``n_repeat_words`` words inside five-word windows that
    occur more than once in the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.btrim(x, F.lit(ASCII_SPACE))) > 0)
    return docs.select(
        *docs.columns,
        _once(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _repeat_words(w).alias("n_repeat_words"))).alias("_words"),
        F.length(F.translate(whole, ASCII_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _once(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
    ).select("*", "_words.*").drop("_words")


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, though ``use`` refers to it many times."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words covered by windows that occur twice or more: equal windows lie side by side once hashes are sorted."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        both = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts_of_repeats(s: Column) -> Column:
            same = lambda x, at: F.coalesce(F.get(s, at)["h"] == x["h"], F.lit(False))
            return F.array_sort(F.transform(
                F.filter(s, lambda x, at: same(x, at - 1) | same(x, at + 1)), lambda x: x["i"]))

        def union(at: Column) -> Column:
            gaps = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda n, x: n + x)

        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            _once(_once(both, starts_of_repeats), union))

    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(_once(hashes, covered))


def _rates() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        (F.col("n_symbols") / words).alias("symbol_rate"),
        (F.col("n_dup_lines") / words).alias("dup_line_rate"),
        (F.col("word_chars") / words).alias("word_length"),
    ]


def group_limits(measured: DataFrame, groups: list[str], reach: float, least: dict[str, float]) -> DataFrame:
    """Upper limit of every rate per group: the upper quartile plus ``reach`` times the distance between quartiles.

    Quartiles come from KLL sketches built per group in each task and merged, so no
    group is gathered anywhere. The sketches of each group are merged with those of the wider ones (all but the last of
    ``groups``, and so on up to the whole corpus), whose quartiles count as much as ``WIDER_DOCS`` documents of the group:
    a few documents cannot set their own limits. ``least`` gives the smallest distance to use, for groups whose
    documents are all alike.
    """
    sketches = cut_lineage(measured.groupBy(*groups).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATES]))
    names = [(rate, q) for rate in RATES for q in (0.25, 0.75)]
    limits = None
    for level in range(len(groups) + 1):
        keys = groups[:level]
        merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATES])
        own = [F.kll_sketch_get_quantile_double(F.col(rate), F.lit(q)).alias(f"own_{k}") for k, (rate, q) in enumerate(names)]
        found = merged.where("n > 0").select(*keys, "n", *own)
        if limits is None:
            limits = found.select(*[F.col(f"own_{k}").alias(f"q_{k}") for k in range(len(names))])
            continue
        both = found.join(limits, keys[:-1]) if level > 1 else found.crossJoin(limits)
        leaning = [
            ((F.col("n") * F.col(f"own_{k}") + WIDER_DOCS * F.col(f"q_{k}")) / (F.col("n") + WIDER_DOCS)).alias(f"q_{k}")
            for k in range(len(names))]
        limits = both.select(*keys, *leaning)

    def limit(k: int, rate: str) -> Column:
        low, high = F.col(f"q_{2 * k}"), F.col(f"q_{2 * k + 1}")
        return (high + reach * F.greatest(high - low, F.lit(least[rate]))).alias(f"max_{rate}")

    return limits.select(*groups, *[limit(k, rate) for k, rate in enumerate(RATES)])


def quality_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    groups: tuple[str, ...] = ("lang", "source"),
    min_words: int = 10,
    max_repeat_percent: int = 20,
    reach: float = 6.0,
    least: dict[str, float] | None = None,
) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with over ``max_repeat_percent``
    percent of them in repeated windows. Documents that pass are judged against the limits of
    their language and source, learnt from those that pass as well; small groups lean on their language and the corpus. NULL languages or
    sources form groups of their own. An empty table gives no rows.
    """
    least = least or {"symbol_rate": 0.02, "dup_line_rate": 0.005, "word_length": 1.0}
    keys = [f"_g{i}" for i in range(len(groups))]
    named = docs.select(
        F.col(id_col), F.col(text).alias("_text"),
        *[F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")).alias(k) for g, k in zip(groups, keys)])
    measured = text_measures(named, "_text").drop("_text").withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    measured = cut_lineage(measured.select("*", *_rates()))
    limits = cut_lineage(group_limits(measured.where(~F.col("base_failed")), keys, reach, least))
    fits = F.lit(True)
    for rate in RATES:
        fits = fits & (F.col(rate) <= F.coalesce(F.col(f"max_{rate}"), F.lit(float("inf"))))
    return measured.join(limits, keys, "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & fits).alias("kept"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", **rules) -> DataFrame:
    """Keep the documents whose verdict is ``kept``, all columns unchanged."""
    verdicts = quality_verdicts(docs, id_col, **rules)
    return docs.join(verdicts.where("kept").select(id_col), id_col, "left_semi")

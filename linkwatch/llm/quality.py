"""Document quality rules: length, repetition and divergence from the language's usual text.

A document's histogram of character classes and its histogram of common words are
compared with those of each language by Jensen-Shannon distance. Everything is built
from DataFrame functions; one pass over the texts leaves a narrow table of counts,
from which both the language references and the verdicts come.

Short texts stray far from their language by chance alone, and this noise falls with the
square root of the number of words. The limit on the distance falls in the same way; its
two numbers come from texts that are labelled as good.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwatch.runtime import discard, stored

WHITE = r"[\x20\x09-\x0D]+"
# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
    "le", "la", "les", "des", "et", "est", "une", "que", "pour", "dans",
    "der", "die", "das", "und", "den", "von", "mit", "nicht", "ein", "ist",
    "el", "los", "las", "del", "en", "por", "con", "una", "para", "y",
]
# Upper case, digits, sentence punctuation, other ASCII signs, letters beyond ASCII; the rest is the sixth class.
CHARACTER_CLASSES = [r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\"()\-]", r"[#*$%&|<>@=_+~/\\\[\]{}^`]", r"[^\x00-\x7F]"]
WINDOW = 8

# The good text that sets the limit must itself pass.
ROUNDING = 1e-9


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Number of words inside a window of ``size`` words that the text holds twice or more."""
    n = F.size(words) - size + 1
    hashes = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.slice(words, i, size)))

    def covered(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        places = _let(
            ranked,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(
                        F.sequence(F.lit(0), F.size(s) - 1),
                        lambda k: (F.get(s, k - 1)["x"].eqNullSafe(s[k]["x"])) | (F.get(s, k + 1)["x"].eqNullSafe(s[k]["x"])),
                    ),
                    lambda k: s[k]["i"],
                )
            ),
        )
        start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(
            places, start,
            lambda a, p: F.struct(p.alias("last"), (a["total"] + F.least(F.lit(size), p - a["last"])).alias("total")),
        )["total"]

    some = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(n > 1, some).otherwise(0).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts per document: the base rules' figures and the two histograms."""
    text = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    split = text.withColumn("words", F.array_remove(F.split("text", WHITE), "")).withColumn("solid", F.array_join("words", ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    listed = F.array(*[F.lit(w) for w in COMMON_WORDS])
    staged = split.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length("solid").cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array(*[F.regexp_count("solid", F.lit(c)) for c in CHARACTER_CLASSES]).alias("classes"),
        F.filter("words", lambda w: F.array_contains(listed, w)).alias("common"),
    )
    rest = F.col("word_chars") - F.aggregate("classes", F.lit(0), lambda a, x: a + x)
    return staged.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.concat(F.transform("classes", lambda x: x.cast("double")), F.array(F.greatest(rest, F.lit(0)).cast("double"))).alias("chars"),
        F.array(*[(F.size("common") - F.size(F.array_remove("common", w))).cast("double") for w in COMMON_WORDS]).alias("common"),
        (F.col("n_words") - F.size("common")).cast("double").alias("other_words"),
    ).withColumn("common", F.concat("common", F.array("other_words"))).drop("other_words")


def language_references(good: DataFrame, least_documents: int = 10, least_share: float = 0.001) -> DataFrame:
    """One row with ``refs``: the two summed histograms of each language in the counts of good documents.

    A language needs ``least_documents`` of them and ``least_share`` of all, so that a few odd texts
    with a label of their own never become a reference, and there are at most ``1 / least_share`` references.
    """
    named = good.where(F.col("lang").isNotNull() & (F.col("n_words") > 0))
    total = lambda name, size: F.array(*[F.sum(F.col(name)[i]) for i in range(size)]).alias(name)
    per_language = named.groupBy("lang").agg(
        total("chars", len(CHARACTER_CLASSES) + 1), total("common", len(COMMON_WORDS) + 1), F.count(F.lit(1)).alias("n")
    )
    enough = F.greatest(F.lit(least_documents), F.col("all") * least_share)
    usable = per_language.crossJoin(F.broadcast(named.agg(F.count(F.lit(1)).alias("all")))).where(F.col("n") >= enough)
    return usable.agg(F.collect_list(F.struct("lang", "chars", "common")).alias("refs"))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of counts."""
    share = lambda h: _let(F.aggregate(h, F.lit(0.0), lambda a, x: a + x), lambda t: F.transform(h, lambda x: x / F.greatest(t, F.lit(1.0))))
    term = lambda x: F.when(x > 0, x * F.log2(x)).otherwise(0.0)
    parts = F.zip_with(share(p), share(q), lambda a, b: (term(a) + term(b)) / 2 - term((a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def distance_limit(good: DataFrame, share: float) -> DataFrame:
    """One row ``floor, noise``: the limit for a text of n words is ``floor + noise / sqrt(n)``.

    ``good`` has ``n_words`` and ``distance`` of good texts, of which ``share`` lie within the limit.
    Both are null when the texts do not differ in length.
    """
    root = F.sqrt("n_words")
    floor = good.agg(F.regr_intercept(F.col("distance"), 1 / root).alias("floor"))
    above = good.crossJoin(F.broadcast(floor)).select(((F.col("distance") - F.col("floor")) * root).alias("noise"))  # one row
    # The limit is the highest noise but for the few texts that may lie beyond it, so only those are gathered.
    texts = good.count()
    highest = above.orderBy(F.desc("noise")).limit(texts - math.ceil(share * texts) + 1)
    return floor.crossJoin(highest.agg(F.min("noise").alias("noise")))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    guard_words: int = 50,
    max_char_distance: float = 0.3,
    max_word_distance: float = 0.3,
    good_share: float = 0.999,
) -> DataFrame:
    """Counts, distances and verdict per document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored and a null
    text has no words. ``base_failed`` marks texts under ``min_words`` words or with more
    than ``max_repeat_percent`` per cent of their words in repeated windows. ``char_distance``
    and ``word_distance`` are the distances to the nearest language; texts under
    ``guard_words`` words are too short to judge by them and pass, as do all texts when
    no language has enough good documents. Good are documents that pass the base rules and,
    with ``labels``, are marked as good.

    ``labels`` (``doc_id``, ``quality``) marks good documents with 1. The limit on the sum of
    both distances is set so that ``good_share`` of them pass. Only without usable labels do the
    fixed limits ``max_char_distance`` and ``max_word_distance`` hold.
    """
    counts = stored(text_counts(docs), "counts")
    repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    passed = counts.where((F.col("n_words") >= min_words) & ~repeats)
    if labels is not None:
        marked = labels.where("quality = 1").select("doc_id")
        passed = passed.join(marked, "doc_id", "left_semi")
    references = F.broadcast(language_references(passed))  # one row
    nearest = lambda name: F.coalesce(
        F.array_min(F.transform("refs", lambda r: js_distance(F.col(name), r[name]))), F.lit(0.0)
    )
    distance = F.col("char_distance") + F.col("word_distance")
    usual = (F.col("char_distance") <= max_char_distance) & (F.col("word_distance") <= max_word_distance)
    measured = counts.crossJoin(references).withColumns({"char_distance": nearest("chars"), "word_distance": nearest("common")})
    judged = stored(measured.drop("lang", "chars", "common", "refs"), "distances")
    discard(counts)
    if labels is not None:
        good = judged.where((F.col("n_words") >= guard_words) & ~repeats).join(marked, "doc_id", "left_semi")
        limit = distance_limit(good.select("n_words", distance.alias("distance")), good_share)
        judged = judged.crossJoin(F.broadcast(limit))  # one row
        usual = F.coalesce(distance <= F.col("floor") + F.col("noise") / F.sqrt("n_words") + ROUNDING, usual)
    return (
        judged
        .withColumn("base_failed", (F.col("n_words") < min_words) | repeats)
        .withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < guard_words) | usual))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance")
    )

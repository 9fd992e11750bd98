"""Quality rules for documents, with verdicts on the hosts they come from.

Document rules look at one text: its length, words that repeat, symbols, the
length of its words and lines that repeat. The share of failing documents per host says
more about its next document than one text does, but small hosts have noisy
shares; each host's rate is therefore drawn towards the corpus by a beta prior
fitted to all hosts. Documents of a host that fails clearly more often than the
corpus are judged more strictly, and a host that nearly always fails is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labortide.llm.columns import given
from labortide.sources.storage import shared_dir

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in three-word runs that occur twice or more
MOST_SYMBOLS = 100  # symbols per 100 words; tables and code stay well below
LEAST_WORD_CHARS = 150  # characters in 100 words; scattered single letters have fewer
MOST_DUP_LINES = 50  # percent of lines that equal an earlier one
HOST_LIMIT = 0.9  # estimated failure rate above which a host is rejected
STRICT_FACTOR = 2  # times the corpus rate from which a host counts as worse; its limits are as many times lower
SYMBOLS = "#*$%&|<>"
POSITION_BITS = 28  # a text has fewer words than this can count


def plain_spaces(text: Column) -> Column:
    """Tab, line feed, vertical tab, form feed and carriage return as spaces."""
    return F.translate(text, "\t\n\x0b\f\r", "     ")


def repeated_words(words: Column) -> Column:
    """Words inside three-word runs found at least twice in the text.

    Runs are sorted by hash with their position in the low bits, so equal runs
    are neighbours; the full hash at both positions confirms them.
    """
    low = F.lit((1 << POSITION_BITS) - 1)
    high = F.lit(~((1 << POSITION_BITS) - 1))

    def runs(w: Column) -> Column:
        return F.transform(
            F.slice(w, 3, F.size(w)), lambda third, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), third)
        )

    def repeats(hashes: Column, keys: Column) -> Column:
        """Positions of the runs that have an equal neighbour, in text order."""

        def full(key: Column) -> Column:
            return F.get(hashes, key.bitwiseAND(low).cast("int"))

        def has_equal(key: Column, i: Column) -> Column:
            return given(
                full(key),
                lambda h: F.coalesce(h == full(F.get(keys, i + 1)), F.lit(False))
                | F.coalesce(h == full(F.get(keys, i - 1)), F.lit(False)),
            )

        return F.sort_array(F.transform(F.filter(keys, has_equal), lambda k: k.bitwiseAND(low)))

    def covered(starts: Column) -> Column:
        """Each run covers three words, or as many as lie before the next run."""
        steps = F.transform(
            starts, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(starts, i + 1) - p, F.lit(3).cast("long")))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def packed(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(high).bitwiseOR(i.cast("long"))))

    found = given(words, lambda w: given(runs(w), lambda h: given(packed(h), lambda k: given(repeats(h, k), covered))))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(found)


def document_figures(docs: DataFrame) -> DataFrame:
    """The figures that document rules look at, per row of ``docs``.

    ``doc_id``, ``source``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_lines`` (those with a word), ``n_dup_lines`` (those of them
    that equal an earlier line), ``n_repeat_words``, ``base_failed`` (too short or
    too many repeated words), ``failed`` (by any rule) and ``strict_failed`` (by
    the limits for documents of worse hosts). A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = docs.select("doc_id", "source", text.alias("text"), plain_spaces(text).alias("spaced"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(plain_spaces(line)) != "")
    rows = spaced.select(
        "doc_id",
        "source",
        F.array_remove(F.split("spaced", " "), "").alias("words"),
        F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        given(
            lines,
            lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup")),
        ).alias("lines"),
    )
    rows = rows.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.coalesce("lines.n", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("lines.n_dup", F.lit(0)).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )

    def over(part: str, limit: int, whole: str, factor: int = 1) -> Column:
        """Whether ``part`` exceeds ``limit`` percent of ``whole``, or that limit divided by ``factor``."""
        return 100 * factor * F.col(part) > limit * F.col(whole)

    def cluttered(factor: int = 1) -> Column:
        lines = over("n_dup_lines", MOST_DUP_LINES, "n_lines", factor)
        return lines | over("n_symbols", MOST_SYMBOLS, "n_words", factor)

    base = (F.col("n_words") < LEAST_WORDS) | over("n_repeat_words", MOST_REPEATED, "n_words")
    scattered = 100 * F.col("word_chars") < LEAST_WORD_CHARS * F.col("n_words")
    failed = F.col("base_failed") | scattered | cluttered()
    repeats = over("n_repeat_words", MOST_REPEATED, "n_words", STRICT_FACTOR)
    strict = F.col("failed") | cluttered(STRICT_FACTOR) | repeats
    return rows.withColumn("base_failed", base).withColumn("failed", failed).withColumn("strict_failed", strict)


def host_rates(figures: DataFrame) -> DataFrame:
    """Documents, failures and estimated failure rate of every host (``source``).

    ``usual_rate`` is the share of the whole corpus that fails.

    The prior's mean is the corpus rate and its weight comes from the spread of
    the host rates beyond what their sizes explain (method of moments): hosts
    that all fail alike pull strongly towards the corpus, hosts that differ keep
    their own rates. A null source is a host of its own.
    """
    hosts = figures.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    totals = hosts.agg(
        F.sum("n_docs").alias("all_docs"),
        F.sum("n_failed").alias("all_failed"),
        F.count("*").alias("n_hosts"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares"),
        F.sum(F.col("n_docs") * F.col("n_docs")).alias("sizes"),
    )
    mean = F.col("all_failed") / F.col("all_docs")
    noise = mean * (1 - mean)
    spread = F.col("squares") - F.col("all_docs") * mean * mean  # between hosts
    # Variance of the hosts' true rates: the spread less the binomial part.
    between = (spread - (F.col("n_hosts") - 1) * noise) / F.nullif(
        F.col("all_docs") - F.col("sizes") / F.col("all_docs"), F.lit(0.0)
    )
    weight = F.when(between > 0, F.greatest(noise / between - 1, F.lit(1.0))).otherwise(F.col("all_docs"))
    prior = totals.select(mean.alias("mean"), weight.cast("double").alias("weight"))
    estimate = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select(
        "source", "n_docs", "n_failed", estimate.alias("host_rate"), F.col("mean").alias("usual_rate")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Figures of every document, its host's estimated failure rate and ``kept``.

    A document is kept if it passes its own rules, the strict ones if its host's
    rate is over ``STRICT_FACTOR`` times that of the corpus, and if its host's rate
    is at most ``HOST_LIMIT``. One row per row of ``docs``, repeated keys included; an
    empty table gives an empty result. The figures are checkpointed, so texts
    are read once although hosts need all of them first.
    """
    shared_dir(docs.sparkSession)
    figures = document_figures(docs).checkpoint()
    rates = host_rates(figures).select(F.col("source").alias("host"), "host_rate", "usual_rate")
    judged = figures.join(rates, F.col("source").eqNullSafe(F.col("host")), "left").drop("host")
    worse = F.col("host_rate") > STRICT_FACTOR * F.col("usual_rate")
    failed = F.when(worse, F.col("strict_failed")).otherwise(F.col("failed"))
    return judged.withColumn("kept", ~failed & (F.col("host_rate") <= HOST_LIMIT))

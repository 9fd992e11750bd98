"""Remove lines that equal or nearly equal an earlier line of the corpus.

Equal lines meet by hash. Lines may differ by more edits the longer they are.
An edit changes only the runs of characters that cover its place. So a line is
indexed by those of its runs that have the smallest hashes, as many as it takes
until more of them lie side by side than edits are allowed. Of two near-equal lines,
the one that needed the smaller hashes keeps one of its runs in the other, which
holds it in its index too: no pair is missed. ``line_runs`` finds the runs and
``line_index`` the lines that share them.

Lines that meet at about the same place and have about the same letters are verified
by edit distance: first each with the earlier line it meets most often, then those
still unsettled with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labortide.llm import edit_distance, line_index
from labortide.llm.columns import given

EDIT_CHARS = 25  # characters of a line per edit that it may differ by
LEAST_CHARS = line_index.LEAST_CHARS  # shorter lines resemble each other by chance, so only equal ones count


def allowed_edits(size: Column, edit_chars: int) -> Column:
    """Edits that lines may be apart, by the length of the shorter one."""
    return F.greatest(F.lit(1), F.floor(size / edit_chars).cast("int"))


def counts(line: Column) -> Column:
    """Whether a line may go: it is long enough or holds a word."""
    return (F.length(line) >= LEAST_CHARS) | line.rlike(r"[\p{L}\p{N}]")


def lines_at(text: Column, numbers: Column) -> Column:
    """(number, line) of the given lines of a text."""
    return given(
        F.split(text, "\n"),
        lambda lines: F.transform(numbers, lambda n: F.struct(n.alias("line_no"), F.get(lines, n).alias("line"))),
    )


def by_document(places: DataFrame, name: str) -> DataFrame:
    return places.groupBy("doc_id").agg(F.collect_list("line_no").alias(name))


def confirmed(texts: DataFrame, pairs: DataFrame, edit_chars: int) -> DataFrame:
    """Places of the later lines of those ``pairs`` that are near-equal."""

    def with_line(rows: DataFrame, place: str) -> DataFrame:
        """Rows with the line at a place; each text is split once for all of its rows."""
        held = rows.groupBy(F.col(f"{place}.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("*")).alias("rows"))
        found = given(
            F.split("text", "\n"),
            lambda lines: F.transform(
                "rows", lambda r: F.struct(r.alias("row"), F.get(lines, r[place].line_no).alias(f"{place}_line"))
            ),
        )
        return texts.join(held, "doc_id").select(F.inline(found)).select("row.*", f"{place}_line")

    lines = with_line(with_line(pairs, "later"), "earlier")
    edits = allowed_edits(F.least(F.length("earlier_line"), F.length("later_line")), edit_chars)
    within_edits = F.udf(edit_distance.within_edits, "boolean", useArrow=True)
    near = lines.where(within_edits("earlier_line", "later_line", edits))
    return near.select("later.doc_id", "later.line_no").where("doc_id is not null and line_no is not null").distinct()


def near_lines(texts: DataFrame, lines: DataFrame, edit_chars: int) -> DataFrame:
    """Places of the given lines that nearly equal an earlier one of them."""

    def place(line: str) -> Column:
        return F.struct(F.col(f"{line}.doc_id").alias("doc_id"), F.col(f"{line}.line_no").alias("line_no"))

    def follows(later: str, earlier: str) -> Column:
        """Whether a line stands after another that it may nearly equal."""
        one, other = F.col(later), F.col(earlier)
        edits = allowed_edits(F.least(one["size"], other["size"]), edit_chars)
        return (place(earlier) < place(later)) & line_index.can_be_near(one, other, edits)

    # Joins would ask for values that aren't null; asking here lets all of them share one result.
    given_values = ["key", "line", *(f"line.{name}" for name in ("doc_id", "size", "letters_0", "letters_1"))]
    runs = line_index.shared_runs(lines, edit_chars).where(" and ".join(f"{name} is not null" for name in given_values))
    in_order = Window.partitionBy("key").orderBy("line")
    runs_before = runs.withColumn("before", F.lag("line").over(in_order)).withColumn("more", F.lag("key", 2).over(in_order))
    near_before = F.when(follows("line", "before"), place("before"))
    line = F.col("line").dropFields("least").alias("line")
    met = runs_before.select("key", line, near_before.alias("before"), "more").where("before is not null or more is not null")

    # Most near-equal lines are settled by one comparison, so groups of them form no pairs.
    held = met.groupBy("line").agg(F.collect_list(F.struct("key", "before")).alias("runs"))
    often = given(
        F.array_compact(F.col("runs.before")),
        lambda all_met: F.array_max(
            F.transform(
                F.array_distinct(all_met),
                lambda one: F.struct(F.size(F.filter(all_met, lambda x: x == one)).alias("n"), one.alias("at")),
            )
        ),
    )
    first_pairs = held.select(place("line").alias("later"), often["at"].alias("earlier")).where("earlier is not null")
    settled = confirmed(texts, first_pairs, edit_chars)

    done = settled.select(F.struct("doc_id", "line_no").alias("place"))
    rest = held.join(done, place("line") == F.col("place"), "left_anti")
    keys = F.slice(F.sort_array("runs.key"), 1, line_index.LEAST_KEYS)
    rest = rest.select(F.col("line").alias("later"), keys.alias("later_least"), F.explode("runs.key").alias("later_key"))
    first_met = line_index.first_shared(F.col("key"), F.col("later_least"), F.col("line.least"))
    pairs = rest.join(runs, (F.col("later_key") == F.col("key")) & follows("later", "line") & first_met)
    pairs = pairs.select(place("later").alias("later"), place("line").alias("earlier")).distinct()
    return settled.union(confirmed(texts, pairs, edit_chars)).distinct()


def with_own(judged: DataFrame, docs: DataFrame, others: Column) -> DataFrame:
    """A row for every row of ``docs`` with its value of ``others``; no text is shuffled for it."""
    own = docs.select("doc_id", F.struct(F.xxhash64("text").alias("text_hash"), others.alias("others")).alias("own"))
    by_id = own.groupBy("doc_id").agg(F.collect_list("own").alias("own"))
    same_text = F.filter("own", lambda o: o.text_hash == F.col("text_hash"))
    joined = judged.dropDuplicates(["doc_id", "text_hash"]).join(by_id, "doc_id")
    return joined.select(*judged.columns, F.explode(F.transform(same_text, lambda o: o.others)).alias("others"))


def remove_repeated_lines(docs: DataFrame, edit_chars: int = EDIT_CHARS, others: Column | None = None) -> DataFrame:
    """Every document without lines that already stand earlier in the corpus.

    A line goes if an equal line stands before it: in a document with a smaller
    ``doc_id`` or higher up in its own. One of at least ``LEAST_CHARS`` characters
    also goes if another such line, whose first occurrence is earlier, is at most
    one edit away, or one for every ``edit_chars`` characters of the shorter line.
    Short lines without a letter or digit, such as
    blank lines and brackets, always stay.
    Lines are judged on the input, not on what is left. Returns ``doc_id``,
    ``n_lines``, ``n_removed``, ``kept_text`` and ``text_hash``, which tells the
    texts of rows without a ``doc_id`` of their own apart. A null text has no lines
    and null ``kept_text``; an empty one has one, empty line. Rows that share a
    ``doc_id`` count as one document; rows with a null ``doc_id`` stay as they are.
    With ``others``, each row also has that value of its row of ``docs``.
    """
    # All uses of the texts by document share this one shuffle.
    texts = docs.select("doc_id", "text").where("doc_id is not null").repartition("doc_id")
    lines = (
        docs.where("doc_id is not null")
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(counts(F.col("line")))
        .select(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), "doc_id", "line_no")
    )
    firsts = lines.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line_no")).alias("at")).select("at.*")
    marked = texts.join(by_document(firsts, "firsts"), "doc_id", "left")

    long = (
        marked.where("firsts is not null")
        .select("doc_id", F.inline(lines_at(F.col("text"), F.col("firsts"))))
        .where(F.length("line") >= LEAST_CHARS)
    )
    near = by_document(near_lines(texts, long, edit_chars), "near")

    judged = marked.join(near, "doc_id", "left").select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.split("text", "\n").alias("lines"),
        F.array_except(
            F.coalesce("firsts", F.array().cast("array<int>")), F.coalesce("near", F.array().cast("array<int>"))
        ).alias("new"),
    )
    numbered = F.transform("lines", lambda line, i: F.when(~counts(line), i))
    stays = F.array_compact(F.array_union(F.col("new"), numbered))
    # A place may lie beyond the end of another text with the same id.
    kept = F.array_compact(F.transform(F.sort_array(stays), lambda i: F.get("lines", i)))
    out = judged.select("doc_id", "text_hash", "lines", kept.alias("kept")).select(
        "doc_id",
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"),
        F.array_join("kept", "\n").alias("kept_text"),
        "text_hash",
    )
    nameless = docs.where("doc_id is null").select(
        "doc_id",
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_removed"),
        F.col("text").alias("kept_text"),
        F.xxhash64("text").alias("text_hash"),
        *([] if others is None else [others.alias("others")]),
    )
    if others is not None:
        out = with_own(out, docs.where("doc_id is not null"), others)
    return out.union(nameless)

"""Repeated passages removed by comparing windows of consecutive lines over the whole corpus.

Built from DataFrame functions only. A line ends at a line break or at the end of a sentence, so that
a passage is found again inside a longer paragraph. Every three consecutive lines form a window;
windows overlap. The first occurrence of a window in the corpus stays. In every later one, all lines
that it covers are removed, so a long repeated passage goes as a whole while lines that repeat alone,
such as headings, stay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagekit.llm.storage import materialize

# Characters of a repeated run within a line below which it is common wording, not a passage.
PASSAGE_CHARS = 80

# Characters of a repeated run that make it a passage even if it lies within fewer lines or sentences.
LONG_RUN_CHARS = 200

#: Windows that hold more than one in this many of all windows are dealt to ``PARTS`` groups each.
COMMON_SHARE = 2000
PARTS = 256


@dataclass(frozen=True)
class Ends:
    """Where lines end: behind a line break, each of ``marks``, and a blank that follows one of ``last``."""

    marks: str
    last: str

    def _mark(self) -> str:
        # Most characters fail the range, so they are not compared with every mark.
        return rf"\n[\u3001-\uff1f&&[{self.marks}]]"

    def between(self) -> str:
        """The mark or blank between two lines; faster to search for than the place behind it."""
        return rf"[{self._mark()}]|[ \t](?<=[{self.last}].)"

    def behind(self) -> str:
        return rf"(?<=[{self._mark()}])|(?<=[ \t])(?<=[{self.last}].)"


SENTENCES = Ends("。！？", ".!?")

# Lines end also at clause marks and behind words with certain last characters, about every third to
# fifth word. These ends depend on the words alone, so a passage is split alike wherever it stands,
# even if it starts or ends within a sentence.
PHRASES = Ends("。！？、，；：", ".!?,;:|05adltADLTаитАИТαςنةהتेी는을에다")


def _stripped(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\n"))


def _identity(repeated_ids: bool) -> tuple[Column, Column]:
    """``doc`` and ``tag`` of a row: its id, the last one if missing, and a hash that tells apart the texts of one id."""
    return F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), (F.hash("text") if repeated_ids else F.lit(0)).alias("tag")


def line_windows(docs: DataFrame, lines: int, ends: Ends, repeated_ids: bool) -> DataFrame:
    """One row per window: ``doc``, ``tag``, its number ``at`` in the text, and the hash of its lines.

    Blank lines are skipped; lines are compared without surrounding blanks and without the mark that ends them.
    """
    hashes = F.transform(F.split("text", ends.between()), lambda line: F.xxhash64(_stripped(line)))
    texts = docs.where("text is not null").select(*_identity(repeated_ids), hashes.alias("lines"))
    blank = F.xxhash64(F.lit(""))
    filled = F.when(F.array_contains("lines", blank), F.filter("lines", lambda h: h != blank)).otherwise(F.col("lines"))
    texts = texts.select("doc", "tag", filled.alias("lines"))
    count = F.greatest(F.size("lines") - (lines - 1), F.lit(0))
    windows = F.arrays_zip(*(F.slice("lines", F.lit(k + 1), count).alias(f"h{k}") for k in range(lines)))
    return texts.select("doc", "tag", F.posexplode(windows).alias("at", "w")).select("doc", "tag", "at", F.xxhash64(*(f"w.h{k}" for k in range(lines))).alias("window"))


def common_windows(docs: DataFrame, lines: int, ends: Ends, texts: int = 10_000) -> DataFrame:
    """The windows, 1,000 at most, that are common in about ``texts`` texts. They only decide how the work is split."""
    share = min(1.0, texts / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64(F.lit("common"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = line_windows(some, lines, ends, False).agg(F.expr("approx_top_k(window, 1000, 10000)").alias("top"), F.count("*").alias("all"))
    top = found.select(F.explode("top").alias("t"), "all").where(F.col("t.count") * COMMON_SHARE > F.col("all")).select(F.col("t.item").alias("window"))
    return docs.sparkSession.createDataFrame([tuple(r) for r in top.collect()], "window bigint")


def _mark_later(windows: DataFrame, lines: int, *keys: str) -> DataFrame:
    """Add ``later``: whether another row with equal ``keys`` comes first.

    An occurrence that overlaps the first one in the same text is part of it, not a later one.
    """
    order = Window.partitionBy(*keys).orderBy("doc", "tag", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    doc, tag, at = (F.first(c).over(order) for c in ("doc", "tag", "at"))
    return windows.withColumns({"d": doc, "t": tag, "a": at}).withColumn("later", (F.col("doc") != F.col("d")) | (F.col("tag") != F.col("t")) | (F.col("at") >= F.col("a") + lines))


def repeated_runs(docs: DataFrame, lines: int, ends: Ends, repeated_ids: bool) -> DataFrame:
    """The runs of lines covered by later occurrences of windows: ``doc``, ``tag`` and ``runs`` of first and last line.

    All windows are shuffled once. The rows of a common window go to many tasks, each of which finds all but its
    first occurrence to be later; these few are then compared with each other.
    """
    common = common_windows(docs, lines, ends).withColumn("common", F.lit(True))
    windows = line_windows(docs, lines, ends, repeated_ids).join(F.broadcast(common), "window", "left")
    windows = windows.withColumn("part", F.when(F.col("common"), F.pmod(F.xxhash64("doc"), F.lit(PARTS)).cast("int") + 1).otherwise(0)).drop("common")
    marked = _mark_later(windows, lines, "window", "part").where("later or part > 0")
    marked = materialize(marked.select("doc", "tag", "at", F.when(~F.col("later"), F.col("window")).alias("window")), "repeated-windows")
    firsts = _mark_later(marked.where("window is not null"), lines, "window").where("later")
    later = marked.where("window is null").select("doc", "tag", "at").union(firsts.select("doc", "tag", "at"))

    def without_neighbours(step: int) -> Column:
        """The windows that no other one overlaps from this side."""
        alone = F.col("at")
        for k in range(1, lines):
            alone = F.array_except(alone, F.transform("at", lambda a: a + step * k))
        return F.array_sort(alone)

    found = later.groupBy("doc", "tag").agg(F.collect_set("at").alias("at"))
    runs = F.zip_with(without_neighbours(1), without_neighbours(-1), lambda a, b: F.struct(a.alias("a"), (b + lines - 1).alias("b")))
    return materialize(found.select("doc", "tag", runs.alias("runs")), "repeated-runs")


def _is_passage(parts: Column, first: Column, last: Column, lines: int, min_chars: int) -> Column:
    """Whether the repeated parts from ``first`` to ``last`` are a passage.

    They are if they hold ``lines`` whole lines, or have ``min_chars`` characters or more and touch as many
    sentences or are a long run. Most runs are short and within a line, so that is looked at first.
    """

    def filled(text: Column, ends: str) -> Column:
        return F.size(F.filter(F.split(text, ends), lambda line: _stripped(line) != ""))

    def judge(text: Column) -> Column:
        chars = F.aggregate(F.slice(parts, first + 1, last - first + 1), F.lit(0), lambda n, part: n + F.length(_stripped(part)))
        long = (F.length(text) >= min_chars) & (chars >= min_chars) & ((chars >= LONG_RUN_CHARS) | (filled(text, SENTENCES.between()) >= lines))
        starts = (first == 0) | F.get(parts, first - 1).endswith("\n")
        ends = (last == F.size(parts) - 1) | text.endswith("\n")
        # Without the part of a line at either side.
        whole = F.regexp_replace(F.when(starts, text).otherwise(F.regexp_replace(text, r"\A[^\n]*", "")), r"[^\n]*\z", F.when(ends, "$0").otherwise(""))
        return long | (F.size(F.split(text, "\n")) >= lines) & (filled(whole, "\n") >= lines)

    return F.transform(F.array(F.array_join(F.slice(parts, first + 1, last - first + 1), "")), judge)[0]


def _cleaned(text: Column, runs: Column, lines: int, min_chars: int, ends: Ends) -> Column:
    """The text without the passages among ``runs``, and the positions of the removed ``parts``; NULL if none is a passage.

    The line break before a removed end goes too.
    """

    def clean(parts: Column) -> Column:
        filled = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: _stripped(parts[k]) != "")

        def passages(filled: Column) -> Column:
            starts, ends = F.transform(runs, lambda run: filled[run["a"]]), F.transform(runs, lambda run: filled[run["b"]])
            # Runs that follow each other directly are one.
            starts, ends = F.array_except(starts, F.transform(ends, lambda k: k + 1)), F.array_except(ends, F.transform(starts, lambda k: k - 1))
            spans = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
            return F.flatten(F.transform(F.filter(spans, lambda s: _is_passage(parts, s["a"], s["b"], lines, min_chars)), lambda s: F.sequence(s["a"], s["b"])))

        def remaining(removed: Column) -> Column:
            kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), removed)
            joined = F.array_join(F.transform(kept, lambda k: parts[k]), "")
            shortened = F.when(F.array_max(removed) == F.size(parts) - 1, F.regexp_replace(joined, r"\n\z", "")).otherwise(joined)
            return F.when(F.size(removed) > 0, F.struct(shortened.alias("text"), removed.alias("parts")))

        return F.transform(F.transform(F.array(filled), passages), remaining)[0]

    # As variables of functions, the lines are split once and not again for every position.
    return F.transform(F.array(F.split(text, ends.behind())), clean)[0]


def remove_repeated_lines(
    docs: DataFrame, lines: int = 3, min_chars: int = 0, ends: Ends = SENTENCES, removed: str | None = "removed_lines"
) -> DataFrame:
    """Remove the later occurrences of every run of ``lines`` or more consecutive lines.

    A run of fewer than ``lines`` whole lines stays if it has fewer than ``min_chars`` characters. ``ends`` tells
    where lines end; with ``PHRASES``, passages that hold few whole sentences are found too.

    ``docs`` needs ``doc_id`` and ``text``; all its columns are returned, plus the one named by ``removed``
    with the positions of the removed lines (NULL if none), which takes the place of a column of that name. With None, no column
    is added. Documents are ordered by id (those without one last, by text), lines by position. No document is dropped: one that only repeats others is left
    with an empty text. Texts of fewer lines and missing texts stay as they are. Rows that repeat
    both id and text count as one document and stay alike.
    """
    repeated_ids = bool(docs.groupBy("doc_id").count().where("count > 1").take(1))
    found = repeated_runs(docs, lines, ends, repeated_ids)
    marked = docs.select(F.struct("*").alias("row"), *_identity(repeated_ids)).join(found, ["doc", "tag"], "left")
    cleaned = F.when(F.col("runs").isNotNull(), _cleaned(F.col("row.text"), F.col("runs"), lines, min_chars, ends))
    marked = marked.select("row", cleaned.alias("cleaned"))
    text = F.when(F.col("cleaned").isNull(), F.col("row.text")).otherwise(F.col("cleaned.text"))
    columns = [(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != removed]
    return marked.select(*columns, *([F.col("cleaned.parts").alias(removed)] if removed else []))

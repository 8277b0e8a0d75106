"""Rule-based quality filtering: text statistics and a threshold table compiled into one projection.

Everything runs as built-in Spark expressions.  A NULL or empty text has no
words and fails the base rules; extra columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.session import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish, lower case.
STOP_WORDS = (
    "the be to of and that have with a in is it for as was on are by this from or an at not you he she "
    "der die das und ist nicht ein eine zu den von mit sich auf für im dem des als auch in "
    "le la les des un une du et est que qui dans pour sur pas plus par au avec en de "
    "el los las una y es no se lo como su al del por con para más"
).split()


@dataclass(frozen=True)
class Threshold:
    """A document fails rule ``name`` when ``measure`` lies outside ``[low, high]``."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


#: Ratios over the statistics of :func:`text_statistics`; a document must meet all of them.
THRESHOLDS = (
    Threshold("word_length", "word_chars / n_words", 2, 15),
    Threshold("symbols", "n_symbols / n_words", high=0.1),
    Threshold("stop_words", "n_stop_words / n_words", low=0.02),
    Threshold("duplicate_lines", "n_dup_lines / n_lines", high=0.5),
)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words inside windows of ``width`` words that occur at least twice in ``words``."""
    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0))),
                         lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]))

    def starts(placed: Column) -> Column:
        # Equal windows are neighbours once sorted.
        return F.filter(F.transform(placed, lambda x, j: F.when(
            (x["h"] == F.get(placed, j - 1)["h"]) | (x["h"] == F.get(placed, j + 1)["h"]), x["i"])), F.isnotnull)

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.size(F.array_distinct(F.flatten(F.transform(
            _bind(placed, starts), lambda i: F.sequence(i, i + width - 1)))))

    return _bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                 .otherwise(covered(h))).cast("long")


def text_statistics(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Word, symbol, line and repetition counts of every document."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.col(key), body.alias("body"),
        F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: F.translate(line, SPACES, "") != "").alias("lines"))
    return split.select(
        key, F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("body", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"))


def judge(statistics: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """``statistics`` with ``base_failed``, the names of the failed rules and ``kept``."""
    failed = F.filter(F.array(*[
        F.when(~F.coalesce(F.expr(f"try_divide({t.measure.replace(' / ', ', ')})").between(
            F.lit(t.low), F.lit(t.high)), F.lit(True)), F.lit(t.name)) for t in thresholds]), F.isnotnull)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (statistics.withColumn("base_failed", base_failed).withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    judged = judge(text_statistics(read_table(spark, data_dir, "documents")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")

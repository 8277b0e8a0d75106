"""Finding benchmark passages in training documents by winnowing.

Both sides keep the smallest hash of ``GRAM`` words in every window of
``SPAN - GRAM + 1`` such hashes.  Two texts that share ``SPAN`` consecutive
words therefore share a kept hash, so joining the kept hashes finds every
document that can hold a benchmark passage.  Only those documents are then
compared span by span, as text, which extends each hit to all of its words.
Benchmark items shorter than a span count as one span of their own length.

Documents are told apart by their text, so equal texts are compared once and
rows without an id, or with the id of another row, are judged like all others.

NULL and empty texts have no words and no hits.  A repeated benchmark item
counts once; an item without an id marks documents but is not listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroflow.session import fresh_dir, read_table

SPAN = 10
GRAM = 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and of any characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _windows(values: Column, width: int, of) -> Column:
    """``of(window)`` for every window of ``width`` consecutive elements."""
    return F.transform(F.slice(values, 1, F.greatest(F.size(values) - (width - 1), F.lit(0))),
                       lambda _, i: of(F.slice(values, i + 1, width)))


def _fingerprints(tokens: DataFrame, keep: list[str], short: list[int]) -> DataFrame:
    """Distinct kept hashes per text of a table with an array column ``words``."""
    hashed = tokens.select(*keep, "words", _windows(F.col("words"), GRAM, F.xxhash64).alias("grams"))
    kept = [F.array_distinct(_windows(F.col("grams"), SPAN - GRAM + 1, F.array_min))]
    kept += [F.array_distinct(_windows(F.col("words"), n, F.xxhash64)) for n in short]
    return hashed.select(*keep, F.explode(F.concat(*kept)).alias("fingerprint"))


def _spans(tokens: DataFrame, keep: list[str], widths: list[int]) -> DataFrame:
    """Every span of each width with its text and place."""
    def of(width: int) -> Column:
        return F.transform(_windows(F.col("words"), width, lambda w: F.array_join(w, " ")),
                           lambda s, i: F.struct(s.alias("span"), i.alias("place"), F.lit(width).alias("width")))

    spans = F.concat(*map(of, widths))
    return tokens.select(*keep, F.explode(spans).alias("s")).select(*keep, "s.*")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back: its size is then known, and by it Spark chooses to broadcast or shuffle."""
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _text_key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key")


def _find_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Texts with benchmark passages: ``text_key``, number of words hit and the item ids found."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    items = _stored(items.filter(F.size("words") > 0), "benchmark-words")
    short = sorted(r[0] for r in items.filter(F.size("words") < SPAN).select(F.size("words")).distinct().collect())
    # A short item is one span; a longer one has no spans shorter than SPAN.
    widths = [SPAN, *short]
    item_spans = _spans(items, ["item_id", "words"], widths).filter(
        F.col("width") == F.least(F.size("words"), F.lit(SPAN)))
    item_spans = _stored(item_spans.groupBy("span", "width").agg(F.collect_set("item_id").alias("items")),
                         "benchmark-spans")
    item_marks = _stored(_fingerprints(items.filter(F.size("words") >= SPAN), [], []).union(
        items.filter(F.size("words") < SPAN).select(F.xxhash64("words"))).distinct(), "benchmark-fingerprints")

    tokens = docs.select(_text_key(), words(F.col("text")).alias("words"))
    suspects = _stored(_fingerprints(tokens, ["text_key"], short).join(item_marks, "fingerprint", "left_semi")
                       .select("text_key").distinct(), "suspect-texts")
    hits = (_spans(docs.select(_text_key(), "text").join(suspects, "text_key", "left_semi")
                   .select("text_key", words(F.col("text")).alias("words")),
                   ["text_key"], widths).join(item_spans, ["span", "width"]))
    covered = F.flatten(F.transform(F.collect_set(F.struct("place", "width")),
                                    lambda s: F.sequence(s["place"], s["place"] + s["width"] - 1)))
    return hits.groupBy("text_key").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with benchmark passages: ``doc_id``, number of words hit and the item ids found."""
    found = _stored(_find_texts(docs, benchmark), "passages")
    return docs.select("doc_id", _text_key()).join(found, "text_key").drop("text_key")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = _stored(_find_texts(docs, benchmark).select("text_key"), "contaminated")
    return docs.join(found, _text_key() == found["text_key"], "left_anti")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark passages every document holds, and how many of its words they cover."""
    docs = read_table(spark, data_dir, "documents")
    found = _stored(_find_texts(docs, read_table(spark, data_dir, "benchmark")), "passages")
    counted = docs.select("doc_id", _text_key(), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))

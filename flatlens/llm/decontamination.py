"""Detect and remove benchmark contamination in training text, using only built-in Spark functions.

Texts are ASCII-lowercased and split into words on non-alphanumeric ASCII characters. Each benchmark item yields its
word 13-grams, or a single n-gram of all its words if it has fewer. The n-gram hashes are broadcast and looked up at
every position of every document, so no text is shuffled. The few hits are then verified against the actual n-gram
text to rule out hash collisions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flatlens.frames import union_all, with_expensive_column
from flatlens.llm.columns import ascii_lower, let, word_count
from flatlens.llm.rows import document_key, pack_rows, unpack_rows
from flatlens.llm.verdicts import join_verdicts
from flatlens.operators.joins import lookup_join
from flatlens.session import Threshold, checkpoint_to_shared_dir

NGRAM_SIZE = 13
# A document is contaminated if at least one in this many words is covered by a benchmark n-gram.
WORDS_PER_HIT = 20

# Larger benchmarks are broadcast in chunks of about this many n-grams, with one scan of the documents per chunk.
MAX_BROADCAST_NGRAMS = Threshold("spark.flatlens.maxBroadcastWindows", 2_000_000)

# List the characters individually so that Java's regex engine uses a lookup table instead of testing each range.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0)


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return each distinct benchmark n-gram (``window``) with the string ids of the ``items`` that contain it.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Items without words yield no n-grams, null ids become the
    empty string, and rows with the same id count as one item.
    """
    item = coalesce(col("item_id").cast("string"), lit("")).alias("item")
    items = benchmark.select(item, _extract_words(col("text")).alias("words")).filter(
        size("words") > 0
    )
    last_start = greatest(size("words") - ngram_size + 1, lit(1))
    exploded = items.withColumn("start", explode(sequence(lit(1), last_start)))
    ngram = array_join(F.slice("words", "start", ngram_size), " ")
    return exploded.groupBy(ngram.alias("window")).agg(
        sort_array(collect_set("item")).alias("items")
    )


def _scan(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Find each document position (``start``) that matches one of ``ngrams`` by hash.

    ``ngrams`` must be small enough to broadcast. An initial join on the first word determines which n-gram lengths
    need hashing at each position, usually none.
    """
    words = ngrams.select(split("window", " ").alias("words"))
    first_words = words.select(
        xxhash64(col("words")[0]).alias("opening"), size("words").alias("length")
    ).distinct()
    hashes = words.select(xxhash64("words").alias("hash"))
    doc_ngram = F.slice("words", col("start") + 1, "length")
    return (
        docs.select(
            document_key().alias("key"), _extract_words(col("text")).alias("words")
        )
        .select("key", "words", posexplode_outer("words").alias("start", "word"))
        .join(broadcast(first_words), xxhash64("word") == col("opening"))
        .filter("start + length <= size(words)")
        .join(broadcast(hashes), xxhash64(doc_ngram) == col("hash"), "left_semi")
        .select(
            "key",
            size("words").alias("n_words"),
            "start",
            "length",
            array_join(doc_ngram, " ").alias("window"),
        )
    )


def find_hits(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return one row per document ``key`` that matches a benchmark n-gram.

    The other columns are ``n_words``, ``n_hit``, sorted ``item_ids``, ``spans`` and ``contaminated``. A span is a
    maximal run of matched words, given as zero-based word indices from ``start`` (inclusive) to ``end`` (exclusive).
    """
    ngrams = checkpoint_to_shared_dir(build_benchmark_ngrams(benchmark, ngram_size))
    num_chunks = max(
        1, math.ceil(ngrams.count() / MAX_BROADCAST_NGRAMS.for_session_of(docs))
    )
    chunk_id = pmod(xxhash64("window"), lit(num_chunks))
    candidates = union_all(
        checkpoint_to_shared_dir(_scan(docs, ngrams.filter(chunk_id == i)))
        for i in range(num_chunks)
    )
    verified = lookup_join(
        candidates, ngrams, ["window"], spread_by=["key"], how="inner"
    )
    hits_by_doc = verified.groupBy("key", "n_words").agg(
        collect_set(struct("start", "length")).alias("windows"),
        collect_set("items").alias("items"),
    )

    def sorted_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(arrays)))

    hit_positions = transform(
        "windows",
        lambda ngram: sequence(ngram["start"], ngram["start"] + ngram["length"] - 1),
    )
    start_positions = F.filter(
        "hit", lambda pos, i: ~get("hit", i - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        "hit", lambda pos, i: ~get("hit", i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        start_positions,
        last_positions,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
    n_hit = size("hit").cast("long")
    return with_expensive_column(
        hits_by_doc, "hit", sorted_union(hit_positions)
    ).select(
        "key",
        col("n_words").cast("long"),
        n_hit.alias("n_hit"),
        sorted_union(col("items")).alias("item_ids"),
        spans.alias("spans"),
        (WORDS_PER_HIT * n_hit >= col("n_words")).alias("contaminated"),
    )


def _with_hits(docs: DataFrame, hits: DataFrame, **columns: Column) -> DataFrame:
    return join_verdicts(
        pack_rows(docs, key=document_key(), **columns),
        checkpoint_to_shared_dir(hits),
        "left",
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Add the columns of :func:`find_hits` to every row, including duplicates.

    Null and empty texts have no words and are never contaminated. An empty benchmark flags nothing. Words are counted
    before the hits are joined back, so a report that omits ``text`` shuffles no text, regardless of the number of hits.
    """
    hits = find_hits(docs, benchmark, ngram_size).drop("n_words")
    joined = _with_hits(docs, hits, n_words=word_count(col("text"), _WORD_PATTERN))
    defaults = {
        "n_hit": lit(0),
        "item_ids": array(),
        "spans": array(),
        "contaminated": lit(False),
    }
    filled_cols = {name: coalesce(name, value) for name, value in defaults.items()}
    return unpack_rows(joined.withColumns(filled_cols), "n_words", *filled_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Drop contaminated rows, leaving the others unchanged."""
    contaminated_keys = checkpoint_to_shared_dir(
        find_hits(docs, benchmark, ngram_size).filter("contaminated").select("key")
    )
    return unpack_rows(
        join_verdicts(
            pack_rows(docs, key=document_key()), contaminated_keys, "left_anti"
        )
    )


def remove_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and all other text."""

    def strip_spans(tokens: Column) -> Column:
        gap_starts = array_prepend(col("spans.end"), 0)
        gap_ends = array_append(col("spans.start"), size(tokens))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(tokens, start + 1, end - start),
        )
        return concat(
            regexp_extract("row.text", f"^[{_SEPARATORS}]*", 0),
            array_join(flatten(gaps), ""),
        )

    cleaned_text = let(
        regexp_extract_all("row.text", lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
        strip_spans,
    )
    row = when(isnull("spans"), col("row")).otherwise(
        col("row").withField("text", cleaned_text)
    )
    hits = find_hits(docs, benchmark, ngram_size).select("key", "spans")
    return unpack_rows(_with_hits(docs, hits).withColumn("row", row))

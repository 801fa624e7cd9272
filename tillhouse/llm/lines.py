"""Corpus-wide removal of exact and near-duplicate lines using a deletion-neighbourhood join.

Each line emits a few blocking keys (outlines). Lines that share a blocking key emit their deletion variants for it,
equal variants are joined, and each line is verified against the earliest line with that variant (see `deletions`).
Buckets are never expanded into all pairs, and keys are aggregated map-side before a shuffle, so a line can occur any
number of times. The join runs once on characters to catch typos, and once on words to catch reworded lines.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    expr,
    isnull,
    lit,
    md5,
    min_by,
    octet_length,
    posexplode,
    posexplode_outer,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    udf,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    join_documents,
    map_texts,
    slice_batches,
    stored,
    stored_result,
    text_hash,
    sanitized_text,
)
from tillhouse.llm.deletions import CHARACTER_UNIT, WORD_UNIT, DeletionNeighbourhood
from tillhouse.llm.ragged import RaggedArray
from tillhouse.operators.joins import measured, union_all

MAX_EDITS = 1
MIN_NEAR_DUPLICATE_LENGTH = 20
MIN_NEAR_DUPLICATE_WORDS = 8

_SLICE_BYTES = 2**18


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_length: int = MIN_NEAR_DUPLICATE_LENGTH,
    min_near_words: int = MIN_NEAR_DUPLICATE_WORDS,
) -> DataFrame:
    """Remove `repeated_lines`, returning `doc_id`, the new `text`, the original `n_lines` and `n_removed` per input row."""
    joined = join_documents(
        docs, repeated_lines(docs, max_edits, min_near_length, min_near_words), "left"
    )
    text = coalesce("doc.text", lit(""))
    line_nos = col("found.line_nos")
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    return joined.select(
        "doc.doc_id",
        _remove_lines(text, line_nos).alias("text"),
        when(text == "", 0).otherwise(n_newlines + 1).cast("bigint").alias("n_lines"),
        coalesce(array_size(line_nos), lit(0)).cast("bigint").alias("n_removed"),
    )


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_length: int = MIN_NEAR_DUPLICATE_LENGTH,
    min_near_words: int = MIN_NEAR_DUPLICATE_WORDS,
) -> DataFrame:
    """Remove `repeated_lines`, preserving all columns. Documents containing only duplicate lines are dropped."""
    joined = join_documents(
        docs, repeated_lines(docs, max_edits, min_near_length, min_near_words), "left"
    )
    text = _remove_lines(col("doc.text"), col("found.line_nos"))
    document = struct("doc.*").withField("text", text)
    return (
        joined.where("found.is_emptied IS NOT TRUE")
        .select(document.alias("kept"))
        .select("kept.*")
    )


@stored_result
def repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_length: int = MIN_NEAR_DUPLICATE_LENGTH,
    min_near_words: int = MIN_NEAR_DUPLICATE_WORDS,
) -> DataFrame:
    """Find lines that duplicate an earlier line in the corpus.

    For each affected `doc_id` and `text_hash`, returns the zero-based `line_nos` of the duplicates and whether removing
    them leaves the document blank (`is_emptied`).

    Text is split on line feeds and lines are trimmed before comparison; blank lines are ignored. Two lines match if
    they are equal, if both have at least `min_near_length` characters and are within `max_edits` character edits, or if
    both have at least `min_near_words` words and are within `max_edits` word edits. An edit is a substitution,
    insertion or deletion, and words are split on ASCII whitespace.

    An earlier line counts as a match even if it is itself removed. Lines are ordered by `doc_id` (nulls last), then
    `text_hash`, then line number. Rows with the same id and text are treated as one document.
    """
    if not 0 <= max_edits < min(min_near_length, min_near_words):
        raise ValueError(
            "max_edits must be at least 0 and below min_near_length and min_near_words"
        )
    searches = {
        "character_keys": (
            DeletionNeighbourhood(max_edits, CHARACTER_UNIT),
            min_near_length,
        )
    }
    if max_edits:
        searches["word_keys"] = (
            DeletionNeighbourhood(max_edits, WORD_UNIT),
            min_near_words,
        )

    def compute_blocking_keys(texts: pa.Array) -> list[pa.Array]:
        return [
            neighbourhood.long_outlines(texts, min_length).to_lists()
            for neighbourhood, min_length in searches.values()
        ]

    schema = ", ".join(f"{name} array<bigint>" for name in searches)
    occurrences = stored(
        map_texts(_lines(docs), compute_blocking_keys, schema, _SLICE_BYTES)
    )
    near_duplicates = union_all(
        _find_near_duplicate_lines(
            docs, occurrences.withColumnRenamed(name, "keys"), neighbourhood
        )
        for name, (neighbourhood, _) in searches.items()
    ).distinct()
    first_occurrences = occurrences.groupBy("line").agg(
        F.min("place").alias("first"), count("*").alias("count")
    )
    duplicate_lines = stored(
        first_occurrences.join(
            near_duplicates.withColumn("is_near", lit(True)), "line", "left"
        )
        .where("count > 1 OR is_near")
        .select(
            "line",
            when(col("is_near").isNull(), col("first")).alias("survivor"),
            lit(True).alias("hit"),
        )
    )
    should_remove = expr("hit AND NOT place <=> survivor")
    return (
        occurrences.join(duplicate_lines, "line", "left")
        .groupBy("place.doc_id", "place.text_hash")
        .agg(
            collect_set(when(should_remove, col("place.line_no"))).alias("line_nos"),
            every(should_remove.eqNullSafe(True)).alias("is_emptied"),
        )
        .where(size("line_nos") > 0)
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its corpus position (`place`), trimmed `text` and MD5 digest (`line`)."""
    lines = docs.select("doc_id", text_hash(), sanitized_text())
    lines = lines.select(
        "doc_id",
        "text_hash",
        posexplode_outer(_split(col("text"))).alias("line_no", "text"),
    )
    position = struct(
        isnull("doc_id").alias("is_last"), "doc_id", "text_hash", "line_no"
    )
    trimmed = lines.select(
        position.alias("place"), btrim("text", lit(" \t\r\f\v")).alias("text")
    )
    return trimmed.where("text != ''").withColumn("line", unhex(md5("text")))


def _split(text: Column) -> Column:
    return split(text, "\n")


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def select_remaining(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_nos),
            lambda i: lines[i],
        )

    # Wrap the split in a single-element array so it is evaluated once rather than once per line.
    remaining_text = array_join(
        transform(array(_split(text)), select_remaining)[0], "\n"
    )
    return when(line_nos.isNull(), text).otherwise(remaining_text)


def _find_shared_keys(lines: DataFrame) -> DataFrame:
    """Return `line`, `place`, `index` and `key` rows for `keys` shared by distinct lines. Expects materialised input."""
    postings = lines.withColumn("tag", xxhash64("line"))
    postings = postings.select(
        "line", "place", "tag", posexplode("keys").alias("index", "key")
    )
    shared_keys = (
        postings.groupBy("key")
        .agg((F.min("tag") != F.max("tag")).alias("is_shared"))
        .where("is_shared")
    )
    return postings.join(
        measured(stored(shared_keys.select("key"))), "key", "left_semi"
    )


def _find_candidate_lines(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct line that shares a blocking key, with its first `place`, `text` and the shared keys' `shapes`."""
    candidates = _find_shared_keys(occurrences).groupBy("line")
    candidates = stored(
        candidates.agg(
            F.min("place").alias("place"), collect_set("index").alias("shapes")
        )
    )
    candidate_docs = join_documents(
        docs,
        measured(candidates.select("place.doc_id", "place.text_hash")),
        "left_semi",
    )
    return stored(
        _lines(candidate_docs)
        .join(candidates, ["line", "place"])
        .dropDuplicates(["line"])
    )


@stored_result
def _find_near_duplicate_lines(
    docs: DataFrame, occurrences: DataFrame, neighbourhood: DeletionNeighbourhood
) -> DataFrame:
    """Return the digest (`line`) of each line within the neighbourhood's edit distance of an earlier line."""
    candidates = _find_candidate_lines(docs, occurrences)

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            for shape in batch["shape"].unique():
                lines = batch.filter(pc.equal(batch["shape"], shape))
                for rows, keys in neighbourhood.variants(
                    lines["text"], neighbourhood.shapes[shape.as_py()]
                ):
                    source_rows, counts = np.unique(rows, return_counts=True)
                    source_lines = lines.select(["line", "place"]).take(source_rows)
                    yield source_lines.append_column(
                        "keys", RaggedArray.of_lengths(keys, counts).to_lists()
                    )

    schema = candidates.select("line", "place").schema.toDDL() + ", keys array<bigint>"
    line_shapes = candidates.select(
        "line", "place", "text", explode("shapes").alias("shape")
    )
    buckets = stored(
        _find_shared_keys(
            stored(line_shapes.mapInArrow(generate_variants, schema))
        ).select("key", "line", "place")
    )
    earliest_per_key = stored(
        buckets.groupBy("key").agg(min_by("line", "place").alias("earliest"))
    )
    is_near_duplicate = udf(
        lambda a, b: neighbourhood.are_close(a, b), "boolean", useArrow=True
    )
    return (
        stored(
            buckets.join(earliest_per_key, "key")
            .where("line != earliest")
            .select("line", "earliest")
            .distinct()
        )
        .join(
            candidates.selectExpr("line AS earliest", "text AS earliest_text"),
            "earliest",
        )
        .join(candidates.select("line", "text"), "line")
        .where(is_near_duplicate("text", "earliest_text"))
        .select("line")
        .distinct()
    )

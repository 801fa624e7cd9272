"""End-to-end tests for the jobs and the corpus pipeline. The toxic examples are synthetic."""

import hashlib
import subprocess
import sys
import zlib

import pyarrow as pa
import pytest
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, rpad

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    ascii_words,
    collect_by_id,
    documents,
    get_tokenizer_model_path,
    generate_text,
    run_duckdb_query,
)
from tests.support import assert_same_rows, frame
from tillhouse.llm import jobs, jobs_sql
from tillhouse.llm.chat import fit_transcript_model
from tillhouse.llm.corpus import (
    WIDE_SLICE_BYTES,
    read_table,
    stored,
    configure_arrow_batch_size,
)
from tillhouse.llm.deletions import DeletionNeighbourhood
from tillhouse.llm.pieces import Decoder, Encoder
from tillhouse.llm.pii import PiiDetector
from tillhouse.llm.pii_spans import KINDS, find_strict_spans
from tillhouse.llm.toxicity import CompressionDictionaries


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, medium_dir) -> dict[int, str]:
    return dict(
        read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .fillna("")
        .collect()
    )


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        pytest.param(
            jobs.jaccard_join, "documents", jobs_sql.JACCARD_GROUPS, id="jaccard"
        ),
        pytest.param(
            jobs.embedding_dedup, "embeddings", jobs_sql.COSINE_GROUPS, id="cosine"
        ),
    ],
)
def test_similarity_jobs_match_reference_sql(spark, medium_dir, job, table, query):
    assert_same_rows(
        job(spark, medium_dir),
        run_duckdb_query(table, read_table(spark, medium_dir, table), query),
    )


def test_pii_output_includes_all_strict_spans(spark, medium_dir, texts):
    pii_by_id = collect_by_id(jobs.personal_data(spark, medium_dir))
    for doc_id, text in texts.items():
        spans = sorted(
            find_strict_spans(text),
            key=lambda span: (span.start, KINDS.index(span.kind)),
        )
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [sum(span.kind == kind for span in spans) for kind in KINDS[:4]]
        assert pii_by_id[doc_id][1:6] == (*counts, sha256(",".join(span_strings)))
        assert set(span_strings) <= set(pii_by_id[doc_id].spans.split(","))
    assert 0 < sum(row.n_added > 0 for row in pii_by_id.values()) < 0.1 * len(texts)


def test_toxicity_precision_on_held_out_documents(spark, medium_dir, texts):
    scores = collect_by_id(jobs.toxicity_scores(spark, medium_dir))
    labels = dict(
        read_table(spark, medium_dir, "labels")
        .select("doc_id", "toxic")
        .dropna()
        .collect()
    )
    assert all(
        scores[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id in texts
    )
    flagged_labels = [
        toxic
        for doc_id, toxic in labels.items()
        if scores[doc_id].held_out and scores[doc_id].predicted
    ]
    assert sum(flagged_labels) > 0.8 * len(flagged_labels)


def test_language_model_trains_on_80_percent_split(spark, medium_dir, texts):
    token_counts = {
        doc_id: len(ascii_words(text)) + 1 for doc_id, text in texts.items()
    }
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    train_tokens = sum(token_counts[doc_id] for doc_id in texts.keys() - held_out_ids)
    scored_df = jobs.likelihood_scores(spark, medium_dir).select(
        "doc_id", "held_out", "n_tokens", "train_tokens"
    )
    assert sorted(scored_df.collect()) == [
        (doc_id, doc_id in held_out_ids, token_counts[doc_id], train_tokens)
        for doc_id in sorted(texts)
    ]


def test_token_digests_match_sentencepiece_and_unigram_counts_are_within_tolerance(
    spark, medium_dir, texts
):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_model_path()
    )
    encoded = {doc_id: reference.encode(text) for doc_id, text in sorted(texts.items())}
    assert sorted(jobs.piece_round_trip(spark, medium_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    (total_tokens,) = (
        jobs.token_counts(spark, medium_dir).agg(F.sum("n_tokens")).first()
    )
    assert total_tokens == pytest.approx(sum(map(len, encoded.values())), rel=0.1)


def test_flags_all_verbatim_leaks_and_few_other_documents(spark, medium_dir, texts):
    items = [
        " ".join(ascii_words(row.text))
        for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    normalised_texts = {
        doc_id: " ".join(ascii_words(text)) for doc_id, text in texts.items()
    }
    verbatim_ids = {
        doc_id
        for doc_id, text in normalised_texts.items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, medium_dir).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= 0.005 * len(texts)
    )


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(120, doc_id)) for doc_id in range(100, 300)]
    toxic_rows = [
        (
            doc_id,
            f"{generate_text(40, doc_id)} numbskull {generate_text(20, 7 * doc_id)} blockhead",
        )
        for doc_id in range(300, 340)
    ]
    duplicate = (400, generate_text(120, 100))
    near_duplicate = (401, f"{generate_text(120, 101)} and more")
    leak = (402, f"{generate_text(60, 402)} {generate_text(25, 999)}")
    boilerplate = (403, f"{generate_text(120, 102)}\n{generate_text(50, 403)}")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *clean_rows,
        *toxic_rows,
        duplicate,
        near_duplicate,
        leak,
        boilerplate,
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(100, 330)]
    frame(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    frame(
        spark, "item_id bigint, text string", [(0, generate_text(25, 999))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    expected_dtypes = docs.dtypes
    expected_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(300, 340), [400], [401, 6], [402]]
    ):
        docs = stored(stage(spark, docs, str(tmp_path)))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted(
            (doc_id for (doc_id,) in docs.select("doc_id").collect()), key=str
        ) == sorted(expected_ids, key=str)
    assert docs.where("doc_id = 403").select("text", "n_chars").first() == (
        generate_text(50, 403),
        len(generate_text(50, 403)),
    )
    tokenized_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert tokenized_df.count() == len(expected_ids)
    assert tokenized_df.where("doc_id = 403").first().decoded_sha256 == sha256(
        generate_text(50, 403)
    )


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("own_bytes", [None, 2**23])
def test_arrow_batches_are_small_unless_session_overrides_size(spark, own_bytes):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    if own_bytes:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_bytes)
    configure_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).select(
        rpad(col("id").cast("string"), 2**16, "x")
    )
    batch_sizes = [
        num_rows
        for (num_rows,) in texts_df.mapInArrow(count_rows, "rows bigint").collect()
    ]
    assert (
        sum(batch_sizes) == 200
        and max(batch_sizes) == (own_bytes or WIDE_SLICE_BYTES) // 2**16
    )


def test_task_objects_unpickle_without_package_installed(vocabulary, tmp_path):
    task_objects = [
        Encoder(vocabulary),
        Decoder,
        PiiDetector,
        CompressionDictionaries,
        DeletionNeighbourhood(1),
        fit_transcript_model(),
    ]
    unpickle_script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task_objects),
        cwd=tmp_path,
        check=True,
    )

"""The abusive text and the credential in this file are synthetic test data."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa

import corpus_pipeline
from ordermart.llm.packing import assemble_sequences
from ordermart.llm.queries import table
from ordermart.llm.token_files import TokenFile
from ordermart.storage import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_random_words,
    load_sample_rows,
)
from tests.support import get_data_folder, collect_sorted_rows


def test_each_stage_takes_effect_and_retains_clean_and_edge_case_rows(spark):
    rng = random.Random(12)
    folder = get_data_folder("sf0.1")
    clean_texts = [" ".join(generate_random_words(rng, 120)) for _ in range(5)]
    benchmark_passage = load_sample_rows("benchmark", "text", scale="sf0.1")[0][0]
    rows = [
        (1, f"{clean_texts[0]} you stupid worthless idiot, you pathetic loser"),
        (2, clean_texts[1]),
        (3, clean_texts[1]),
        (4, f"{clean_texts[1]} with a tail"),
        (5, f"{clean_texts[2]} {benchmark_passage}"),
        (6, f'{clean_texts[3]} password = "correct-horse-battery"'),
        (7, clean_texts[4]),
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    dtypes = docs_df.dtypes
    ids_by_stage = []
    edge_case_ids = [9001, 9002, 9003, 9004, 9005, 9006, 9007, None]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert ids_by_stage[0][:6] == [2, 3, 4, 5, 6, 7] and len(
        ids_by_stage[0]
    ) == 6 + len(EDGE_CASE_ROWS)
    assert ids_by_stage[1:] == [
        [2, 5, 6, 7, *edge_case_ids],
        [2, 6, 7, *edge_case_ids],
        [2, 6, 7, *edge_case_ids],
    ]
    redacted_text = f'{clean_texts[3]} password = "[SECRET]"'
    assert collect_sorted_rows(docs_df.filter("doc_id = 6"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert [
        doc_id
        for (doc_id,) in collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id")
    ] == ids_by_stage[-1]


def test_end_to_end_run_packs_most_documents_and_writes_files_matching_plan(
    spark, tmp_path
):
    plan_df = corpus_pipeline.run(spark, get_data_folder("sf0.001"))
    assert 120 <= plan_df.filter("piece = 0").count() < 190
    piece_checksums = []
    written_sequences = []
    num_sequences = 0
    for manifest_row in corpus_pipeline.write_training_files(
        spark, get_data_folder("sf0.001"), f"{tmp_path}/out"
    ).collect():
        path = f"{tmp_path}/out/{manifest_row.file}"
        for (token_ids, mask), row in zip(
            TokenFile(path),
            pa.ipc.open_stream(path).read_all().to_pylist(),
            strict=True,
        ):
            assert len(token_ids) == 2048 and mask.tolist() == [
                position < row["doc_ends"][-1] for position in range(2048)
            ]
            piece_checksums += zip(
                row["doc_ids"],
                map(zlib.crc32, np.split(token_ids.astype("<u4"), row["doc_ends"])),
            )
            written_sequences.append(token_ids[mask].astype("<u4").tobytes())
            num_sequences += 1
    assert sorted(piece_checksums) == collect_sorted_rows(
        plan_df, "doc_id", "ids_crc32"
    )
    assert num_sequences == plan_df.select("sequence_id").distinct().count()
    assert sorted(written_sequences) == sorted(
        bytes(row.ids) for row in assemble_sequences(plan_df).collect()
    )


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, get_data_folder("sf0.001"), name).limit(0).write.parquet(
            str(Path(tmp_path, f"{name}.parquet"))
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

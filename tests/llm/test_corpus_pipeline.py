"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import queries, vocabularies
from riskloom.runtime import workspace
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    sort_rows,
    generate_text,
    collect_dicts,
    collect_sorted_tuples,
    split_words,
    write_documents,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [
        {
            "doc_id": doc_id,
            "text": generate_text(doc_id, 3_000, language),
            "lang": language,
            "source": f"src{doc_id % 2}",
        }
        for doc_id, language in enumerate([*SYLLABLES] * 4)
    ]
    dirty_rows = [
        {"doc_id": 20},
        {"doc_id": 21, "text": "404 - 500", "lang": "en"},
        clean_rows[0] | {"doc_id": 22, "text": clean_rows[0]["text"].upper()},
        clean_rows[1] | {"doc_id": 23, "text": clean_rows[1]["text"] + " ein"},
        clean_rows[2],
    ]
    data_dir = write_documents(tmp_path, clean_rows + dirty_rows)
    docs = queries.read_table(spark, data_dir)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = workspace.materialize(stage(spark, docs, data_dir), name)
        outputs.append(collect_dicts(docs))
    *filter_outputs, mixed_rows, _ = outputs
    assert all(
        list(rows[0]) == DOCUMENT_SCHEMA.names for rows in [*filter_outputs, mixed_rows]
    )
    assert [sorted(row["doc_id"] for row in rows) for rows in filter_outputs] == [
        [0, 1, 2, *range(2, 12), 22, 23],
        [*range(1, 12), 22, 23],
        [*range(1, 12), 22],
    ]

    word_counts = Counter()
    for row in mixed_rows:
        assert row["n_chars"] == len(row["text"])
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert word_counts == {"src0": 36_000, "src1": 18_000}

    reference_tokenizer = Tokenizer.from_buffer(
        vocabularies.read_file(None, vocabularies.WORD_BPE)
    )
    assert collect_sorted_tuples(docs, "doc_id", "ids") == sort_rows(
        (row["doc_id"], reference_tokenizer.encode(row["text"]).ids)
        for row in mixed_rows
    )


def test_handles_empty_corpus(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert (tokens.columns[:2], tokens.count()) == (["doc_id", "n_tokens"], 0)

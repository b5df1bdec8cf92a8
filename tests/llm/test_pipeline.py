"""End-to-end tests for the pipeline queries' output columns on a synthetic corpus."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer
from footfall.llm import queries
from tests.llm.support import table, vocabulary_path, with_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def data_set(spark, tmp_path):
    def write_documents(rows):
        docs_df = table(
            spark, SCHEMA, [(doc_id, text, None, "site", None) for doc_id, text in rows]
        )
        with_conflicting_columns(docs_df).coalesce(2).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        return str(tmp_path)

    return write_documents


def test_digest_columns(spark, data_set):
    def compute_digest(text):
        return sha256(text.encode()).hexdigest()

    text = "é jo@example.org 10.0.0.1 password=b7db7aa4a5fcc78305" + " a" * 2048
    folder = data_set([(1, text)])
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    base_spans = "email:2:16,ip:17:25"
    assert_rows_equal(
        queries.personal_data(spark, folder),
        [(1, 1, 1, 0, 0, compute_digest(base_spans), f"{base_spans},secret:35:53")],
    )
    assert_rows_equal(
        queries.token_counts(spark, folder), [(1, len(text) + 1, len(ids), True)]
    )
    digests = compute_digest(" ".join(map(str, ids))), compute_digest(
        tokenizer.decode(ids, skip_special_tokens=False)
    )
    assert_rows_equal(
        queries.token_round_trip(spark, folder), [(1, len(ids), *digests)]
    )

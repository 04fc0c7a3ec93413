"""Tests for counting tokens per document by scanning flat token files for separators."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.frames import row_multiset, create_df
from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm.token_counts import count_tokens, list_token_files

EOS_TOKEN_ID = 0x0101
# The bytes spanning the boundary between these two IDs match the separator, so an unaligned scan would miscount.
DECOY_TOKEN_IDS = [0x0100, 0x0001]
TOKEN_IDS_BY_FILE = {
    "mixed.bin": Random(1).choices([EOS_TOKEN_ID, *DECOY_TOKEN_IDS, 7, 8], k=300),
    "one long document.bin": [5] * 500 + [EOS_TOKEN_ID],
    "nested/no separator 100%.bin": DECOY_TOKEN_IDS * 20,
    "only separators.bin": [EOS_TOKEN_ID] * 9,
    "empty.bin": [],
}


def reference_documents(path, token_ids):
    doc_index = start = 0
    for offset, token_id in enumerate(token_ids):
        if token_id == EOS_TOKEN_ID:
            yield path, doc_index, start, offset - start, True
            doc_index, start = doc_index + 1, offset + 1
    if start < len(token_ids):
        yield path, doc_index, start, len(token_ids) - start, False


def write_token_files(directory, dtype, header=b"", tail=b""):
    """Write the token files and return the expected document rows as a multiset."""
    for name, token_ids in TOKEN_IDS_BY_FILE.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(
            header + np.array(token_ids, dtype).tobytes() + tail
        )
    uris = {
        name: (directory / name).as_uri().replace("///", "/")
        for name in TOKEN_IDS_BY_FILE
    }
    return Counter(
        row
        for name, token_ids in TOKEN_IDS_BY_FILE.items()
        for row in reference_documents(uris[name], token_ids)
    )


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 100), (">i4", 10**6)]
)
def test_counts_are_independent_of_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    expected = write_token_files(tmp_path, id_type)
    (tmp_path / "notes.txt").write_text("not tokens")
    files_df = list_token_files(spark, str(tmp_path))
    assert (
        row_multiset(
            count_tokens(files_df, EOS_TOKEN_ID, id_type, block_tokens=block_tokens)
        )
        == expected
    )


def test_ignores_headers_truncated_ids_and_duplicate_or_null_listings(spark, tmp_path):
    expected = write_token_files(tmp_path, "<u2", header=b"\x01" * 5, tail=b"\x01")
    files_df = list_token_files(spark, str(tmp_path))
    listing_df = files_df.union(files_df).union(
        create_df(
            spark, "path string, length bigint", (None, 90), ("file:/nowhere", None)
        )
    )
    assert (
        row_multiset(
            count_tokens(
                with_conflicting_columns(listing_df, "size"),
                EOS_TOKEN_ID,
                header_bytes=5,
                block_tokens=16,
            )
        )
        == expected
    )


def test_handles_empty_directory(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID).isEmpty()


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot hold"):
        count_tokens(list_token_files(spark, str(tmp_path)), 100_257)

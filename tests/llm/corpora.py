"""Small synthetic test corpora and helpers for computing their reference token ids."""

import random
import struct
import zlib
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from citeloom.llm.encoding import resolve_tokenizer_path
from citeloom.llm.queries import BYTE_TOKENIZER
from citeloom.storage import create_local_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row block rows count size shard slot range serial lot tree fingerprint kept words length "
    "n_tokens _salt origin"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ke di fo gu ha je li mo nu pa re si to vu wa ño zé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


SHARED_TEXT = generate_text(1, 60)
EDGE_CASE_ROWS = [
    (0, None),
    (1, ""),
    (2, " \n\t "),
    (3, "one"),
    (4, SHARED_TEXT),
    (4, SHARED_TEXT),
    (5, SHARED_TEXT),
    (6, f"{generate_text(2, 40)}.\n{SHARED_TEXT}\n\n{generate_text(3, 40)}"),
    (7, generate_text(4, 30_000)),
    (8, "中文 текст 🙂 e\u0301 <|endoftext|> \x00 it's"),
    (9, generate_text(5, 50)),
    (9, generate_text(6, 50)),
    (-(2**63), "x" * 3000),
    (2**63 - 1, "x" * 70),
    (None, generate_text(7, 50)),
    (None, SHARED_TEXT),
    (None, None),
]


def make_corpus_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, adding the ``CONFLICTING_COLUMNS``."""
    extra_fields = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    extended_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return create_local_df(
        spark, extended_rows, f"doc_id long, text string, {extra_fields}"
    )


def with_conflicting_columns(rows) -> list[tuple]:
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_token_ids(text: str | None, name: str = BYTE_TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum_token_ids(ids: list[int]) -> int:
    return zlib.crc32(pack_token_ids(ids))

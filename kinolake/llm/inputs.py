"""Load input tables and the tokenizer vocabulary for corpus jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kinolake.llm.bpe import Vocabulary


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,256-token byte-level BPE vocabulary, by default from ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_rank_file(Path(tokenizer_dir, "byte_bpe_50k.tiktoken"))

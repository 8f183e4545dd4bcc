"""Tokenizer definitions shipped to tasks, and the white-space rules shared by their users."""

from __future__ import annotations

import functools
import os
import re

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Unicode white space as the tokenizers library's \s sees it (Python's \s also has \x1c-\x1f).
WHITE = "\t-\r \x85\xa0  -     　"
SEPARATORS = re.compile("[\x1c-\x1f]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The text of a tokenizer file as a broadcast variable, so executors need no copy of the file.

    Its size is fixed by the vocabulary (a few MB), not by the data.
    """
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@functools.lru_cache(maxsize=4)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition, built once in each Python process."""
    return Tokenizer.from_str(definition)
